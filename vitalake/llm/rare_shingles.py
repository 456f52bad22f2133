"""Every pair of similar texts in a crowd, by the rare shingles that they must share.

Texts on one template resemble each other so much that estimates cannot tell true pairs from chance. Here each text's
shingles are put in one order for all, rare ones first. Two texts with a Jaccard similarity of ``s`` share at least one
of the first ``1 - s`` of them; for the shorter text even the first ``1 - 2s / (1 + s)`` do. Texts on a template that are
less alike than ``s`` have enough shingles of their own that those of the template stay beyond this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import IdFilter, places, stored
from vitalake.llm.text_arrays import map_texts, mix, shingles, words

COUNTED = 8  # one text in this many is counted to find common shingles; the order only decides how much work there is
COMMON = 4  # counted texts from which a shingle is common


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle), sorted, each shingle of a text once."""
    row, code = shingles(words(texts))
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])]) if len(row) else np.zeros(0, bool)
    return row[new], code[new]


def rare_first(texts: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, root, n, codes): how many shingles each text has, and the rarest, of which a similar text shares one."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(distinct_shingles(batch.column("text"))[1].view(np.int64))], names=["doc_id"])

    counted = map_texts(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED)) == 0), count, "doc_id long").groupBy("doc_id").count()
    common = IdFilter(stored(counted.where(F.col("count") >= COMMON).select("doc_id"), "common-shingles"))
    size, table = common.size, common.table

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, code = distinct_shingles(batch.column("text"))
        at = places(code.view(np.int64), size)
        is_common = (table.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(axis=0)
        order = np.lexsort((mix(code), is_common, row))
        code, first = code[order], np.searchsorted(row, np.arange(batch.num_rows + 1))
        n = np.diff(first)
        needed = n - np.ceil(similarity * n - 1e-9).astype(np.int64) + (n > 0)
        rare = [code[a : a + k].view(np.int64) for a, k in zip(first[:-1], needed)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("root"), pa.array(n), pa.array(rare, pa.list_(pa.int64()))], names=["doc_id", "root", "n", "codes"])

    return map_texts(texts, choose, "doc_id long, root long, n long, codes array<long>")


def unconnected_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) with different ``root`` among ``texts`` (doc_id, root, text) that may be similar; none is missing.

    Pairs within one class of known links are not formed: of each shingle's texts, those of its most frequent root only
    meet the others.
    """
    rare = stored(rare_first(texts, similarity), "rare-shingles").select("doc_id", "root", "n", F.posexplode("codes").alias("place", "code"))
    by_root = rare.groupBy("code", "root").count()
    contested = by_root.groupBy("code").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1").drop("roots")
    rows = rare.join(contested, "code")
    shorter = rows.where(F.col("place") < F.col("n") - F.ceil(F.col("n") * (2 * similarity / (1 + similarity)) - 1e-9) + 1)
    shorter = shorter.select("code", F.col("doc_id").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"), "main")
    longer = rows.select("code", F.col("doc_id").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"), F.col("main").alias("main_b"))
    # Where two texts first meet in the common order, they can share no more than what follows.
    enough = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) >= (F.col("n_a") + F.col("n_b")) * (similarity / (1 + similarity)) - 1e-6
    fits = (F.col("root_a") != F.col("root_b")) & (F.col("n_a") <= F.col("n_b")) & enough
    met = [
        x.join(y, "code").where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        for x, y in ((shorter.where("root_a <> main"), longer), (shorter.where("root_a = main"), longer.where("root_b <> main_b")))
    ]
    return met[0].unionByName(met[1]).distinct()
