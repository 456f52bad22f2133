"""Small table helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.text_arrays import mix
from vitalake.runtime import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back, so later steps and lost tasks start from files."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def places(ids: np.ndarray, size: int) -> np.ndarray:
    """Two of ``2 ** size`` bits for each id."""
    hashed = mix(ids.astype(np.int64).view(np.uint64))
    return np.stack([hashed >> np.uint64(64 - size), mix(hashed) >> np.uint64(64 - size)]).astype(np.int64)


class IdFilter:
    """A Bloom filter over the doc_ids of a table, so that texts which cannot match stay out of a shuffle.

    It takes 16 bits for each id, and never more than 2 ** MAX_BITS; beyond that it lets more texts through, and a
    join on doc_id must always follow.
    """

    MAX_BITS = 27

    def __init__(self, ids: DataFrame):
        size = min(self.MAX_BITS, max(10, (16 * ids.count()).bit_length()))

        def place(batches):
            for batch in batches:
                at = places(batch.column("doc_id").drop_null().to_numpy(), size).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(at & 63)], names=["word", "bit"])

        words = ids.select("doc_id").mapInArrow(place, "word long, bit long").groupBy("word").agg(F.expr("bit_or(shiftleft(1L, int(bit)))").alias("bits"))
        table = np.zeros(1 << (size - 6), np.int64)
        for row in words.toLocalIterator():
            table[row["word"]] = row["bits"]
        self.size, self.table = size, ids.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def rows(self, docs: DataFrame, inside: bool = True) -> DataFrame:
        """The rows of ``docs`` whose doc_id may be in the table, or else those whose doc_id surely is not."""
        size, table = self.size, self.table

        def choose(batches):
            for batch in batches:
                ids = batch.column("doc_id")
                at = places(ids.cast(pa.int64()).fill_null(0).to_numpy(), size)
                found = (table.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(axis=0) & ids.is_valid().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(found == inside))

        return docs.mapInArrow(choose, docs.schema)
