"""Quality selection by importance resampling.

Two generative models of hashed n-grams, one of texts marked as good and one of the whole corpus, give every text
the log ratio of its likelihoods, as for a text of 100 words. Gumbel noise is added and the top ``k`` texts are taken,
which is a draw without replacement in proportion to the ratio. The n-grams are words and pairs of layout marks (a
word's case, what follows it, whether it repeats the word before), so that shouting, symbol noise, tables and
repetition count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored
from vitalake.llm.text_arrays import Words, map_texts, mix, slices, utf8, words

BUCKETS = 10_000
MAX_TARGET = 20_000  # good texts that the target model is fitted on, about; the corpus model counts every text
PRIOR = 30.0  # occurrences that each n-gram is taken to have had at the corpus's own rate; steadies small samples
USUAL_WORDS, SHORT = 100, 20  # length to which ratios are brought; words from which a text has much to say
UNLIKELY = -22.0  # log ratio below which a text does not count as good by default


def ngrams(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of ``texts``, and two hashed n-grams for each."""
    w = words(texts)
    raw, n = np.append(utf8(texts)[0], [0, 0]), len(w.code)
    last = w.begin[w.row + 1]
    after = [np.where(w.end + k < last, raw[w.end + k], 0).astype(np.uint64) for k in (0, 1)]
    upper = [((raw[at] >= 0x41) & (raw[at] <= 0x5A)).astype(np.uint64) for at in (w.start, w.end - 1)]
    before = np.zeros(n, np.uint64)
    follows = np.arange(n) > w.first[w.row]
    before[1:] = w.code[:-1]
    before[~follows] = 0
    mark = mix(after[0] | after[1] << np.uint64(8) | upper[0] << np.uint64(16) | upper[1] << np.uint64(17) | (before == w.code).astype(np.uint64) << np.uint64(18))
    mark_before = np.zeros(n, np.uint64)
    mark_before[1:] = mark[:-1]
    mark_before[~follows] = 0
    hashed = np.stack([w.code, mix(mark_before + np.uint64(1)) + mark])
    return w, (mix(hashed) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log likelihood ratio of each bucket, for texts whose doc_id is in ``good`` against all texts."""
    known = good.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    share = MAX_TARGET / max(known.count(), 1)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    ids = np.sort(np.array([r["doc_id"] for r in sample.collect()], np.int64))

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches):
            w, grams = ngrams(part.column("text"))
            known = np.isin(part.column("doc_id").to_numpy(zero_copy_only=False), ids)
            total[0] += np.bincount(grams.ravel(), minlength=BUCKETS)
            total[1] += np.bincount(grams[:, known[w.row]].ravel(), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], names=["bucket", "all", "good"])

    counts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "bucket long, all long, good long").groupBy("bucket").agg(F.sum("all").alias("all"), F.sum("good").alias("good"))
    table = np.zeros((2, BUCKETS))
    for r in counts.collect():
        table[:, r["bucket"]] = r["good"], r["all"]
    expected = table[1] * (table[0].sum() / max(table[1].sum(), 1))
    return np.log((table[0] + PRIOR) / (expected + PRIOR))


def score(texts: pa.Array, ids: pa.Array, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log ratio, and the same with Gumbel noise drawn from a hash of the text and its id."""
    w, grams = ngrams(texts)
    weight = np.bincount(w.row, ratio[grams].sum(axis=0), minlength=len(texts)).astype(float)
    weight *= USUAL_WORDS / (np.diff(w.first) + SHORT)
    content = np.zeros(len(texts), np.uint64)
    np.add.at(content, w.row, w.code)
    known = np.array([x or 0 for x in ids.to_pylist()], np.int64).view(np.uint64)
    uniform = ((mix(content ^ mix(known)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
    return weight, weight - np.log(-np.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest of the one double column of ``values``: histograms of ever narrower ranges, no global sort."""
    (name,) = values.columns
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        place = F.least(F.floor((F.col(name) - low) / ((high - low) / bins)), F.lit(bins - 1))
        for r in sorted(values.where(F.col(name).between(low, high)).groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect(), reverse=True):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def select_good(docs: DataFrame, good: DataFrame, k: int | None = None, scores: bool = True) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that are drawn, with ``log_ratio`` and ``priority``.

    These two take the place of columns of the same name. Without ``scores`` they are left out and all columns stay.
    ``good`` lists the doc_id of texts to resemble. ``k`` is the number of texts to draw; by default as many as
    have a log ratio of at least UNLIKELY. Texts without words have ratio 0: nothing speaks against them. Equal rows are kept or rejected together. Without any good text there is nothing to resemble and
    all rows are kept.
    """
    ratio = log_ratios(docs, good)
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = ["doc_id", "log_ratio", "priority"]

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, score(batch.column("text"), batch.column("doc_id"), ratio))], names=names)

    rated = stored(map_texts(narrow, rate, "doc_id long, log_ratio double, priority double").drop("doc_id"), "quality")
    k = rated.where(F.col("log_ratio") >= UNLIKELY).count() if k is None else k
    least = kth_largest(rated.select("priority"), k) if k and rated.head(1) else float("inf")
    columns = [c for c in docs.columns if not scores or c not in names[1:]]
    schema = docs.select(columns).schema
    if scores:
        schema = schema.add("log_ratio", "double").add("priority", "double")

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("doc_id").cast(pa.int64())
        weight, priority = score(batch.column("text"), ids, ratio)
        if scores:
            batch = pa.RecordBatch.from_arrays([*batch.columns, pa.array(weight), pa.array(priority)], names=[*batch.schema.names, "log_ratio", "priority"])
        return batch.filter(pa.array(priority >= least))

    return map_texts(docs.select(columns), choose, schema)
