"""Benchmark decontamination: which texts hold passages of benchmark items.

An item matches a passage of its length if the weighted Jaccard similarity of their five-word shingles is high enough,
where a shingle counts less the more items hold it. The search misses none of these passages: a passage without any of
an item's anchors, which are its rarest shingles with together more than ``1 - similarity`` of its weight, shares too
little with the item. So the anchors of all items are looked up in every text, and around each that is found, every
passage of the item's length is compared, whichever words before or after it were changed, added or left out.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.rare_shingles import distinct_shingles
from vitalake.llm.text_arrays import SHINGLE_WORDS, Finder, map_texts, shingles, words

SIMILARITY = 0.8
LEAST_WORDS = 7  # of an item that can be told from chance
BENCHMARK_BYTES = 4 << 20  # benchmark text sent to tasks at once; a larger benchmark takes more passes


class Benchmark:
    """Items as weighted shingles, and the index of their anchors.

    ``shared`` has the shingles that several items of the whole benchmark hold, and how many do.
    """

    def __init__(self, items: list[tuple[int, str]], similarity: float, shared: tuple[np.ndarray, np.ndarray]):
        self.ids, self.similarity = [i for i, _ in items], similarity
        w = words(pa.array([text for _, text in items], pa.string()))
        self.n_words = np.diff(w.first)
        row, code = shingles(w)
        self.finder = Finder(np.concatenate([code, shared[0]]))
        found, self.times = np.unique(np.stack([row, np.searchsorted(self.finder.wanted, code)]), axis=1, return_counts=True)
        item, self.shingle = found
        self.first = np.searchsorted(item, np.arange(len(items) + 1))
        holders = np.ones(len(self.finder.wanted))
        holders[np.searchsorted(self.finder.wanted, shared[0])] = shared[1]
        self.weight = 1 / (1 + np.log(holders))
        weight = self.weight[self.shingle] * self.times
        self.total = np.bincount(item, weight, len(items))
        order = np.lexsort((-self.weight[self.shingle], item))
        item, shingle, weight = item[order], self.shingle[order], weight[order]
        before = np.cumsum(weight) - weight - (np.cumsum(self.total) - self.total)[item]
        anchor = (before <= (1 - similarity) * self.total[item] + 1e-6) & (self.n_words[item] >= LEAST_WORDS)
        order = np.argsort(shingle[anchor], kind="stable")
        self.anchor_item = item[anchor][order]
        self.anchor_first = np.searchsorted(shingle[anchor][order], np.arange(len(self.finder.wanted) + 1))

    def similarities(self, item: int, shingle: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
        """Similarity of ``item`` and each run of ``size`` of these shingles; an unknown shingle is -1 and weighs 1."""
        part = slice(self.first[item], self.first[item + 1])
        times = dict(zip(self.shingle[part].tolist(), self.times[part].tolist()))
        held: dict[int, int] = defaultdict(int)
        both, common = 0.0, []
        run, weights = shingle.tolist(), weight.tolist()
        for k, new in enumerate(run):
            if new in times:
                held[new] += 1
                if held[new] <= times[new]:
                    both += weights[k]
            if k >= size and (old := run[k - size]) in times:
                if held[old] <= times[old]:
                    both -= weights[k - size]
                held[old] -= 1
            common.append(both)
        sums = np.concatenate([[0], np.cumsum(weight)])
        shared = np.array(common[size - 1 :])
        return shared / (self.total[item] + sums[size:] - sums[:-size] - shared)


def leaks(batch: pa.RecordBatch, benchmark: Benchmark) -> list[tuple]:
    """(row, item, first word, words, similarity) of each passage of ``batch`` that matches an item.

    Of matching passages that overlap, the most similar one counts.
    """
    w = words(batch.column("text"))
    row, code = shingles(w)
    begin = np.searchsorted(row, np.arange(batch.num_rows + 1))
    place, which = benchmark.finder(code)
    shingle, weight = np.full(len(code), -1), np.ones(len(code))
    shingle[place], weight[place] = which, benchmark.weight[which]

    n = benchmark.anchor_first[which + 1] - benchmark.anchor_first[which]
    hit = np.repeat(place, n)
    item = benchmark.anchor_item[np.arange(len(hit)) + np.repeat(benchmark.anchor_first[which] - (np.cumsum(n) - n), n)]
    order = np.lexsort((hit, item))
    hit, item = hit[order], item[order]
    # Anchors so far apart that no passage around one overlaps a passage around the other are looked at on their own.
    apart = (np.diff(item) != 0) | (np.diff(row[hit]) != 0) | (np.diff(hit) >= 2 * benchmark.n_words[item[1:]])
    cuts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(hit)]]) if len(hit) else np.zeros(1, np.int64)

    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        i, r = int(item[a]), int(row[hit[a]])
        length = int(min(benchmark.n_words[i], w.first[r + 1] - w.first[r]))
        size = max(1, length - SHINGLE_WORDS + 1)
        start, last = max(begin[r], hit[a] - size + 1), min(hit[b - 1], begin[r + 1] - size)
        found = benchmark.similarities(i, shingle[start : last + size], weight[start : last + size], size)
        free = found >= benchmark.similarity - 1e-9
        for k in np.argsort(-found, kind="stable")[: np.count_nonzero(free)].tolist():
            if free[k]:
                free[max(0, k - length + 1) : k + length] = False
                out.append((r, benchmark.ids[i], int(start - begin[r]) + k, length, float(found[k])))
    return sorted(out, key=lambda x: x[0])


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that more than one of ``items`` holds, and the number of items that do."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(distinct_shingles(batch.column("text"))[1].view(np.int64))], names=["code"])

    rows = map_texts(items.select("text"), count, "code long").groupBy("code").count().where("count > 1").collect()
    return np.array([r["code"] for r in rows], np.int64).view(np.uint64), np.array([r["count"] for r in rows], np.int64)


def benchmarks(items: DataFrame, similarity: float) -> list[Benchmark]:
    """The index of all items, in parts of about BENCHMARK_BYTES of text."""
    items = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES
    shared = shared_shingles(items)
    part = lambda k: items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
    return [Benchmark(sorted((r["item_id"], r["text"]) for r in part(k)), similarity, shared) for k in range(parts)]


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): every passage of ``docs`` that matches an item of ``items``.

    Both have a text; other columns are ignored. Texts without a match give no row, so an empty table, a null or an
    empty text gives none. An item needs at least seven words to be told from chance; shorter and null ones match
    nothing. Repeated rows are reported as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"

    def scan(benchmark: Benchmark) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            if not (rows := leaks(batch, benchmark)):
                return None
            columns = [pa.array([r[c] for r in rows]) for c in range(5)]
            return pa.RecordBatch.from_arrays([batch.column("doc_id").take(columns[0]), *columns[1:]], names=[x.split()[0] for x in schema.split(", ")])

        return map_texts(docs, run, schema)

    return reduce(DataFrame.unionByName, map(scan, benchmarks(items, similarity)))


def without_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no passage that matches an item."""

    def clean(benchmark: Benchmark):
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, *_ in leaks(batch, benchmark)]] = False
            return batch.filter(pa.array(keep))

        return run

    for benchmark in benchmarks(items, similarity):
        docs = map_texts(docs, clean(benchmark), docs.schema)
    return docs
