"""Best-fit packing of texts into token sequences of one length.

Texts are dealt over tasks by a hash, so that sources and copies mix, and packed in blocks of bounded size. A text
longer than a sequence fills whole sequences; the rest of it is packed like any other. The pieces of a block go from
long to short. Bins are kept by their free room; the search begins at the smallest room that holds the piece and goes
on to the next larger until it meets a bin without conflict, which is then the tightest. Bitmaps say which bins hold
a source and which hold a cluster of duplicates. No bin gets two pieces of one cluster, nor two of one source; but a
source with more pieces than half the bins that the block needs is split into as many equal parts as it takes, each of
which counts as a source, so that its pieces are spread evenly instead of leaving bins half empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.text_arrays import Words, shingles, slices, words

CAPACITY = 1024  # words of a sequence
BLOCK_WORDS = 2_000_000  # words packed together
BLOCK_TEXTS = 8192

SCHEMA = "bin_id string, doc_ids array<long>, starts array<long>, lengths array<long>, n_words long, texts array<string>"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each piece. Pieces that are equal in size keep their order; equal bins are taken from the oldest."""
    rooms: list[int] = []  # the free rooms that bins have, in order
    by_room: dict[int, int] = {}  # bitmap of the bins with that room
    with_source, with_cluster = defaultdict(int), defaultdict(int)  # bitmaps of the bins that hold it
    chosen, bins = [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        taken = with_source[sources[k]] | with_cluster[clusters[k]]
        for at in range(bisect_left(rooms, sizes[k]), len(rooms)):
            if fitting := by_room[rooms[at]] & ~taken:
                bit, room = fitting & -fitting, rooms[at]
                by_room[room] ^= bit
                if not by_room[room]:
                    del by_room[room], rooms[at]
                break
        else:
            bit, room = 1 << bins, capacity
            bins += 1
        chosen[k] = bit.bit_length() - 1
        with_source[sources[k]] |= bit
        with_cluster[clusters[k]] |= bit
        if left := room - sizes[k]:
            if left not in by_room:
                insort(rooms, left)
                by_room[left] = 0
            by_room[left] |= bit
    return chosen


def split_sources(sizes: list[int], sources: list, capacity: int) -> list[tuple]:
    """The source of each piece, with the number of its part where a source is too large to be kept apart."""
    most = max(1, sum(sizes) // capacity // 2)
    parts = {source: -(-n // most) for source, n in Counter(sources).items()}
    seen: Counter = Counter()
    out: list[tuple] = [()] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        out[k] = (sources[k], seen[sources[k]] % parts[sources[k]])
        seen[sources[k]] += 1
    return out


def clusters(w: Words, n: int) -> np.ndarray:
    """A key shared by all copies of a text and by most near copies: its smallest shingle hash."""
    row, code = shingles(w)
    smallest = np.full(n, np.iinfo(np.uint64).max)
    np.minimum.at(smallest, row, code)
    return smallest


def pack(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row for each sequence: its pieces in order, as doc_id, first word, number of words and text.

    ``docs`` has doc_id, text and source; other columns are ignored. Every word of every text is in exactly one
    sequence, and the pieces of a text joined in order give the text back, so a text's characters before its first
    word belong to its first piece. Texts without words and null texts have nothing to pack and are left out. A null
    source counts as a source of its own for each row. Repeated rows are packed as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source")).where("text is not null")
    # In one fixed order, so that a repeated task packs the same texts into the same sequences.
    mixed = docs.withColumn("_order", F.xxhash64("doc_id", "text")).repartition("_order").sortWithinPartitions("_order", "doc_id", "source", "text").drop("_order")

    def run(batches):
        from pyspark import TaskContext

        task, block, held, total = TaskContext.get().partitionId(), 0, [], 0
        for batch in slices(batches):
            w = words(batch.column("text"))
            held.append((batch, w.start, w.first, w.begin, clusters(w, batch.num_rows)))
            total += len(w.code)
            if total >= BLOCK_WORDS or sum(x[0].num_rows for x in held) >= BLOCK_TEXTS:
                yield from packed(held, f"{task}-{block}", capacity)
                block, held, total = block + 1, [], 0
        yield from packed(held, f"{task}-{block}", capacity)

    return mixed.mapInArrow(run, SCHEMA)


def packed(held: list[tuple], name: str, capacity: int):
    """Pack one block; yields batches of sequences."""
    pieces, sizes, sources, keys = [], [], [], []
    for batch, start, first, begin, cluster in held:
        for k, (doc_id, source) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist())):
            n = int(first[k + 1] - first[k])
            text = batch.column("text")[k].as_py().encode() if n else b""
            cuts = [0, *(int(start[first[k] + at] - begin[k]) for at in range(capacity, n, capacity)), len(text)]
            for number, at in enumerate(range(0, n, capacity)):
                pieces.append((doc_id, at, min(capacity, n - at), text[cuts[number] : cuts[number + 1]].decode()))
                sizes.append(pieces[-1][2])
                sources.append(source if source is not None else (len(keys),))
                keys.append(int(cluster[k]))
    bins = defaultdict(list)
    for piece, k in zip(pieces, best_fit(sizes, split_sources(sizes, sources, capacity), keys, capacity)):
        bins[k].append(piece)
    order = list(bins)
    for cut in range(0, len(order), 1024):
        rows = [bins[k] for k in order[cut : cut + 1024]]
        columns = [[f"{name}-{k}" for k in order[cut : cut + 1024]], *([[p[c] for p in row] for row in rows] for c in range(3)), [sum(p[2] for p in row) for row in rows], [[p[3] for p in row] for row in rows]]
        kinds = [pa.string(), *[pa.list_(pa.int64())] * 3, pa.int64(), pa.list_(pa.string())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[x.split()[0] for x in SCHEMA.split(", ")])
