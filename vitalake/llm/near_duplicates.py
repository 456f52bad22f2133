"""Near-duplicate classes by ProbMinHash signatures, banding and exact verification.

1. Each text becomes weighted shingles of five words; one that occurs ``n`` times weighs ``1 + ln(n) / 4``.
2. ProbMinHash: every shingle is a Poisson process whose rate is its weight. Each arrival falls into a random
   component of the signature, and the earliest arrival in a component leaves its shingle there. A shingle stops as
   soon as its next arrival would be later than all components. Two signatures agree in a component with the
   probability Jaccard similarity of the texts.
3. Texts with the same words are merged. The others are sorted by each band of components and, within a band, by
   the components after it, so that even a very large bucket is dealt over many tasks with its most similar texts
   side by side. Neighbours are compared by signature, and a maximum spanning tree is kept of each block: for any
   threshold it connects what all pairs of the block would connect.
4. The kept pairs are verified on the whole texts; the classes are the connected components of what remains.
5. Texts with more possible partners than were kept, and those of buckets too large for one block, go through an exact
   search for similar texts that these links do not connect yet (``rare_shingles``).
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.rare_shingles import unconnected_pairs
from vitalake.llm.tables import IdFilter, stored
from vitalake.llm.text_arrays import map_texts, mix, shingles, slices, words

SIMILARITY = 0.8
COMPONENTS, BAND = 126, 6  # 21 bands of 6: a pair at 0.8 shares one with probability 0.998
BLOCK = 256  # neighbours compared with each other
UNSURE = 0.12  # over three standard deviations of the estimate at 0.8
MORE_PAIRS = 4  # further pairs kept for a text whose best estimate is unsure


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight), sorted by text and shingle, each shingle of a text once."""
    row, code = shingles(words(texts))
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])])) if len(row) else np.zeros(0, np.int64)
    return row[new], code[new], 1 + np.log(np.diff(np.append(new, len(row)))) / 4


def signatures(row: np.ndarray, code: np.ndarray, weight: np.ndarray, n: int, size: int = COMPONENTS) -> np.ndarray:
    """ProbMinHash signatures of ``n`` texts; a text without shingles gets zeros."""
    earliest, winner = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    time, step = np.zeros(len(row)), 0
    while len(row):
        step += 1
        random = mix(code + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        cell = row * size + (mix(random) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, cell, time)
        first = earliest[cell] == time
        winner[cell[first]] = code[first]
        present = np.unique(row)
        latest = np.zeros(n)
        latest[present] = earliest.reshape(n, size)[present].max(axis=1)
        going = time < latest[row]
        row, code, weight, time = row[going], code[going], weight[going], time[going]
    return winner.reshape(n, size)


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, words, keys, sketch): a hash of all words, one key for each band, and 4 bits of each component.

    A text without words is known by its bytes. A null text has null ``words`` and resembles nothing.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n = batch.column("text"), batch.num_rows
        w = words(texts)
        place = np.arange(len(w.code)) - w.first[w.row]
        sums = np.concatenate([[0], np.cumsum(mix(w.code + mix(place)), dtype=np.uint64)]).astype(np.uint64)
        whole = sums[w.first[1:]] - sums[w.first[:-1]]
        for k in np.flatnonzero(np.diff(w.first) == 0):
            whole[k] = int.from_bytes(blake2b((texts[int(k)].as_py() or "").encode(), digest_size=8).digest())
        found = signatures(*weighted_shingles(texts), n)
        bands = found.reshape(n, COMPONENTS // BAND, BAND)
        keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
        for k in range(BAND):
            keys = mix(keys + bands[:, :, k])
        four = (mix(found) & np.uint64(15)).astype(np.uint8)
        packed = four[:, ::2] << 4 | four[:, 1::2]
        offsets = pa.array(np.arange(n + 1) * keys.shape[1], pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(whole.view(np.int64), mask=texts.is_null().to_numpy(zero_copy_only=False)),
                pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
                pa.array([x.tobytes() for x in packed], pa.binary()),
                pa.array(np.diff(w.first) > 0),
            ],
            names=["doc_id", "words", "keys", "sketch", "has_words"],
        )

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, words long, keys array<long>, sketch binary, has_words boolean")


def spanning_pairs(ids: np.ndarray, packed: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of a maximum spanning forest over the estimated similarities of one block, and more where it is unsure.

    A text that may have further partners is paired with itself.
    """
    order = np.argsort(ids, kind="stable")
    ids, packed = ids[order], packed[order]
    four = np.concatenate([packed >> 4, packed & 15], axis=1)
    n, out = len(ids), set()
    near = np.empty((n, n), np.float32)
    for k in range(n):
        near[k] = (four == four[k]).mean(axis=1)
    near = (near - 1 / 16) * 16 / 15
    np.fill_diagonal(near, -1)
    best, parent, outside = near[0].copy(), np.zeros(n, np.int64), np.ones(n, bool)
    outside[0] = False
    for _ in range(n - 1):
        k = int(np.argmax(np.where(outside, best, -2)))
        outside[k] = False
        if best[k] >= similarity - UNSURE:
            out.add((parent[k], k))
        if best[k] < similarity + UNSURE:
            out.update((j, k) for j in np.argsort(-near[k], kind="stable")[:MORE_PAIRS] if near[k, j] >= similarity - UNSURE)
        closer = outside & (near[k] > best)
        best[closer], parent[closer] = near[k][closer], k
    unsure = ((near >= similarity - UNSURE) & (near < similarity + UNSURE)).sum(axis=1)
    crowded = [(int(x), int(x)) for x in ids[unsure > MORE_PAIRS]]
    return crowded + [(int(min(ids[a], ids[b])), int(max(ids[a], ids[b]))) for a, b in out if ids[a] != ids[b]]


def candidate_pairs(distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Distinct pairs (a, b) of texts that share a band and look similar by signature.

    A text is paired with itself if it may have partners besides: in a crowd, in a bucket of several blocks, or in one
    that may go on in another partition.
    """
    width = BAND // 2
    turned = F.expr(f"concat(substring(sketch, (band + 1) * {width} + 1), substring(sketch, 1, (band + 1) * {width}))")
    banded = distinct.select("doc_id", "sketch", F.posexplode("keys").alias("band", "key")).select("key", turned.alias("sketch"), "doc_id")

    def compare(key: np.ndarray, ids: np.ndarray, packed: np.ndarray, border: set[int]) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > BLOCK or int(key[a]) in border:
                out += [(x, x) for x in ids[a:b].tolist()]
            if b - a > 1:
                for k in range(a, max(a + 1, b - BLOCK // 2), BLOCK // 2):
                    out += spanning_pairs(ids[k : min(b, k + BLOCK)], packed[k : min(b, k + BLOCK)], similarity)
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def run(batches):
        held, first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            first = batch.column("key")[0].as_py() if first is None else first
            packed = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            new = (batch.column("key").to_numpy(), batch.column("doc_id").to_numpy(), packed)
            held = new if held is None else tuple(np.concatenate(x) for x in zip(held, new))
            last = int(np.searchsorted(held[0], held[0][-1]))  # where the last bucket begins: it may go on in the next batch
            if last:
                yield compare(*(x[:last] for x in held), {first})
                held = tuple(x[last:] for x in held)
            elif len(held[0]) > 20 * BLOCK:
                yield compare(*held, {first})
                held = tuple(x[-(BLOCK // 2) :] for x in held)
        if held is not None:
            yield compare(*held, {first, int(held[0][-1])})

    return banded.repartitionByRange("key", "sketch").sortWithinPartitions("key", "sketch", "doc_id").mapInArrow(run, "a long, b long").distinct()


def probability_jaccard(code_x: np.ndarray, x: np.ndarray, code_y: np.ndarray, y: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets, whose codes are sorted and distinct."""
    common, i, j = np.intersect1d(code_x, code_y, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    ratio = x[i] / y[j]
    order = np.argsort(ratio)
    a, b, ratio = x[i][order], y[j][order], ratio[order]
    above = x.sum() - np.concatenate([[0], np.cumsum(a)])[np.searchsorted(ratio, ratio, "right")]
    below = y.sum() - b.sum() + np.concatenate([[0], np.cumsum(b)])[np.searchsorted(ratio, ratio, "right")]
    return float((1 / (above / a + below / b)).sum())


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the texts with these distinct ``ids`` (doc_id)."""
    possible = IdFilter(ids).rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return stored(possible.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-duplicate-texts")


def verified(pairs: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose whole texts have at least this similarity: probability Jaccard, or plain Jaccard of the shingles."""
    texts = texts_of(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-duplicate-ids"), docs)
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def check(batches):
        for part in slices(batches, "text_a"):
            left, right = weighted_shingles(part.column("text_a")), weighted_shingles(part.column("text_b"))
            at = [np.searchsorted(side[0], np.arange(part.num_rows + 1)) for side in (left, right)]
            keep = []
            for k in range(part.num_rows):
                x, a, y, b = (side[c][cut[k] : cut[k + 1]] for side, cut in zip((left, right), at) for c in (1, 2))
                plain = len(np.intersect1d(x, y, assume_unique=True)) / max(len(np.union1d(x, y)), 1)
                keep.append(max(plain, probability_jaccard(x, a, y, b)) >= similarity - 1e-9)
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) of every node of ``pairs`` (a, b): the smallest node that it is connected with.

    Alternates two steps until nothing changes: nodes link their larger neighbours, then their smaller ones, to the
    smallest node that they know. Each step combines counts before it shuffles, so a node may have any number of links.
    """
    links, before = stored(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x")).select("x.*").where("u <> v").distinct()
        links = stored(small, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return links.toDF("node", "root")
        before = now


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, copies): the class of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``class_id`` is the smallest doc_id of the class and ``copies`` the number of rows with exactly its words. Texts
    of fewer than five words have one shingle. Texts without words match only if they are equal; a null text is
    alone. Rows with a null doc_id keep a null class unless a row with the same words has an id.
    """
    sketches = stored(sketch(docs), "near-duplicate-sketches")
    copies = sketches.where("words is not null").groupBy("words").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    first = sketches.where("has_words").select("doc_id", "words", "keys", "sketch").join(copies, "words").where("doc_id = first_id").dropDuplicates(["doc_id"]).drop("words", "first_id", "copies")
    pairs = stored(candidate_pairs(stored(first, "near-duplicate-first"), similarity), "near-duplicate-pairs")
    links = stored(verified(pairs.where("a < b"), docs, similarity), "near-duplicate-links")
    roots = components(links)
    crowd = stored(pairs.where("a = b").select(F.col("a").alias("doc_id")), "near-duplicate-crowd")
    if crowd.head(1):
        known = texts_of(crowd, docs).join(roots.toDF("doc_id", "root"), "doc_id", "left").select("doc_id", F.coalesce("root", "doc_id").alias("root"), "text")
        further = stored(unconnected_pairs(known, similarity), "near-duplicate-further")
        roots = components(links.unionByName(verified(further, docs, similarity)))
    named = copies.join(roots, copies.first_id == roots.node, "left").select("words", F.coalesce("root", "first_id").alias("class_id"), "copies")
    return sketches.select("doc_id", "words").join(named, "words", "left").select("doc_id", F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, with all their columns, that come first in their class; a repeated row stays once."""
    classes = stored(near_duplicate_classes(docs, similarity).select("doc_id", "class_id"), "near-duplicate-classes")
    later = stored(classes.where("doc_id <> class_id").select("doc_id").distinct(), "near-duplicates")
    ids = IdFilter(later)
    kept = ids.rows(docs, inside=False).unionByName(ids.rows(docs).join(later, "doc_id", "left_anti").select(docs.columns))
    repeated = classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.head(1):
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
