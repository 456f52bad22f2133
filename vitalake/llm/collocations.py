"""Phrases whose words stand together more often than chance would have it.

1. Every run of up to five words is hashed to a cell, and the cells are counted in ranges. A phrase can only be frequent
   if its cell is, so all others are left behind before any text is shuffled.
2. Each shard of texts sorts its remaining phrases and builds a weighted automaton of their counts for each prefix range.
3. The automata of one range are united and their weights added up.
4. The parts of each phrase are looked up by composing an automaton of the wanted parts with the counts of their range.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.count_transducer import CountTransducer
from vitalake.llm.tables import IdFilter, places, stored
from vitalake.llm.text_arrays import LOWER, Words, mix, slices, words

LONGEST = 5  # words of a phrase
RANGE_BYTES = 1 << 23  # text whose cells, or phrases, one range holds
HELD_CODES = 1 << 21  # hashed phrases that a task gathers before it counts and sends them
HELD_PHRASES = 1 << 19  # different frequent phrases that a task gathers before it sends their automata
UNKNOWN = "und"

_BYTE = np.arange(256)
BREAKS = np.isin(_BYTE, list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = ~BREAKS & ~np.isin(_BYTE, list(b" \t"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def phrase_codes(texts: pa.Array, langs: list[str]) -> tuple[Words, list[np.ndarray], list[np.ndarray]]:
    """The words of ``texts``, and for phrases of 1 to ``LONGEST`` words where they start and their hashes by language."""
    w = words(texts, IN_WORD)
    n = len(w.code)
    broken = np.concatenate([[0], np.cumsum(BREAKS[w.text])])[w.start]
    piece = np.flatnonzero(np.concatenate([[True], (broken[1:] != broken[:-1]) | (w.row[1:] != w.row[:-1])])) if n else np.zeros(0, np.int64)
    end = np.repeat(np.append(piece[1:], n), np.diff(np.append(piece, n))) if n else piece
    salts = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
    code = np.array([salts[x] for x in langs], np.uint64)[w.row] if n else np.zeros(0, np.uint64)
    starts, codes, at = [], [], np.arange(n)
    for length in range(1, LONGEST + 1):
        at = at[at + length <= end[at]]
        code = mix(code[: len(at)] * _STEP + w.code[at + length - 1]) if length == 1 else mix(code * _STEP + w.code[at + length - 1])
        starts.append(at)
        codes.append(code)
        code = code[at + length < end[at]]
    return w, starts, codes


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers by byte, all lowest ones first: the upper bytes of small numbers then compress to almost nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.uint64)


def added_up(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with the sum of its counts."""
    code, at = np.unique(np.concatenate(codes), return_inverse=True)
    return code, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def languages(batch: pa.RecordBatch) -> list[str]:
    return batch.column("lang").fill_null(UNKNOWN).to_pylist()


def frequent_cells(docs: DataFrame, least: int, bits: int) -> DataFrame:
    """(doc_id) of every cell that at least ``least`` phrases fall into; its upper ``bits`` are its range."""

    def count(codes: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.concatenate(codes)
        codes.clear()
        cells >>= np.uint64(32 - bits)
        cells.sort()
        new = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        cells, n = cells[new], np.diff(new, append=len(cells))
        cut = np.searchsorted(cells, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
        steps = [np.diff(cells[a:b] & np.uint64(0xFFFFFFFF), prepend=np.uint64(0)) for _, a, b in parts]
        arrays = [pa.array([k for k, *_ in parts], pa.int32()), pa.array(map(packed, steps), pa.binary()), pa.array([packed(np.minimum(n[a:b], 2**32 - 1)) for _, a, b in parts], pa.binary())]
        return pa.RecordBatch.from_arrays(arrays, names=["part", "cells", "counts"])

    def hashed(batches):
        held, size = [], 0
        for part in slices(batches):
            codes = phrase_codes(part.column("text"), languages(part))[2]
            held += codes
            size += sum(map(len, codes))
            if size > HELD_CODES:
                yield count(held)
                held, size = [], 0
        if size:
            yield count(held)

    def frequent(part: int, cells: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        both = np.concatenate([cell << np.uint64(32) | n for cell, n in zip(cells, counts)])
        both.sort()
        cells, sums = both >> np.uint64(32), np.concatenate([[0], np.cumsum(both & np.uint64(0xFFFFFFFF), dtype=np.int64)])
        new = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        often = np.diff(sums[np.append(new, len(cells))]) >= least
        return pa.RecordBatch.from_arrays([pa.array((cells[new[often]] | np.uint64(part) << np.uint64(32)).astype(np.int64))], names=["doc_id"])

    def add_up(batches):
        at, cells, counts = None, [], []
        for batch in batches:
            for part, steps, n in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    if cells:
                        yield frequent(at, cells, counts)
                    at, cells, counts = part, [], []
                cells.append(np.cumsum(unpacked(steps), dtype=np.uint64))
                counts.append(unpacked(n))
        if cells:
            yield frequent(at, cells, counts)

    sent = docs.mapInArrow(hashed, "part int, cells binary, counts binary")
    return sent.repartition(1 << bits, "part").sortWithinPartitions("part").mapInArrow(add_up, "doc_id long")


def prefix_range(lang: str, key: tuple[str, ...], ranges: int) -> int:
    """The range of a phrase: all with the same language and first two words share one."""
    return crc32(" ".join((lang, *key[:2])).encode()) % ranges


def shard_automata(docs: DataFrame, cells: IdFilter, bits: int, ranges: int) -> DataFrame:
    """(part, automaton): counts of frequent phrases, by shard of texts and prefix range.

    A key is the language and the words; the language alone counts all its words.
    """
    size, table = cells.size, cells.table

    def build(keys: dict[int, tuple], codes: list[np.ndarray], counts: list[np.ndarray], total: dict[str, int]) -> pa.RecordBatch:
        found: dict[int, list] = {}
        if codes:
            code, total_n = added_up(codes, counts)
            for key, n in zip(map(keys.__getitem__, code.tolist()), total_n.tolist()):
                found.setdefault(prefix_range(key[0], key[1:], ranges), []).append((key, n))
        for lang, n in total.items():
            found.setdefault(prefix_range(lang, (), ranges), []).append(((lang,), n))
        return automaton_rows((part, CountTransducer.build(sorted(entries))) for part, entries in found.items())

    def run(batches):
        keys, codes, counts, total, known = {}, [], [], {}, {}
        for part in slices(batches):
            langs = languages(part)
            w, starts, hashes = phrase_codes(part.column("text"), langs)
            for lang, n in zip(langs, np.diff(w.first).tolist()):
                total[lang] = total.get(lang, 0) + n
            likely = np.ones(len(w.code) + 1, bool)
            for length, (start, code) in enumerate(zip(starts, hashes), 1):
                maybe = likely[start] & likely[start + 1] if length > 1 else likely[start]
                start, code = start[maybe], code[maybe]
                at = places((code >> np.uint64(32 - bits)).astype(np.int64), size)
                hit = (table.value[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(axis=0)
                likely = np.zeros(len(w.code) + 1, bool)
                likely[start[hit]] = True
                code, place, n = np.unique(code[hit], return_index=True, return_counts=True)
                codes.append(code)
                counts.append(n)
                for c, k in zip(code.tolist(), start[hit][place].tolist()):
                    if c not in keys:
                        key = (langs[w.row[k]], *(w.text[a:b].tobytes().decode() for a, b in zip(w.start[k : k + length], w.end[k : k + length])))
                        keys[c] = tuple(known.setdefault(x, x) for x in key)  # each word is held once
            if len(keys) > HELD_PHRASES:
                yield build(keys, codes, counts, total)
                keys, codes, counts, total, known = {}, [], [], {}, {}
            elif sum(map(len, codes)) > HELD_CODES:
                codes, counts = ([x] for x in added_up(codes, counts))
        yield build(keys, codes, counts, total)

    return docs.mapInArrow(run, "part int, " + CountTransducer.SCHEMA)


def automaton_rows(parts: Iterator[tuple[int, CountTransducer]]) -> pa.RecordBatch:
    parts = list(parts)
    types = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
    columns = [pa.array([getattr(x, c) for _, x in parts], pa.list_(t)) for c, t in zip(CountTransducer.COLUMNS, types)]
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in parts], pa.int32()), *columns], names=["part", *CountTransducer.COLUMNS])


def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, CountTransducer, dict]]:
    """Each row's range, automaton and all columns."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
            yield row["part"], CountTransducer(*(row[c] for c in CountTransducer.COLUMNS)), row


def united(shards: DataFrame, ranges: int) -> DataFrame:
    """One automaton for each prefix range, with the counts of all shards added up."""

    def run(batches):
        at, held = None, []
        for part, automaton, _ in automata(batches):
            if part != at and held:
                yield automaton_rows([(at, held[0].union(*held[1:]))])
                held = []
            at = part
            held.append(automaton)
        if held:
            yield automaton_rows([(at, held[0].union(*held[1:]))])

    return shards.repartition(ranges, "part").sortWithinPartitions("part").mapInArrow(run, shards.schema)


def frequent_phrases(counts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, a): phrases of two words or more that occur at least ``least`` times, as lists of words."""

    def run(batches):
        for _, automaton, _ in automata(batches):
            rows = [(key[0], list(key[1:]), n) for key, n in automaton.entries() if len(key) > 2 and n >= least]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.list_(pa.string()), pa.int64()))], names=["lang", "words", "a"])

    return counts.mapInArrow(run, "lang string, words array<string>, a long")


def look_up(wanted: DataFrame, counts: DataFrame, ranges: int) -> DataFrame:
    """(lang, words, n) for the distinct phrases ``wanted`` (lang, words), an empty one giving all words of the language."""
    part = F.crc32(F.array_join(F.concat(F.array("lang"), F.slice("words", 1, 2)), " ").cast("binary")) % ranges
    asked = wanted.select(part.cast("int").alias("part"), F.concat(F.array("lang"), "words").alias("key"))
    both = counts.withColumn("key", F.lit(None).cast("array<string>")).unionByName(asked, allowMissingColumns=True)

    def run(batches):
        def answer(automaton, keys):
            found = list(automaton.compose(CountTransducer.build((k, 0) for k in keys))) if keys else []
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(([k[0] for k, _ in found], [k[1:] for k, _ in found], [n for _, n in found]), (pa.string(), pa.list_(pa.string()), pa.int64()))], names=["lang", "words", "n"])

        held, keys = None, []
        for batch in batches:
            asks = batch.column("key")
            for k in range(batch.num_rows):
                if asks[k].is_valid:
                    keys.append(tuple(asks[k].as_py()))
                else:
                    if keys:
                        yield answer(held, keys)
                    held, keys = next(automata(iter([batch.slice(k, 1)])))[1], []
        if keys:
            yield answer(held, keys)

    return both.repartition(ranges, "part").sortWithinPartitions("part", F.col("key").asc_nulls_first()).mapInArrow(run, "lang string, words array<string>, n long")


def mine_collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of 2 to 5 words of each language.

    ``docs`` has text and lang; other columns are ignored. Texts are lower-cased (A-Z), split into pieces at sentence
    marks and line ends, and those into words at spaces and tabs. Null texts are empty; a null language is ``und``.
    A phrase must occur ``a >= least`` times. Cut in two parts that occur ``l`` and ``r`` times among all ``n`` words, it
    scores ``1000 * a * n / (l * r)``, rounded down; its worst cut counts, of equal ones the first. A phrase that
    occurs only within a longer one is left out. Ranks follow score, count and phrase. Counts are exact for every text:
    the hashed cells only rule phrases out. An empty table has no phrases.
    """
    docs = docs.select("text", "lang")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // RANGE_BYTES).bit_length())
    ranges = 1 << bits
    cells = IdFilter(stored(frequent_cells(docs, least, bits), "phrase-cells"))
    counts = stored(united(shard_automata(docs, cells, bits, ranges), ranges), "phrase-counts")
    phrases = stored(frequent_phrases(counts, least), "phrases")

    length = F.size("words")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cut = cut.select("lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, length).alias("tail"))
    asked = cut.select("lang", F.explode(F.array("head", "tail", F.slice("words", 1, 0))).alias("words")).distinct()
    found = stored(look_up(asked, counts, ranges), "phrase-parts")

    def of(part: str, name: str) -> DataFrame:
        return found.select("lang", F.col("words").alias(part), F.col("n").alias(name))

    totals = found.where("size(words) = 0").select("lang", "n")
    parts = cut.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    exact = {c: f"cast({c} as decimal(17,0))" for c in "anlr"}
    parts = parts.withColumn("score", F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})"))
    scored = parts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Between a phrase and any longer one that always surrounds it lies one with a single word more.
    inner = phrases.where(length > 2).select("lang", F.explode(F.array(F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1))).alias("words"), "a")
    covered = inner.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "words"], "left").where("longer is null or longer < a").withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
