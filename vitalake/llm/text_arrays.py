"""Words and shingles of whole texts as numpy arrays, read straight from Arrow's UTF-8 buffers.

A word is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z lower-cased.
Each word is known by a 64-bit hash of its bytes, so tasks compare numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20  # text handled at once; a longer single text is handled alone
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits, one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256)
IS_WORD = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)
_BYTE_CODE = mix(_BYTE.astype(np.uint64) + np.uint64(_BASE))
_powers = {k: np.ones(1, np.uint64) for k in (_BASE, pow(_BASE, -1, 1 << 64))}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Words(NamedTuple):
    text: np.ndarray  # the bytes of all texts, A-Z lower-cased
    begin: np.ndarray  # where each text begins in ``text``; one more entry ends the last
    start: np.ndarray  # where each word begins in ``text``
    end: np.ndarray
    code: np.ndarray  # hash of each word
    row: np.ndarray  # the text each word belongs to
    first: np.ndarray  # number of the first word of each text; one more entry ends the last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` end to end, and where each text begins; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    begin = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8)[begin[0] : begin[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, begin - begin[0]


def words(texts: pa.Array, is_word: np.ndarray = IS_WORD) -> Words:
    """Split ``texts`` into words: runs of bytes for which the table ``is_word`` holds true."""
    text, begin = utf8(texts)
    text = LOWER[text]
    inside = is_word[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[begin] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[text] * powers(_BASE, len(text)), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(text) + 1)
    code = mix((sums[end] - sums[start]) * inverse[start])
    first = np.searchsorted(start, begin)
    return Words(text, begin, start, end, code, np.repeat(np.arange(len(begin) - 1), np.diff(first)), first)


def word_codes(phrase: str) -> np.ndarray:
    """Hashes of the words of one phrase."""
    return words(pa.array([phrase])).code


def shingles(w: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a text with fewer words has one shingle of them all."""
    n = len(w.code)
    last = w.first[w.row + 1] if n else np.zeros(0, np.int64)
    at, code = np.arange(n), np.zeros(n, np.uint64)
    padded = np.concatenate([w.code, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[k : k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        code += np.where(at + k < last, part, np.uint64(0))
    keep = (at + size <= last) | (at == w.first[w.row])
    return w.row[keep], mix(code[keep])


class Finder:
    """Finds the places of a few wanted codes in a long array."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = np.unique(wanted)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.wanted & np.uint64(0xFFFF)] = True

    def __call__(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of wanted codes, and the number of the wanted code at each."""
        at = np.flatnonzero(self.maybe[code & np.uint64(0xFFFF)])
        if not len(self.wanted) or not len(at):
            return at[:0], at[:0]
        which = np.minimum(np.searchsorted(self.wanted, code[at]), len(self.wanted) - 1)
        hit = self.wanted[which] == code[at]
        return at[hit], which[hit]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        at, total = 0, 0
        for k, size in enumerate(sizes.tolist()):
            if k > at and total + size > SLICE_BYTES:
                yield batch.slice(at, k - at)
                at, total = k, 0
            total += size
        if at < len(sizes):
            yield batch.slice(at)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, text: str = "text") -> DataFrame:
    """Apply ``function`` to slices of ``df``; it returns a batch of ``schema``, or None for no rows."""

    def run(batches):
        for part in slices(batches, text):
            if (out := function(part)) is not None:
                yield out

    return df.mapInArrow(run, schema)
