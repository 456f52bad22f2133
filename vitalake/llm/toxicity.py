"""Toxicity scores from a lexicon that also catches misspelled terms, and from the context of each term.

The lexicon is learnt: words that toxic texts use much more often than others, counted once for each word that
precedes them, so that copies of one text do not vote many times. A test of significance over all words at once decides
which belong to it, so rare terms do too if their use is clear. All terms form a trie, and the Levenshtein automata
of distance one are intersected with it into one table of states, through which all words of a batch run letter by
letter. A hit between quotation marks or after a word of reporting counts apart from an open one. A logistic
regression over these counts gives the score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.samples import labelled_sample
from vitalake.llm.tables import stored
from vitalake.llm.text_arrays import Finder, Words, map_texts, mix, word_codes, words

PER_LABEL = 3000  # texts of each label that the lexicon and the scores are learnt from, about
MIN_USES = 5  # fewer can never tell a term from chance
MIN_LIFT = 10.0  # times more often than in other texts
CHANCE = 0.01  # share of the lexicon that may have come in by chance
FUZZY_LENGTH = 5  # shorter terms must be spelled right
FUZZY_BYTES = 64  # longer ones too
CONTEXT = 4  # words before a hit that may report it, and in which a quotation opens
THRESHOLD = 0.7

# Words by which a text reports what others say.
REPORTING = ["said", "says", "wrote", "writes", "called", "calls", "quote", "quoted", "quoting", "word", "term"]
# Quotation marks: ASCII, and the last bytes of the UTF-8 forms of typographic ones.
QUOTES = [0x22]
TYPOGRAPHIC = [0x9C, 0x9D, 0x9E, 0x98, 0x99]


class Lexicon:
    """The intersection of a trie of terms with their Levenshtein automata, as a table: state and letter to state."""

    def __init__(self, terms: list[str]):
        self.terms = [t.encode() for t in terms if len(t.encode()) <= FUZZY_BYTES]
        self.whole = Finder(np.concatenate([np.zeros(0, np.uint64), *[word_codes(t) for t in terms if len(t.encode()) > FUZZY_BYTES]]))
        children, ending, longest = [{}], [None], [0]
        for term in self.terms:
            node = 0
            longest[0] = max(longest[0], len(term))
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ending.append(None)
                    longest.append(0)
                node = children[node][letter]
                longest[node] = max(longest[node], len(term))
            ending[node] = len(term)

        def close(states: set[tuple[int, int]]) -> frozenset:
            """Add what is reached by leaving out a letter; drop an edit where the same place is reached without one."""
            states |= {(to, 1) for node, edits in states if edits == 0 for to in children[node].values() if longest[to] >= FUZZY_LENGTH}
            return frozenset((node, edits) for node, edits in states if edits == 0 or (node, 0) not in states)

        letters = sorted({x for term in self.terms for x in term})
        self.column = np.full(256, len(letters), np.int32)  # of each byte in the table; the last one is for all others
        self.column[letters] = np.arange(len(letters))
        start = close({(0, 0)})
        number, todo, rows = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(letters) + 1)}
        while todo:
            states = todo.pop()
            row = []
            for letter in [*letters, None]:
                to = set()
                for node, edits in states:
                    if letter in children[node]:
                        to.add((children[node][letter], edits))
                    if edits == 0 and longest[node] >= FUZZY_LENGTH:
                        to |= {(node, 1), *((x, 1) for x in children[node].values() if longest[x] >= FUZZY_LENGTH)}
                to = close(to)
                if to not in number:
                    number[to] = len(number)
                    todo.append(to)
                row.append(number[to])
            rows[number[states]] = row
        self.next = np.array([rows[k] for k in range(len(rows))], np.int32)
        self.edits = np.full(len(rows), 2, np.int8)  # of the nearest term that ends here; 2: none
        for states, k in number.items():
            for node, edits in states:
                if ending[node] and (edits == 0 or ending[node] >= FUZZY_LENGTH):
                    self.edits[k] = min(self.edits[k], edits)
        self.longest = longest[0]

    def match(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words (by their number) within one edit of a term, and whether they are misspelled."""
        at = np.flatnonzero(end - start <= self.longest + 1)
        state, found = np.ones(len(at), np.int32), []
        place = start[at]
        while len(at):
            done = place == end[at]
            hit = done & (self.edits[state] < 2)
            found.append((at[hit], self.edits[state[hit]]))
            going = ~done
            at, state, place = at[going], state[going], place[going]
            state = self.next[state, self.column[text[place]]]
            alive = state > 0
            at, state, place = at[alive], state[alive], place[alive] + 1
        which = np.concatenate([x[0] for x in found] or [np.zeros(0, np.int64)])
        order = np.argsort(which)
        return which[order], np.concatenate([x[1] for x in found] or [np.zeros(0, np.int8)])[order] > 0


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """For each text: open and quoted hits, spelled right and wrong (logarithms of the counts), and their density."""
    w = words(texts)
    hit, wrong = lexicon.match(w.text, w.start, w.end)
    whole = lexicon.whole(w.code)[0]
    hit, wrong = np.concatenate([hit, whole]), np.concatenate([wrong, np.zeros(len(whole), bool)])
    row = w.row[hit]
    counts = np.zeros((len(texts), 4))
    np.add.at(counts, (row, wrong + 2 * quoted(w, hit)), 1)
    density = counts[:, :2].sum(axis=1) / np.maximum(np.diff(w.first), 1)
    return np.column_stack([np.log1p(counts), np.minimum(density * 20, 1)])


def quoted(w: Words, hit: np.ndarray) -> np.ndarray:
    """Whether each hit stands in a short quotation or follows a word of reporting."""
    text = w.text
    mark = np.isin(text, QUOTES)
    mark[2:] |= (text[:-2] == 0xE2) & (text[1:-1] == 0x80) & np.isin(text[2:], TYPOGRAPHIC)
    marks = np.concatenate([[0], np.cumsum(mark)])
    row = w.row[hit]
    first, last = np.maximum(hit - CONTEXT, w.first[row]), np.minimum(hit + CONTEXT, w.first[row + 1] - 1)
    opens = np.where(first == w.first[row], w.begin[row], w.start[first] - 1 if len(hit) else 0)
    closes = np.where(last == w.first[row + 1] - 1, w.begin[row + 1], w.end[last] + 1 if len(hit) else 0)
    between = (marks[w.start[hit]] > marks[np.maximum(opens, 0)]) & (marks[np.minimum(closes, len(text))] > marks[w.end[hit]])
    reports = np.zeros(len(w.code) + 1, np.int64)
    reports[Finder(np.concatenate([word_codes(x) for x in REPORTING]))(w.code)[0] + 1] = 1
    reports = np.cumsum(reports)
    return between | (reports[hit] > reports[first])


def significant(counts: dict[tuple[int, int], int], share: float) -> set[tuple[int, int]]:
    """Which (toxic, other) uses are one-sided, and too much so for chance by the rule of Benjamini and Hochberg.

    ``counts`` has the number of words with each pair of uses, and ``share`` is that of toxic texts among all.
    """
    scale = [math.log(share), math.log(1 - share)]

    def tail(toxic: int, other: int) -> float:
        """The chance of at most ``other`` uses elsewhere."""
        n = toxic + other
        return sum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + (n - k) * scale[0] + k * scale[1]) for k in range(other + 1))

    # Other words count as tests, but need no exact chance.
    chance = {(t, o): tail(t, o) if t / share >= MIN_LIFT * (o + 0.5) / (1 - share) else 1.0 for t, o in counts}
    tests, seen, limit = sum(counts.values()), 0, -1.0
    for pair in sorted(counts, key=chance.get):
        seen += counts[pair]
        if chance[pair] <= CHANCE * seen / tests:
            limit = chance[pair]
    return {pair for pair in counts if chance[pair] <= limit}


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Terms that mark toxic texts in ``sample`` (doc_id, text, toxic)."""

    def contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = words(batch.column("text"))
        before = np.concatenate([[0], w.code[:-1]]).astype(np.uint64)
        before[w.first[:-1][np.diff(w.first) > 0]] = 0
        toxic = np.array([x == 1 for x in batch.column("toxic").to_pylist()])[w.row] if len(w.row) else np.zeros(0, bool)
        _, at = np.unique(mix(before) + w.code * np.uint64(2) + toxic.astype(np.uint64), return_index=True)
        found = [bytes(w.text[a:b]).decode() for a, b in zip(w.start[at], w.end[at])]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(before[at].view(np.int64)), pa.array(toxic[at])], names=["word", "before", "toxic"])

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return []
    seen = map_texts(sample.select("text", "toxic"), contexts, "word string, before long, toxic boolean").distinct()
    counts = seen.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    used = stored(counts.where(F.col("toxic") + F.col("other") >= MIN_USES), "toxicity-words")
    pairs = {(r["toxic"], r["other"]): r["count"] for r in used.groupBy("toxic", "other").count().collect()}
    clear = sorted(significant(pairs, n[1] / (n[0] + n[1])))
    if not clear:
        return []
    pair = used.sparkSession.createDataFrame(clear, "toxic long, other long")
    return [r["word"] for r in used.join(pair, ["toxic", "other"]).select("word").orderBy("word").collect()]


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``labels`` has doc_id and toxic (0 or 1; others and nulls teach nothing). Only labels of rows where ``training``
    is true are learnt from. Texts without a hit share one low score, empty and null ones too. Without labels of both
    kinds nothing can be learnt and every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labelled_sample(labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where(training & F.col("toxic").isin(0, 1)), "toxic", PER_LABEL, "toxicity-labels")
    label = {r["doc_id"]: r["toxic"] for r in known.collect()}
    ids = np.sort(np.array([x for x in label if x is not None], np.int64))

    def pick(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), ids)
        some = batch.filter(pa.array(found))
        return pa.RecordBatch.from_arrays([*some.columns, pa.array([label[x] for x in some.column("doc_id").to_pylist()], pa.int32())], names=["doc_id", "text", "toxic"])

    sample = stored(map_texts(docs, pick, "doc_id long, text string, toxic int"), "toxicity-sample")
    terms = learn_lexicon(sample)
    lexicon = Lexicon(terms)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = features(batch.column("text"), lexicon)
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(x.tolist(), pa.list_(pa.float64()))], names=["toxic", "x"])

    rows = map_texts(sample.select("text", "toxic"), measure, "toxic int, x array<double>").collect()
    weights = fit(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])) if terms else None

    def rate(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.zeros(batch.num_rows)
        if weights is not None:
            x = features(batch.column("text"), lexicon)
            scores = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    held_out = F.coalesce(~training, F.lit(True)).alias("held_out")
    return map_texts(docs.select("doc_id", "text", held_out), rate, "doc_id long, held_out boolean, score double, predicted int")
