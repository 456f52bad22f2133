"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns give the base spans. A skip-chain conditional random field adds to them. Its nodes are the tokens that
hold a digit or an ``@``. Each token's form speaks for a label, neighbouring tokens share a potential, and so do tokens
far apart that repeat each other (the same digits, or the name of an address without its domain), so that a document
labels one entity alike everywhere. The model learns from the base spans of a bounded sample, by pseudo-likelihood; a
token that repeats an entity without matching a pattern itself teaches nothing, as it may well be one. Loopy message
passing over all documents of a batch at once gives each token's marginal probabilities.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.text_arrays import map_texts, utf8

KINDS = ["email", "ip", "card", "phone"]
MAX_SAMPLE = 4000  # documents that the model is fitted on
CERTAIN = 0.95  # marginal probability from which a token is added
FEATURES = 1 << 10
AGREEMENT = 5.0  # potential of equal labels for tokens that repeat each other, before anything is learnt
ROUNDS = 12  # of message passing

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
AROUND = ".,;:!?()[]<>\"'"

SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the strict patterns find: leftmost, without overlap within a kind.

    Every search takes time in proportion to the text, whatever it holds.
    """
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        before = text[max(last, text.rfind("@", 0, m.start()) + 1) : m.start()]
        if name := len(before) - len(before.rstrip(LOCAL)):
            found.append((0, m.start() - name, m.end()))
            last = m.end()
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def form(token: str) -> str:
    """A token's form: runs of digits by length, runs of letters, and its other characters."""
    return re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: f"<{len(m[0])}>", token))[:40]


def bucket(feature: str) -> int:
    return int.from_bytes(sha256(feature.encode()).digest()[:4]) % FEATURES


class Graph:
    """Tokens of many documents with their features and links."""

    def __init__(self, texts: list[str], base: list[list[tuple[int, int, int]]]):
        self.row, self.span, self.label, self.features = [], [], [], []
        self.chain, self.skip = [], []
        known: dict[str, int] = {}
        for row, (text, spans) in enumerate(zip(texts, base)):
            repeated: dict[str, int] = {}
            ordered, at, previous = sorted((s, e, kind) for kind, s, e in spans), 0, None
            for order, m in enumerate(TOKEN.finditer(text)):
                raw = m[0]
                if "@" not in raw and not re.search("[0-9]", raw):
                    continue
                token = raw.strip(AROUND) or raw
                start = m.start() + raw.find(token)
                while at < len(ordered) and ordered[at][1] <= start:
                    at += 1
                inside = next((kind for s, e, kind in ordered[at : at + 4] if s < start + len(token) and start < e), -1)
                n = len(self.row)
                self.row.append(row)
                self.span.append((start, start + len(token)))
                self.label.append(inside + 1)
                shape = form(token)
                self.features.append([known.setdefault(f, bucket(f)) for f in ("form " + shape, "short " + re.sub(r"<\d+>", "9", shape), f"digits {sum(c.isdigit() for c in token)}")])
                if previous == order - 1:
                    self.chain.append((n - 1, n))
                previous = order
                digits = re.sub("[^0-9]", "", token)
                key = token.split("@")[0].lower() if "@" in token or re.search("[^\\W\\d_]", token) else digits
                if len(key) >= 5:
                    if key in repeated:
                        self.skip.append((repeated[key], n))
                    repeated[key] = n
        self.label, self.features = np.array(self.label, np.int64), np.array(self.features, np.int64).reshape(-1, 3)
        self.chain, self.skip = (np.array(x, np.int64).reshape(-1, 2) for x in (self.chain, self.skip))


class Field:
    """Weights: features by label, neighbouring labels, and labels of repeated tokens."""

    def __init__(self, graph: Graph, steps: int = 300, rate: float = 0.3, ridge: float = 1e-4):
        n = len(KINDS) + 1
        self.unary, self.near, self.far = np.zeros((FEATURES, n)), np.zeros((n, n)), AGREEMENT * np.eye(n)
        y, target = graph.label, np.eye(n)[graph.label]
        sure, (a, b) = np.ones(len(y), bool), graph.skip.T
        for x, other in ((a, b), (b, a)):
            sure[x[(y[x] == 0) & (y[other] > 0)]] = False
        chain, skip = (links[sure[links].all(axis=1)] for links in (graph.chain, graph.skip))
        sums = [np.zeros_like(w) for w in (self.unary, self.near, self.far)]
        for _ in range(steps if len(y) else 0):
            scores = self.unary[graph.features].sum(axis=1)
            for links, weight in ((chain, self.near), (skip, self.far)):
                np.add.at(scores, links[:, 1], weight[y[links[:, 0]]])
                np.add.at(scores, links[:, 0], weight[:, y[links[:, 1]]].T)
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            off = (target - p / p.sum(axis=1, keepdims=True)) * sure[:, None]
            slopes = [np.zeros_like(self.unary), np.zeros_like(self.near), np.zeros_like(self.far)]
            for k in range(graph.features.shape[1]):
                np.add.at(slopes[0], graph.features[:, k], off)
            for slope, links in ((slopes[1], chain), (slopes[2], skip)):
                np.add.at(slope, y[links[:, 0]], off[links[:, 1]])
                np.add.at(slope.T, y[links[:, 1]], off[links[:, 0]])
            slopes[2] = (slopes[2] + slopes[2].T) / 2
            for weight, start, slope, total in zip((self.unary, self.near, self.far), (0, 0, AGREEMENT * np.eye(n)), slopes, sums):
                slope = slope / len(y) - ridge * (weight - start)
                total += slope**2
                weight += rate * slope / np.sqrt(total + 1e-12)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Probabilities of each token's labels, by loopy message passing along both kinds of links."""
        own = self.unary[graph.features].sum(axis=1)
        links = np.concatenate([graph.chain, graph.skip])
        weights = np.concatenate([np.repeat(self.near[None], len(graph.chain), 0), np.repeat(self.far[None], len(graph.skip), 0)])
        source, to = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        sent = np.zeros((len(source), own.shape[1]))
        belief = own
        for turn in range(ROUNDS if len(links) else 0):
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + weights, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            sent = (sent + new) / 2 if turn else new
            belief = own.copy()
            np.add.at(belief, to, sent)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def readable(texts: pa.Array) -> np.ndarray:
    """Which texts hold a digit or an ``@`` at all; no others have personal data."""
    text, begin = utf8(texts)
    marks = np.concatenate([[0], np.cumsum(((text >= 0x30) & (text <= 0x39)) | (text == 0x40))])
    return np.flatnonzero(marks[begin[1:]] > marks[begin[:-1]])


def fitted(docs: DataFrame) -> Field:
    """The model learnt from up to MAX_SAMPLE documents of ``docs`` that hold digits or an ``@``, chosen by a hash."""
    some = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("order"))
    n = some.count()
    chosen = some.where(F.pmod(F.xxhash64("order"), F.lit(1 << 20)) < F.lit((1 << 20) * MAX_SAMPLE / max(n, 1)))

    def tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        lines = [" ".join(t if re.search("[0-9@]", t) else "-" for t in TOKEN.findall(text)) for text in texts]
        lines = [re.sub(r"(?:- ){3,}", "- - ", line) for line in lines]
        return pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["text"])

    texts = sorted(r["text"] for r in map_texts(chosen.select("text"), tokens, "text string").collect())
    return Field(Graph(texts, [base_spans(t) for t in texts]))


def all_spans(texts: list[str], field: Field) -> tuple[list, list]:
    """Base spans of each text, and those that the model adds outside them."""
    base = [base_spans(t) for t in texts]
    graph, more = Graph(texts, base), [[] for _ in texts]
    if len(graph.label):
        p = field.marginals(graph)
        best = p[:, 1:].argmax(axis=1)
        for k in np.flatnonzero((graph.label == 0) & (p[np.arange(len(p)), best + 1] >= CERTAIN)):
            more[graph.row[k]].append((int(best[k]), *graph.span[k]))
    return base, more


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    The counts and ``base_sha256`` are of the base spans; ``spans`` also has what the model adds. A span is written
    ``kind:start:end`` in characters from 0, the end exclusive, ordered by kind and start. A null text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    field = fitted(docs)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = readable(batch.column("text"))
        base, more = all_spans(batch.column("text").take(pa.array(rows)).to_pylist(), field)
        counts = np.zeros((len(KINDS), batch.num_rows), np.int64)
        hashes, spans = [sha256(b"").hexdigest()] * batch.num_rows, [""] * batch.num_rows
        for row, found, added in zip(rows, base, more):
            for kind, _, _ in found:
                counts[kind, row] += 1
            hashes[row], spans[row] = sha256(joined(found).encode()).hexdigest(), joined(found + added)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts), pa.array(hashes, pa.string()), pa.array(spans, pa.string())], names=[x.split()[0] for x in SCHEMA.split(", ")])

    return map_texts(docs, find, SCHEMA)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as ``[email]``.

    All rows and columns stay as they are but for ``text``.
    """
    field = fitted(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, rows = batch.column("text"), readable(batch.column("text"))
        changed = texts.to_pylist()
        for row, found, added in zip(rows, *all_spans([changed[r] for r in rows], field)):
            parts, at = [], 0
            for start, end, kind in sorted((s, e, kind) for kind, s, e in found + added):
                if start >= at:
                    parts += [changed[row][at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            changed[row] = "".join(parts) + changed[row][at:]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(changed, texts.type))

    return map_texts(docs, replace, docs.schema)
