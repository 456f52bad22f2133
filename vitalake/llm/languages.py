"""Language identification with a string kernel.

A text is the set of its n-grams of one to three bytes (a blended spectrum, by presence). The kernel of two texts is
the number of n-grams they share, divided by the geometric mean of what each has. Landmark texts give every text its
Nyström coordinates, and kernel ridge regression separates each language from the rest. A batch is scored by matrix
products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.samples import labelled_sample
from vitalake.llm.text_arrays import LOWER, map_texts, utf8

BUCKETS = 1 << 13
PER_LANGUAGE = 400  # texts of each language that the classifier is fitted on, about
LANDMARKS = 40  # of each language
RIDGE = 1e-2
UNKNOWN = "und"


def spectrum(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams each text has; digits, signs and spaces count as one space."""
    text, begin = utf8(texts)
    text = LOWER[text]
    text = np.where((text >= 0x61) & (text <= 0x7A) | (text >= 0x80), text, 0x20).astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(begin))
    present = np.zeros((len(texts), BUCKETS), np.float32)
    gram, length = text, len(text)
    for n in (1, 2, 3):
        if n > 1:
            gram = gram[: length - n + 1] << np.uint64(8) | text[n - 1 :]
        whole = row[: len(gram)] == row[n - 1 :]
        bucket = (gram[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 13)
        present[row[: len(gram)][whole], bucket.astype(np.int64)] = 1
    return present


class Classifier:
    """One-versus-rest kernel ridge regression over Nyström coordinates."""

    def __init__(self, present: np.ndarray, languages: list[str]):
        self.languages = sorted(set(languages))
        labels = np.array([self.languages.index(x) for x in languages])
        chosen = np.concatenate([np.flatnonzero(labels == k)[:LANDMARKS] for k in range(len(self.languages))])
        self.landmarks = self.normal(present[chosen])
        value, vector = np.linalg.eigh(self.kernel(present[chosen]).astype(float))
        root = vector / np.sqrt(np.maximum(value, 1e-6))
        x = self.kernel(present) @ root
        y = np.where(labels[:, None] == np.arange(len(self.languages)), 1.0, -1.0)
        self.weights = (root @ np.linalg.solve(x.T @ x + RIDGE * len(x) * np.eye(x.shape[1]), x.T @ y)).astype(np.float32)

    @staticmethod
    def normal(present: np.ndarray) -> np.ndarray:
        return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))

    def kernel(self, present: np.ndarray) -> np.ndarray:
        return self.normal(present) @ self.landmarks.T

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text, and its value from 0 to 1."""
        scores = self.kernel(spectrum(texts)) @ self.weights
        best = scores.argmax(axis=1)
        return best, np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1).astype(float)


def predict_languages(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row of ``docs`` (doc_id, text, lang; other columns are ignored).

    Only rows where ``training`` is true are learnt from; the rest are held out. A null text and one without any
    letter is ``und`` with score 0, and so is every text if there is nothing to learn from.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", F.coalesce(~training, F.lit(True)).alias("held_out"))
    sample = labelled_sample(docs.where("not held_out and text rlike '\\\\p{L}'"), "lang", PER_LANGUAGE, "language-sample")

    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = np.packbits(spectrum(batch.column("text")).astype(bool), axis=1)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array([x.tobytes() for x in packed], pa.binary())], names=["doc_id", "lang", "present"])

    known = sorted(map(tuple, map_texts(sample.select("doc_id", "text", "lang"), gather, "doc_id long, lang string, present binary").collect()))
    model = None
    if known:
        present = np.unpackbits(np.frombuffer(b"".join(r[2] for r in known), np.uint8).reshape(len(known), -1), axis=1).astype(np.float32)
        model = Classifier(present, [r[1] for r in known])

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        readable = batch.column("readable").to_numpy(zero_copy_only=False)
        names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
        if model:
            best, found = model.predict(batch.column("text"))
            names = [model.languages[k] if r else UNKNOWN for k, r in zip(best, readable)]
            scores = np.where(readable, found, 0.0)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "held_out", "lang_pred", "score"])

    readable = F.expr("coalesce(text rlike '\\\\p{L}', false)").alias("readable")
    return map_texts(docs.select("doc_id", "text", "held_out", readable), predict, "doc_id long, held_out boolean, lang_pred string, score double")
