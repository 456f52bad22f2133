"""Licence scan: which licence phrases and notices a text holds, and where.

Every template (a phrase or a whole notice) is posted under its rarest word with that word's position. A text's
occurrences of such words are looked up, each one fixes where the template would have to start, and the other
words are compared at their relative positions. A notice counts if its key phrase is there in full and at least
``MIN_SHARE`` of its words agree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.text_arrays import Finder, map_texts, word_codes, words

# Phrases that name a licence by themselves, with the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, notice, key phrase): wordings by which licences are usually granted.
NOTICES = [
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nc-sa-4.0", "licensed under cc by nc sa 4 0", "cc by nc sa 4 0"),
    ("cc0-1.0", "released under cc0 1 0 universal", "cc0 1 0"),
]

MIN_SHARE = 0.7

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many texts each word of ``vocabulary`` (hashes) occurs; counted over all of ``docs``."""
    find = Finder(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        w = words(batch.column("text"))
        at, which = find(w.code)
        pairs = np.unique(w.row[at] * len(find.wanted) + which)
        n = np.bincount(pairs % len(find.wanted), minlength=len(find.wanted))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["word", "texts"])

    rows = map_texts(docs.select("text"), count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    return {int(find.wanted[r["word"]]): r["texts"] for r in rows}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    ``n_base`` counts the places of ``phrases``; ``first_word`` and ``last_word`` are their smallest and largest
    start, in words from 0, or null. ``labels`` adds the notices found. ``score`` is the largest share of agreeing
    words among all found templates, 0 if there is none. A null or empty text has no words and no labels.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    templates = [(label, word_codes(p), np.arange(len(word_codes(p))), True) for p, label in phrases.items()]
    for label, notice, key in notices:
        full, part = word_codes(notice), word_codes(key)
        at = next(k for k in range(len(full)) if np.array_equal(full[k : k + len(part)], part))
        templates.append((label, full, np.arange(at, at + len(part)), False))
    seen = document_frequencies(docs, np.concatenate([t[1] for t in templates]))
    rarity = {word: -math.log1p(n) for word, n in seen.items()}
    index = []  # (word, its position in the template, template)
    for k, (_, full, key, _) in enumerate(templates):
        at = max(key, key=lambda p: rarity.get(int(full[p]), 0.0))
        index.append((full[at], int(at), k))
    find = Finder(np.array([word for word, _, _ in index], np.uint64))
    posted = [[(at, k) for word, at, k in index if word == wanted] for wanted in find.wanted]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        w, n = words(batch.column("text")), batch.num_rows
        count, low, high = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        score, base, more = np.zeros(n), {}, {}
        places, which = find(w.code)
        for number in np.unique(which):
            for at, k in posted[number]:
                label, full, key, is_phrase = templates[k]
                here = places[which == number]
                row, start = w.row[here], here - at
                same = np.zeros((len(full), len(here)), bool)
                for p, word in enumerate(full):
                    q = start + p
                    inside = (q >= w.first[row]) & (q < w.first[row + 1])
                    same[p] = inside & (w.code[np.where(inside, q, 0)] == word)
                share = same.mean(axis=0)
                found = same[key].all(axis=0) & (share >= MIN_SHARE)
                row, start, share = row[found], start[found] - w.first[row[found]], share[found]
                np.maximum.at(score, row, share)
                if is_phrase:
                    np.add.at(count, row, 1)
                    np.minimum.at(low, row, start)
                    np.maximum.at(high, row, start)
                for r in np.unique(row).tolist():
                    more.setdefault(r, set()).add(label)
                    if is_phrase:
                        base.setdefault(r, set()).add(label)
        joined = [pa.array([",".join(sorted(found.get(r, ()))) for r in range(n)], pa.string()) for found in (base, more)]
        columns = [batch.column("doc_id"), np.diff(w.first), count, pa.array(low, mask=count == 0), pa.array(high, mask=count == 0), *joined, score]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[x.split()[0] for x in SCHEMA.split(", ")])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan, SCHEMA)
