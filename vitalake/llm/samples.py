"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored


def labelled_sample(docs: DataFrame, label: str, per_label: int, name: str) -> DataFrame:
    """About ``per_label`` whole rows of ``docs`` for each value of ``label``, chosen by a hash of doc_id and stored.

    Labels are counted first and each is thinned at its own rate, so no label has to meet in one task.
    """
    counts = {r[label]: r["n"] for r in docs.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return docs.limit(0)
    rate = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, per_label / n)])
    chance = F.pmod(F.xxhash64(F.lit(name), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    return stored(docs.where(F.col(label).isNotNull() & (chance < rate[F.col(label)])), name)
