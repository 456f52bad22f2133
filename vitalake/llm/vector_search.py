"""Exact top-k search by inner product over whole-number vectors.

Candidates and queries are dealt into blocks by a hash, and every block of queries meets every block of candidates in
a task of its own. There the search goes term by term: a term's postings are the candidates' weights in one component,
and each query that has the term adds its own weight times the postings to its dense row of scores. The best of each
block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 16_384, 2_048  # of a block, about


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, terms): ``floor(scale * x)`` of each component; rows without a usable vector are left out."""
    finite = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(finite & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), terms.alias("terms"))


def best_of_block(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query, ties to the smaller vec_id."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids, length = candidates["vec_id"].to_numpy(), max(map(len, candidates["terms"]), default=0)
    postings = np.zeros((length, len(ids)), np.int64)
    for at, terms in enumerate(candidates["terms"]):
        postings[: len(terms), at] = terms
    out = []
    for query, terms in zip(queries["vec_id"], queries["terms"]):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(terms[:length]):
            scores += terms[term] * postings[term]
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.argsort(-scores[others], kind="stable")[:k]]
        out += [(query, ids[x], scores[x]) for x in best]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every row where ``queries`` is true.

    ``vectors`` has vec_id and embedding; other columns are ignored. Candidates are all rows with another vec_id. Ties
    go to the smaller vec_id. A missing component of a shorter vector counts as 0. Rows with a null vec_id, a null
    vector or a null or non-finite component take no part. A query that has no candidate gives no row; a repeated row
    is a candidate each time, and as a query it counts once.
    """
    rows = whole_vectors(vectors)
    wanted = rows.where(queries).dropDuplicates(["vec_id"])
    n, m = rows.count(), wanted.count()
    parts, groups = 1 + n // CANDIDATES, 1 + m // QUERIES

    def dealt(df: DataFrame, own: str, blocks: int, other: str, meets: int) -> DataFrame:
        """Give each row a block of its own side, and one copy for each block of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(meets - 1).cast("long")))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))).withColumn(other, every)

    left = dealt(rows, "part", parts, "group", groups).groupBy("part", "group")
    right = dealt(wanted, "group", groups, "part", parts).groupBy("part", "group")
    found = left.cogroup(right).applyInPandas(lambda a, b: best_of_block(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
