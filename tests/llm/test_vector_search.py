import math
import random

from vitalake.llm import vector_search
from vitalake.llm.vector_search import nearest_vectors


def brute_force(rows, k=5):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in {i: v for i, v in whole if i % 50 == 0}.items():
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def test_same_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    random.seed(1)
    rows = [(k, [random.choice([0.0, random.gauss(0, 1), 0.5]) for _ in range(8)], 1) for k in range(900)]
    rows += [(k, rows[k % 40][1], 1) for k in range(900, 1000)]  # ties
    rows += [(1000, None, 1), (1050, [0.1, None], 1), (1100, [float("nan")] * 8, 1), (1101, [float("inf")] * 8, 1), (1150, [1.0, 2.0], 1), (1200, [], 1), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    single = [(i, list(r["embedding"]) if r["embedding"] is not None else None, 1) for r in df.collect() for i in [r["vec_id"]]]
    assert sorted(map(tuple, nearest_vectors(df, df["vec_id"] % 50 == 0).collect())) == brute_force(single)


def test_small_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, nearest_vectors(df, df["vec_id"] == 0).collect())) == [(0, 1, 2, 256 * 768), (0, 2, 1, 256 * 512)]
    assert nearest_vectors(df.limit(0), df["vec_id"] == 0).count() == 0
    assert nearest_vectors(df.limit(1), df["vec_id"] == 0).count() == 0
