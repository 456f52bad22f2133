import random

from vitalake.llm.quality import kth_largest, select_good

random.seed(8)
WORDS = ["".join(random.choices("abcdefgh", k=random.randrange(2, 7))) for _ in range(400)]  # made-up words for these tests


def prose():
    return " ".join(random.choice(WORDS) + random.choice(["", "", ",", "."]) for _ in range(random.randrange(10, 200)))


def junk(k):
    text = prose()
    return [text.upper().replace(" ", "!! "), " ".join(w for w in text.split() for _ in range(20)), text.replace(" ", " | "), text.replace(" ", "### ")][k % 4]


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, junk(k // 8) if k % 8 == 0 else prose(), "kept", 1.0) for k in range(1600)]
    good = spark.createDataFrame([(k,) for k in range(800) if k % 8], "doc_id long")
    found = select_good(spark.createDataFrame(rows, "doc_id long, text string, other string, priority double"), good).collect()
    kept = {r["doc_id"] for r in found if r["doc_id"] >= 800}
    clean = {k for k in range(800, 1600) if k % 8}
    assert len(clean & kept) >= 0.99 * len(clean) and len(kept - clean) <= 3
    assert all(r["other"] == "kept" and r["text"] == rows[r["doc_id"]][1] for r in found)


def test_draws_the_wanted_number(spark):
    df = spark.createDataFrame([(k, prose()) for k in range(300)], "doc_id long, text string")
    assert select_good(df, df.where("doc_id < 100"), 57).count() == 57


def test_kth_largest(spark):
    values = [random.gauss(0, 100) for _ in range(500)] + [5.0] * 300 + [1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 100, 300, 500, 802):
        assert kth_largest(df, k, 16) == sorted(values, reverse=True)[k - 1]


def test_odd_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "?"), (3, "?"), (4, "word " * 100000)], "doc_id long, text string")
    none = df.select("doc_id").limit(0)
    assert {r["doc_id"] for r in select_good(df, df.select("doc_id")).collect()} >= {1, 2, 3}
    assert select_good(df.limit(0), df).count() == 0
    assert select_good(df, none).count() >= 4


def test_columns_named_like_the_scores_can_stay(spark):
    df = spark.createDataFrame([(k, "some words here", "urgent") for k in range(3)], "doc_id long, text string, priority string")
    good = spark.createDataFrame([(0,)], "doc_id long")
    assert [tuple(r)[2] for r in select_good(df, good, scores=False).collect()] == ["urgent"] * 3
