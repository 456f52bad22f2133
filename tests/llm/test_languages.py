import random

from pyspark.sql import functions as F

from vitalake.llm.languages import predict_languages

# Made-up words: each invented language has syllables of its own besides shared ones.
SYLLABLES = {"aa": ["th", "ing", "er", "an", "ou"], "bb": ["sch", "ung", "er", "an", "ü"], "cc": ["ción", "ñ", "er", "an", "os"]}


def text(lang, n):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy(spark):
    random.seed(2)
    rows = [(k, text(lang, random.randrange(5, 80)), lang, 9.0) for k in range(900) for lang in [random.choice("aaabc") * 2]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = predict_languages(df, F.col("doc_id") % 3 != 2).where("held_out").collect()
    right = sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in found)
    assert len(found) == 300 and right >= 0.98 * len(found) and all(0 <= r["score"] <= 1 for r in found)


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "aa"), (2, "", "aa"), (3, "123 !", "bb"), (4, "É", None), (5, "thing " * 100000, "aa"), (5, "thing " * 100000, "aa"), (None, "schung", "bb")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {(r["doc_id"], r["lang_pred"]) for r in predict_languages(df, F.col("doc_id") > 0).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (5, "aa")} <= found and len(found) == 6
    assert predict_languages(df, F.lit(False)).where("lang_pred = 'und'").count() == 7
    assert predict_languages(df.limit(0), F.lit(True)).count() == 0
