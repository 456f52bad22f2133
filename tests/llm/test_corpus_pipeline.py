import random

from corpus_pipeline import STAGES, run

random.seed(12)
WORDS = ["".join(random.choices("abcdefgh", k=random.randrange(2, 7))) for _ in range(600)]  # made-up words for this test


def prose(n=120):
    return " ".join(random.choices(WORDS, k=n))


def test_every_stage_takes_effect(spark, tmp_path):
    item, base = prose(30), prose()
    texts = [prose() for _ in range(300)] + [prose(60).upper().replace(" ", "!! ") for _ in range(30)]
    texts += [base, base + " end", base, prose(40) + " " + item, "write to jo.doe@example.org " + prose(), None, ""]  # the address is made up
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 9}", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300), 0) for k in range(0, 330, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, left = docs, {}
    for name, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        left[name] = {r["doc_id"] for r in kept.collect()}
        assert kept.columns == docs.columns
    assert left["quality"] >= set(range(300)) | {330, 331, 332, 333, 334} and not left["quality"] & set(range(300, 330))
    assert left["quality"] - left["near duplicates"] <= {331, 332, 336} and {331, 332} <= left["quality"] - left["near duplicates"]
    assert left["near duplicates"] - left["benchmark leaks"] == {333}
    assert kept.where("doc_id = 334").first()["text"].startswith("write to [email] ")
    packed = run(spark, str(tmp_path)).collect()
    assert {d for r in packed for d in r["doc_ids"]} == left["personal data"] - {335, 336}
