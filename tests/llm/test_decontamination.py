import random

from vitalake.llm import decontamination
from vitalake.llm.decontamination import find_leaks

random.seed(11)
WORDS = ["".join(random.choices("abcdefgh", k=random.randrange(2, 7))) for _ in range(800)]  # made-up words for these tests


def text(n):
    return random.choices(WORDS, k=n)


def shingles(words):
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_finds_the_passages_that_a_search_at_every_word_finds(spark):
    items = [text(n) for n in (7, 9, 15, 16, 22, 31, 40, 59, 120, 400)]
    docs = []
    for k in range(120):
        item, before = list(random.choice(items)), random.randrange(0, 60)
        if k % 3 == 1:
            item[0 if len(item) < 40 else random.randrange(len(item))] = "edited"
        docs.append(text(before) + (item if k % 4 else []) + text(random.randrange(0, 60)))
    expected = set()
    for d, words in enumerate(docs):
        for i, item in enumerate(items):
            x = shingles(item)
            for at in range(len(words) - len(item) + 1):
                y = shingles(words[at : at + len(item)])
                if len(x & y) / len(x | y) >= 0.8:
                    expected.add((d, i))
    left = spark.createDataFrame([(k, " ".join(d).upper(), "x") for k, d in enumerate(docs)], "doc_id long, text string, item_id string")
    right = spark.createDataFrame([(k, ", ".join(d)) for k, d in enumerate(items)], "item_id long, text string")
    found = find_leaks(left, right).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(expected) > 60


def test_finds_passages_with_a_run_of_changed_words(spark):
    # (words of the item, first changed word, changed words): 0.8 or more of the shingles stay the same
    cases = [(59, 29, 2), (59, 0, 6), (59, 53, 6), (100, 47, 6), (300, 136, 28)] * 12
    items = [text(n) for n, _, _ in cases]
    docs = []
    for item, (_, at, n) in zip(items, cases):
        passage = item[:at] + [f"new{k}" for k in range(n)] + item[at + n :]
        assert len(shingles(passage) & shingles(item)) / len(shingles(passage) | shingles(item)) >= 0.8
        docs.append(text(33) + passage + text(20))
    docs += [text(10) + item[:50] + ["added"] + item[50:] + text(10) for item in items[3::5]]
    left = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    right = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(items)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in find_leaks(left, right).collect())
    assert found == [*((k, k) for k in range(60)), *((60 + k, 3 + 5 * k) for k in range(12))]


def test_odd_rows_and_empty_tables(spark):
    item = " ".join(text(20))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word"), (4, item), (4, item), (None, item), (5, "pad " * 100001 + item)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, item)], "item_id long, text string")
    found = find_leaks(docs, items).select("doc_id", "item_id", "first_word", "n_words").collect()
    assert sorted(map(tuple, found), key=str) == [(4, 1, 0, 20), (4, 1, 0, 20), (5, 1, 100001, 20), (None, 1, 0, 20)]
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_similarities_do_not_depend_on_the_size_of_the_benchmark(spark, monkeypatch):
    common = " ".join(f"shared{k}" for k in range(20))
    items = spark.createDataFrame([(k, common + " " + " ".join(f"own{k}x{j}" for j in range(40))) for k in range(30)], "item_id long, text string")
    docs = items.selectExpr("item_id as doc_id", "concat('before ', replace(text, 'x39', 'y39'), ' after') as text")
    whole = sorted(map(tuple, find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 3000)
    assert sorted(map(tuple, find_leaks(docs, items).collect())) == whole and len(whole) == 30
