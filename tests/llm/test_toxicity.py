import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitalake.llm.toxicity import Lexicon, features, score_toxicity, significant

random.seed(6)
WORDS = ["".join(random.choices("abcdefgh", k=random.randrange(2, 7))) for _ in range(400)]  # made-up words for these tests
RUDE = ["zoltar", "quixby", "vum"]  # made-up insults


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    terms = ["abc", "abcde", "abcdef", "bcdea", "eeeee"]
    lexicon = Lexicon(terms)
    samples = ["".join(random.choices("abcdef", k=random.randrange(1, 8))) for _ in range(20000)] + terms
    samples += [t[:k] + x + t[k + c :] for t in terms for k in range(len(t) + 1) for c in (0, 1) for x in ("", "a", "z")]
    samples = [s for s in samples if s]
    text = np.frombuffer("".join(samples).encode(), np.uint8)
    end = np.cumsum([len(s) for s in samples])
    hit, wrong = lexicon.match(text, end - [len(s) for s in samples], end)
    expected = {}
    for k, s in enumerate(samples):
        near = min(distance(s, t) if len(t) >= 5 else 2 * (s != t) for t in terms)
        if near < 2:
            expected[k] = near == 1
    assert dict(zip(hit.tolist(), wrong.tolist())) == expected and len(expected) > 100


def text(rude, spelled=True, quoted=False):
    words = random.choices(WORDS, k=random.randrange(20, 80))
    for _ in range(2 if rude else 0):
        term = random.choice(RUDE if spelled else RUDE[:2])
        term = term if spelled else term[:2] + "x" + term[3:]
        words.insert(random.randrange(len(words)), f'they said "{term}" again' if quoted else term)
    return " ".join(words)


def test_held_out_texts_misspellings_and_quotations(spark):
    kinds = [(0, text(False)) for _ in range(500)] + [(1, text(True)) for _ in range(200)] + [(1, text(True, False)) for _ in range(60)] + [(0, text(True, quoted=True)) for _ in range(60)]
    df = spark.createDataFrame([(k, t, y, 0.5) for k, (y, t) in enumerate(kinds)], "doc_id long, text string, toxic int, score double")
    found = {r["doc_id"]: r for r in score_toxicity(df, df.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1).collect()}
    assert len(found) == len(kinds)
    held_out = [k for k in found if found[k]["held_out"]]
    right = sum(found[k]["predicted"] == kinds[k][0] for k in held_out)
    assert right >= 0.97 * len(held_out)


def test_odd_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "word " * 100000), (3, "word " * 100000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    assert [r["predicted"] for r in score_toxicity(df, labels, F.lit(True)).collect()] == [0] * 5
    assert score_toxicity(df, labels.limit(0), F.lit(True)).count() == 5
    assert score_toxicity(df.limit(0), labels, F.lit(True)).count() == 0


def test_rare_terms_are_learnt_without_false_alarms(spark):
    draw = random.Random(8)
    rare = sorted({"".join(draw.choices("klmnopqrstuvw", k=9)) for _ in range(300)})  # made-up insults, each in few texts
    plain = lambda: draw.choices(WORDS, k=40)
    rows = [(k, " ".join(plain() + ([draw.choice(rare), *draw.choices(WORDS, k=3), draw.choice(rare)] if k % 2 else []) + plain()), k % 2) for k in range(9000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = [r for r in score_toxicity(df, df.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1).collect() if r["held_out"]]
    toxic = [r["predicted"] for r in found if r["doc_id"] % 2]
    assert sum(toxic) >= 0.95 * len(toxic)
    assert sum(r["predicted"] for r in found if r["doc_id"] % 2 == 0) <= 0.005 * len(found)


def test_very_long_terms_are_found_whole():
    term = "ы" * 500
    assert features(pa.array([f"a {term} b", f"a {term}ы b", None]), Lexicon([term]))[:, 0].round(3).tolist() == [0.693, 0, 0]


def test_significance_follows_the_number_of_words_tested():
    assert significant({(10, 0): 300, (5, 5): 100}, 0.5) == {(10, 0)}
    assert significant({(10, 0): 1, (5, 5): 100000}, 0.5) == set()
    assert significant({}, 0.5) == set()
