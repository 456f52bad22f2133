import random
import re
from collections import Counter

from vitalake.llm import collocations
from vitalake.llm.collocations import mine_collocations
from vitalake.llm.count_transducer import CountTransducer


def brute_force(rows, least, best):
    """The same phrases from plain counters."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            w = [x for x in re.split("[ \t]+", piece) if x]
            total[lang] += len(w)
            f.update((lang, tuple(w[i : i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    often = {x: a for x, a in f.items() if a >= least and len(x[1]) > 1}
    longer = {(lang, w[i : i + k]) for (lang, w), a in often.items() for k in range(2, len(w)) for i in range(len(w) - k + 1) if a >= f[lang, w[i : i + k]]}
    out = []
    for lang in total:
        found = []
        for (own, w), a in often.items():
            if own == lang and (own, w) not in longer:
                score, _, left, right = min((1000 * a * total[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k, f[lang, w[:k]], f[lang, w[k:]]) for k in range(1, len(w)))
                found.append((-score, -a, " ".join(w).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def test_same_as_plain_counts(spark, monkeypatch):
    random.seed(5)
    vocabulary = ["a", "b", "The", "the", "é", "日本", "x\x00y", "c-d", "(e)"]
    rows = []
    for _ in range(600):
        parts = [random.choice([*vocabulary, "new york city", "of the", str(random.randrange(500))]) + random.choice([" ", "\t", "  ", ". ", ",", "\n", " "]) for _ in range(random.randrange(40))]
        rows.append(("".join(parts), random.choice(["en", "fr", None, "und"])))
    rows += [(None, "en"), ("", None), (" .,", "de"), ("the cat " * 3000, "long")] + [("same words in every copy", "copies")] * 300
    monkeypatch.setattr(collocations, "HELD_CODES", 5000)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 50)
    df = spark.createDataFrame([(t, x, 1, "w") for t, x in rows], "text string, lang string, part int, words string").repartition(5)
    assert sorted(map(tuple, mine_collocations(df, 12, 40).collect())) == brute_force(rows, 12, 40)


def test_nothing_frequent(spark):
    df = spark.createDataFrame([("only once", "en")], "text string, lang string")
    assert mine_collocations(df).collect() == [] and mine_collocations(df.limit(0)).collect() == []


def test_transducer_keeps_adds_and_finds_counts():
    random.seed(2)
    tables = [{tuple(random.choices("abc", k=random.randrange(5))): random.randrange(1, 2**40) for _ in range(60)} for _ in range(3)]
    automata = [CountTransducer.build(sorted(t.items())) for t in tables]
    assert [dict(a.entries()) for a in automata] == tables
    both = Counter()
    for t in tables:
        both.update(t)
    one = automata[0].union(*automata[1:])
    assert list(one.entries()) == sorted(both.items())
    wanted = sorted(random.sample(sorted(both), 20) + [("c", "c", "c", "c", "c"), ("z",)])
    assert list(one.compose(CountTransducer.build((k, 0) for k in wanted))) == [(k, both[k]) for k in wanted if k in both]
    shared = CountTransducer.build([((a, "x", "y"), 3) for a in "abcdef"])
    assert len(shared.finals) == 4  # equal ends are one path
