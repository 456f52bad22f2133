import random
import re
from hashlib import sha256

from vitalake.llm.personal_data import KINDS, base_spans, find_personal_data, luhn, redact

# The patterns as they are defined; the library searches for the same spans in linear time.
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def by_definition(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = [True, all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else False, 13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]
            found += [(kind, *m.span())] if valid else []
    return sorted(found)


def test_base_spans_are_those_of_the_patterns():
    random.seed(9)
    # Made-up fragments, joined at random, that come close to personal data.
    parts = ["a@b.co", "@", "x.y", ".", "-", "+", " ", "é", "1.2.3.4", "255", "256", "0001", "4111 1111-1111 1111", "4111111111111112", "+1 (247) 555-0086", "(", ")", "_", "c@d", "\n", "٣"]
    for _ in range(20000):
        text = "".join(random.choices(parts, k=random.randrange(1, 9)))
        assert sorted(base_spans(text)) == by_definition(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "+1" + " " * 300_000, "1." * 150_000, "@" * 300_000, "a@b." * 100_000):
        base_spans(text)


def test_rows_and_redaction(spark):
    # Made-up personal data.
    rows = [(1, "Mail jo.doe@example.org or jo.doe@example.org, at 10.0.0.1", "x"), (2, None, "x"), (3, "", "x"), (4, "É +1 (247) 555-0086!", None), (4, "É +1 (247) 555-0086!", None), (None, "4111 1111 1111 1111", "x"), (5, "word " * 100000 + "a@b.co", "x"), (6, "version 3, part 2.0", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(df).collect()
    assert len(found) == len(rows)
    for r in found:
        text = next(t for d, t, _ in rows if d == r["doc_id"]) or ""
        expected = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in by_definition(text))
        assert r["base_sha256"] == sha256(expected.encode()).hexdigest()
        assert set(expected.split(",")) <= set(r["spans"].split(",")) and r["n_email"] == expected.count("email")
    clean = {r["doc_id"]: r for r in redact(df).collect()}
    assert clean[1]["text"] == "Mail [email] or [email], at [ip]" and clean[4]["text"] == "É [phone]!" and clean[2]["text"] is None and clean[6]["text"] == rows[-1][1]
    assert clean[1]["spans"] == "x" and find_personal_data(df.limit(0)).count() == 0 and redact(df.limit(0)).count() == 0


def test_repeated_names_are_found_without_their_domain(spark):
    random.seed(2)
    # Made-up addresses; in the last text the name of one comes again by itself.
    name = lambda: "".join(random.choices("abcdefgh", k=6)) + f".{random.randrange(10, 99)}"
    rows = [(k, f"write to {name()}@mail.example.org about item {random.randrange(9)} now") for k in range(300)]
    rows += [(k, f"{n}@mail.example.org is the address and then {n} again") for k in range(300, 330) for n in [name()]]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(s.count("email") == 1 and "," not in s for k, s in found.items() if k < 300)
    assert sum(s.count("email") == 2 for k, s in found.items() if k >= 300) >= 27
