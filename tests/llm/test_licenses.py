import re

from vitalake.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text):
    tokens = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(tokens)) if tokens[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(tokens), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_agree_with_a_search_word_by_word(spark):
    texts = [
        None, "", " \n", "MIT License", "mit-license, Apache\nLicense! cc", "by", "CC BY-NC 4.0 cc by cc by", "xmit license É mit license",
        "the GNU General Public License, version 3", "gnu general public licence", "ÉCC by cc by", "word " * 5000 + "apache license",
        "license mit license mit license", "cc\x85by cc_by",
    ]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    for k, text in enumerate(texts):
        assert tuple(rows[k][1:6]) == brute_force(text), text


def test_notices_get_their_own_labels(spark):
    df = spark.createDataFrame([(1, "Licensed under the Apache License, Version 2.0."), (2, "Licensed under CC BY-NC 4.0."), (3, "the apache tribe")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in scan_licenses(df).collect()}
    assert rows[1]["labels"] == "apache,apache-2.0" and rows[2]["labels"] == "cc-by,cc-by-nc-4.0"
    assert rows[3]["labels"] == "" and rows[3]["score"] == 0.0


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
