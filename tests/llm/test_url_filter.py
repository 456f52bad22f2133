import re
from itertools import product

from vitalake.llm.url_filter import RULES, Segmenter, judge_urls


def by_rules(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest[len(host) :])[0]
    fitting = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


def test_rules(spark):
    urls = [
        None, "", "no scheme/x", "http://", "HTTP://WWW.Example.COM/en/1", "http://a.example.com/en/", "http://www.example.com/en", "http://example.com/EN/", "x://com", "x://com/",
        "https://a.net/es/1?x=/fr/", "https://a.net/fr", "https://net/fr/#a", "http://xcom/", "http://bexample.com/en/", "http://a.b.www.example.com/en/x://y", "ftp://ÉCOLE.com?x/", "http://a.org/é b\n/c#",
    ]
    df = spark.createDataFrame([(k, u, None, "x") for k, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    found = {r["page_id"]: r for r in judge_urls(df).collect()}
    for k, url in enumerate(urls):
        host, path, rule, verdict = by_rules(url)
        assert tuple(found[k][1:4]) == (host, path, rule), url
        assert found[k]["verdict"] == verdict if verdict else found[k]["verdict"] in ("allow", "block")


def test_splits_joined_words():
    split = Segmenter({"cheap": 50, "pills": 20, "pill": 30, "the": 500, "a": 400, "heap": 3, "s": 5}).split
    assert split("cheappills") == ("cheap", "pills") and split("thecheapzzz") == ("the", "cheap", "zzz") and split("") == ()


def test_other_urls_follow_the_words_of_decided_ones(spark):
    words = "<p>cheap pills garden school news</p>" * 20
    rows = [(k, f"http://{'cheappills' if k % 2 else 'schoolnews'}{k // 2 % 5 * 'x'}.{'net/es' if k % 2 else 'com/de'}/{k}", words) for k in range(200)]
    rows += [(1000, "http://cheappills.org/a", words), (1001, "http://schoolnews.org/a", words)]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1000] == "block" and found[1001] == "allow"


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_known_unwanted_names_are_blocked_and_ordinary_ones_allowed(spark):
    urls = ["http://blog.casino-win.org/a", "http://freepokerbets.org", "http://news.school.org/en/1", "http://a.org/"]
    rows = [(k, u, "<p>free win school news</p>") for k, u in enumerate(urls)]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "block", 1: "block", 2: "allow", 3: "allow"}


def test_rare_words_keep_host_names_whole_among_many_words(spark):
    common = " ".join("".join(x) for x in product("bcdfghjklmnpqrst", repeat=4))  # 65,536 made-up words
    html = [common, common, common, "a " * 10 + "abetting abetting"]
    rows = [(k, "http://abetting.org/", h) for k, h in enumerate(html)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["verdict"] for r in found] == ["allow"] * 4


def test_ordinary_words_alone_do_not_block_a_host(spark):
    urls = ["http://family-farm.org/", "http://race-track.org/a", "http://replica-museum.org", "http://student-loans.org/", "http://sussex.org/"]
    rows = [(k, u, "<p>family race museum student sus</p>") for k, u in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["verdict"] for r in found} == {"allow"}


def test_hosts_of_a_million_letters(spark):
    rows = [(1, "http://" + "schoolnews" * 100_000 + ".org/a", "school news"), (2, "http://schoolnews.org/", "school news"), (2, "http://schoolnews.org/", None)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).selectExpr("page_id", "length(host) n", "verdict").collect()
    assert sorted(map(tuple, found)) == [(1, 1_000_004, "allow"), (2, 14, "allow"), (2, 14, "allow")]


def test_known_unwanted_words_leave_other_weights_alone(spark, monkeypatch):
    pages = [(k, f"http://{'cheappills' if k % 2 else 'schoolnews'}.{'net/es' if k % 2 else 'com/de'}/{k}", "cheap pills school news") for k in range(40)]
    pages += [(100 + k, f"http://{host}.org/", "cheap pills school news") for k, host in enumerate(["cheapnews", "pills", "school", "other"])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = sorted(map(tuple, judge_urls(df).collect()))
    monkeypatch.setattr("vitalake.llm.url_filter.UNWANTED", ["zzzzz"])
    assert sorted(map(tuple, judge_urls(df).collect())) == found
