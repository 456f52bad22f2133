"""URL filter: explicit rules first, and a model of host and path words for the rest.

A rule names a host, which stands for all its subdomains too, and the beginning of a path; the longest fitting rule
decides. Other URLs are judged by a multinomial naive Bayes model of host and path words. It learns from the URLs that
rules decide, without the words that the rule itself names, and takes some words that unwanted sites are named for as
evidence known beforehand, which changes no other word's weight. URLs that differ only in numbers count once, so a large site has no more say than a small one. Host names are often words
written together, so each part of a host is first split into words: of all splits the Viterbi search takes the one
whose words are likeliest by their counts in the pages. Counts and weights stay tables, joined to the parts of hosts and
to the tokens of URLs, so that the rarest ones count too.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored

# (verdict, host, path): the list that the corpus is filtered by.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Words that sites with gambling, adult, drug, loan, advertising and pirated content are named for. Each is enough to
# block a host, so words that ordinary hosts are named for too, such as farm, track or loan, are left to what is learnt.
UNWANTED = ["adserver", "betting", "casino", "cialis", "gambling", "keygen", "payday", "poker", "porn", "viagra", "warez", "xxx"]
UNWANTED_ODDS = 1000  # to one that a host named so is unwanted, whatever else is learnt
CERTAINTY = 0.95  # probability from which the model blocks

LONGEST_WORD = 24
PIECES = 200_000  # of host names that are looked up at a time
WORD = re.compile(r"[^\W\d_]+")


def parsed(pages: DataFrame) -> DataFrame:
    """(page_id, host, path) of every row of ``pages``.

    The host has A-Z lower-cased; query and fragment are left out. Both are empty if the URL is null or has no ``://``.
    """
    rest = F.coalesce(F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    lower = F.translate("raw", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.expr("substring(rest, length(raw) + 1)"), r"^[^?#]*", 0)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), rest.alias("rest")).select("page_id", "rest", host.alias("raw")).select("page_id", lower.alias("host"), path.alias("path"))


def with_rule(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add the longest fitting rule and its verdict; both are null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return urls.select("*", rule.alias("rule"), verdict.alias("verdict"))


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n) of every word of all pages' HTML that a host name can be split into, tags left out."""

    def count(batches):
        for batch in batches:
            n = Counter()
            for html in batch["html"]:
                n.update(WORD.findall(re.sub(r"<[^<>]*>", " ", html or "").lower()))
            yield pd.DataFrame({"word": list(n), "n": list(n.values())}).astype({"word": str, "n": "int64"})

    counts = pages.select("html").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.length("word") <= LONGEST_WORD)


class Segmenter:
    """Splits joined words by a unigram model; ``total`` is the sum of all counts if ``counts`` holds only some."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total)

    def split(self, name: str) -> tuple[str, ...]:
        """The likeliest split; an unknown word costs more the longer it is."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = ((best[at][0] + self.cost.get(name[at:end], self.unknown + 3.0 * (end - at)), at) for at in range(max(0, end - LONGEST_WORD), end))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return tuple(reversed(words))


def host_key(host: str) -> Column:
    """What stands for a host of any length in tables that name it often."""
    return F.substring(F.unhex(F.sha2(host, 256)), 1, 16)


def host_tokens(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host_key, token): the words of each of the distinct ``hosts``, marked ``h:``, each once."""
    counts = stored(counts, "word-counts")
    total, usual = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(1))).first()
    total = max(total, usual)

    def pieces(batches):
        for batch in batches:
            rows = set()
            for key, host in zip(batch["host_key"], batch["host"]):
                for part in WORD.findall(host):
                    for start in range(len(part)):
                        rows.update((key, part[start:end]) for end in range(start + 1, min(len(part), start + LONGEST_WORD) + 1))
                        if len(rows) >= PIECES:
                            yield pd.DataFrame(list(rows), columns=["host_key", "word"], dtype=object)
                            rows.clear()
            yield pd.DataFrame(list(rows), columns=["host_key", "word"], dtype=object)

    def split(batches):
        for batch in batches:
            for key, host, known in zip(batch["host_key"], batch["host"], batch["known"]):
                counted = {r["word"]: r["n"] for r in known} if known is not None else {}
                segmenter = Segmenter(counted | {w: usual for w in UNWANTED}, total)
                found = sorted({w for part in WORD.findall(host) for w in segmenter.split(part)})
                yield pd.DataFrame({"host_key": [key] * len(found), "token": ["h:" + w for w in found]}, dtype=object)

    keyed = hosts.select(host_key("host").alias("host_key"), "host")
    known = keyed.mapInPandas(pieces, "host_key binary, word string").join(counts, "word")
    known = known.groupBy("host_key").agg(F.collect_set(F.struct("word", "n")).alias("known"))
    return keyed.join(known, "host_key", "left").mapInPandas(split, "host_key binary, token string")


def path_words(path: str) -> set[str]:
    """Words of a path, marked ``p:``; numbers count by their length."""
    return {"p:" + w for w in WORD.findall(path.lower())} | {f"p:{len(x)} digits" for x in re.findall(r"\d+", path)}


def path_tokens(paths: DataFrame) -> DataFrame:
    """The rows of ``paths`` once for each ``token`` of their path."""

    def run(batches):
        for batch in batches:
            batch["token"] = [sorted(path_words(path)) for path in batch["path"]]
            yield batch.explode("token").dropna(subset="token")

    return paths.mapInPandas(run, ", ".join(f"{c} string" for c in [*paths.columns, "token"]))


def token_weights(urls: DataFrame, tokens: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(token, weight) of every token of the URLs that rules decide: the log of how much likelier it is in blocked ones."""
    named_hosts = tokens.sparkSession.createDataFrame([(host,) for _, host, _ in rules], "host string").distinct()
    of_host = defaultdict(set)
    for r in named_hosts.withColumn("host_key", host_key("host")).join(tokens, "host_key").collect():
        of_host[r["host"]].add(r["token"])
    own = {host + path: of_host[host] | path_words(path) for _, host, path in rules}
    named = reduce(lambda x, y: x | y, [(F.col("rule") == rule) & F.col("token").isin(sorted(found)) for rule, found in own.items() if found], F.lit(False))

    examples = stored(urls.where("rule is not null").select("host_key", F.regexp_replace("path", "[0-9]+", "0").alias("path"), "rule", "verdict").distinct(), "url-examples")
    by_host = examples.groupBy("host_key", "rule", "verdict").agg(F.count("*").alias("n")).join(tokens, "host_key")
    by_path = path_tokens(examples.select("path", "rule", "verdict")).withColumn("n", F.lit(1).cast("long"))
    seen = by_host.select("rule", "verdict", "token", "n").unionByName(by_path.select("rule", "verdict", "token", "n")).where(~named)
    side = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)).cast("double")
    counts = stored(seen.groupBy("token").agg(side("block").alias("block"), side("allow").alias("allow")), "url-tokens")

    block, allow, n = counts.agg(F.coalesce(F.sum("block"), F.lit(0.0)), F.coalesce(F.sum("allow"), F.lit(0.0)), F.count("*")).first()
    n = max(n, 1)
    # Both sides are brought to the larger one's size, so that a word seen on neither side more than once weighs little.
    scale = [(max(block, allow) + n) / (x + n) for x in (block, allow)]
    learnt = counts.select("token", F.log((F.col("block") * scale[0] + 1) / (F.col("allow") * scale[1] + 1)).alias("weight"))
    known = counts.sparkSession.createDataFrame([("h:" + w, math.log(UNWANTED_ODDS)) for w in UNWANTED], "token string, weight double")
    return learnt.unionByName(known).groupBy("token").agg(F.sum("weight").alias("weight"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, html; other columns are ignored).

    ``rule`` is null where the model decides. It allows unless it is certain. A null URL has an
    empty host and path and is judged like any other; repeated rows get the same verdict.
    """
    rules = rules or RULES
    urls = with_rule(parsed(pages), rules).withColumn("host_key", host_key("host"))
    named = pages.sparkSession.range(1).select(F.explode(F.array(*[F.lit(host) for _, host, _ in rules])).alias("host"))
    hosts = stored(urls.select("host").unionByName(named).distinct(), "hosts")
    tokens = stored(host_tokens(hosts, word_counts(pages)), "host-tokens")
    weights = stored(token_weights(urls, tokens, rules), "token-weights")

    undecided = urls.where("rule is null")
    by_host = tokens.join(weights, "token").groupBy("host_key").agg(F.sum("weight").alias("host_score"))
    by_path = path_tokens(undecided.select("path").distinct()).join(weights, "token").groupBy("path").agg(F.sum("weight").alias("path_score"))
    score = F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    verdict = F.when(score >= math.log(CERTAINTY / (1 - CERTAINTY)), "block").otherwise("allow")
    judged = undecided.join(by_host, "host_key", "left").join(by_path, "path", "left").withColumn("verdict", verdict)
    return urls.where("rule is not null").unionByName(judged.select(urls.columns)).drop("host_key")
