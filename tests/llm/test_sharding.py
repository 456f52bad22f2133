import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from vitalake.llm import sharding
from vitalake.llm.sharding import assign_shards, jump_shard


def jumped(key, shards):
    """The shard of a key, one jump after the other."""
    at = 0
    while True:
        seed = 42 if key is None else xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        draw = ((xxhash.xxh64_intdigest(struct.pack("<i", at), seed) >> 11) + 1) / 2.0**53
        if (at + 1) / draw >= shards:
            return at
        at = int((at + 1) / draw)


@pytest.mark.parametrize("shards", [1, 2, 24, 25, 33, 3000])
def test_same_as_jumping_one_by_one(spark, shards):
    keys = [None, 0, -1, 2**62, *range(1, 400)]
    got = spark.createDataFrame([(k,) for k in keys], "k long").select(jump_shard(F.col("k"), shards)).collect()
    assert [r[0] for r in got] == [jumped(k, shards) for k in keys]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(jump_shard(F.col("id"), 24).alias("a"), jump_shard(F.col("id"), 25).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert {r.b for r in moved} == {24} and 0.03 < len(moved) / len(rows) < 0.05
    assert max(Counter(r.a for r in rows).values()) < 1.2 * len(rows) / 24


def test_places_are_gapless_in_parts_and_with_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 20)
    monkeypatch.setattr(sharding, "COPIES", 7)
    random.seed(3)
    rows = [(k, random.choice(["", "a", "née", None, "x" * 5000]), "s") for k in range(500)]
    rows += rows[:30] + [rows[7]] * 100 + [(None, "a", "s"), (None, None, None), (3, "another text", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = assign_shards(df, 5).collect()
    expected = Counter((k, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    slots = defaultdict(list)
    for r in got:
        assert r.law == "key" and r.shard == jumped(r.doc_id, 5) and r.grown_shard == jumped(r.doc_id, 6)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 24).collect() == []
