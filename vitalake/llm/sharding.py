"""Shards for rows by jump consistent hashing, with gapless places inside each shard.

A key starts in shard 0 and jumps to ever higher ones: from shard ``b`` it next jumps to ``floor((b + 1) / u)``, where
``u`` in (0, 1] is drawn by hashing the key and ``b``. Its shard is the last one below the number of shards. No table
of shards is kept, and one more shard takes ``1 / (n + 1)`` of the keys from the others and moves no other key.

Everything is built of Spark's own functions. Only (key, size, checksum) is shuffled, never a text.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.tables import stored

PART_ROWS = 1 << 16  # rows numbered together in one task
COPIES = 1 << 12  # copies of one row written from one list
FIRST_JUMPS = 32  # hardly any key needs more jumps; those that do go on


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of each ``key`` among ``shards``; a null key has one too."""

    def jump(shard: Column, _: Column | None = None) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(1 << 53))
        further = (shard + 1) / draw
        return F.when(further < shards, F.floor(further).cast("int")).otherwise(shard)

    first = F.aggregate(F.sequence(F.lit(1), F.lit(min(FIRST_JUMPS, shards))), F.lit(0), jump)
    if shards <= FIRST_JUMPS:
        return first
    return F.when(jump(first) == first, first).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(shards - FIRST_JUMPS)), first, jump))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """(key, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``; other columns are ignored.

    ``size`` is the number of UTF-8 bytes of the text plus ``overhead`` and ``grown_shard`` the shard that the row would
    have with one more. Rows with equal keys share a shard; a null key counts as a key of its own. A null text has the
    size and checksum of an empty one. ``slot`` numbers the rows of each shard from 0 without gaps, in an order drawn
    by hash. A repeated row gets a slot for each copy. An empty table gives an empty result.

    Equal rows are counted before they are shuffled. The others are numbered in parts of a shard, and the sizes of the
    earlier parts are added, so neither a shard nor a frequent text ever has to fit one task.
    """
    rows = docs.select(F.col(key).alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"))
    counted = stored(rows.groupBy("key", "size", "text_crc32").agg(F.count("*").alias("copies")), "shard-rows")
    parts = max(1, ceil(counted.count() / (shards * PART_ROWS)))
    order = F.xxhash64(F.lit("slot"), "key", "size", "text_crc32")
    placed = counted.select("*", jump_shard(F.col("key"), shards).alias("shard"), jump_shard(F.col("key"), shards + 1).alias("grown_shard"), order.alias("order"))
    placed = placed.withColumn("part", F.pmod("order", F.lit(parts)))

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.sum("copies").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("order", "key", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    numbered = placed.withColumn("place", F.coalesce(F.sum("copies").over(within), F.lit(0))).join(starts, ["shard", "part"]).withColumn("start", F.col("start") + F.col("place"))

    columns = [F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard"]
    single = numbered.where("copies = 1").select(*columns, F.col("start").alias("slot"), "grown_shard")
    blocks = numbered.where("copies > 1").withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES).cast("long")))).repartition("key", "from")
    copies = blocks.withColumn("copy", F.explode(F.sequence("from", F.least(F.col("from") + COPIES, "copies") - 1)))
    return single.unionByName(copies.select(*columns, (F.col("start") + F.col("copy")).alias("slot"), "grown_shard"))
