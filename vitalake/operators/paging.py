"""Order-dependent operators that must not put all rows in one task.

A global ``row_number()`` without a partition key, or a window keyed on a
patient who holds a large share of all rows, sends everything (or that share)
to a single task. These operators range-partition on the full sort key
instead, so even one huge group of tied keys is split across tasks, then fix
up the partition boundaries with small per-partition summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.runtime import shared_dir


def global_positions(df: DataFrame, time_col: str, tie_col: str) -> DataFrame:
    """1-based positions in (time ascending NULLs last, tie ascending) order.

    Rows are range-partitioned on the sort key and checkpointed with their
    partition id, which pins every row to one range; each range is numbered
    locally and shifted by the row counts of the ranges before it.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = [F.col(time_col).asc_nulls_last(), F.col(tie_col).asc()]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    # One row per range: a window over at most spark.sql.shuffle.partitions rows.
    starts = sizes.withColumn("_start", F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.broadcast(starts.select("_range", F.coalesce("_start", F.lit(0)).alias("_start")))
    return local.join(starts, "_range").withColumn("position", (F.col("_start") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_start"
    )


def reading_gaps(readings: DataFrame, key: str = "ehr_id", time_col: str = "event_time") -> DataFrame:
    """Per key: reading count, first and last time and the longest gap between consecutive readings (days).

    Within each range partition the gaps come from a ``lag`` window keyed on
    (range, key); gaps that straddle two ranges come from the per-range first
    and last times, ordered by range id. A key spread over many ranges is never
    gathered into one task.
    """
    spark = readings.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = readings.select(key, time_col).where(F.col(time_col).isNotNull())
    ranged = r.repartitionByRange(n, F.col(key), F.col(time_col)).withColumn("_range", F.spark_partition_id())
    w = Window.partitionBy("_range", key).orderBy(time_col)
    micros = F.unix_micros(F.col(time_col))
    gaps = ranged.withColumn("_gap", micros - F.lag(micros).over(w))
    per_range = gaps.groupBy(key, "_range").agg(
        F.count("*").alias("_n"), F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.max("_gap").alias("_inner")
    )
    wr = Window.partitionBy(key).orderBy("_range")
    per_range = per_range.withColumn("_cross", F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(wr)))
    out = per_range.groupBy(key).agg(
        F.sum("_n").alias("readings"), F.min("_first").alias("first_time"), F.max("_last").alias("last_time"),
        F.greatest(F.max("_inner"), F.max("_cross")).alias("_max_gap"),
    )
    return out.select(
        key, F.col("readings").cast("bigint"), "first_time", "last_time",
        (F.coalesce(F.col("_max_gap"), F.lit(0)) / F.lit(86_400_000_000.0)).alias("max_gap_days"),
    )
