"""Reporting jobs: activity summaries, arrival delays, duplicates, gaps and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.times import utc_month
from vitalake.operators.paging import reading_gaps as gaps
from vitalake.operators.devices import device_parts, trace_devices
from vitalake.operators.records import RecordSet
from vitalake.sources import compositions as C
from vitalake.sources.landing import read_table

# Relative standard error of the HLL sketch behind patients_estimate: with
# lgConfigK = 14 it is about 0.8 %, so a 5 % error is over six standard errors.
HLL_LG_CONFIG_K = 14
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def bp_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    ev = rs.bp_events_with("facility_id").where(F.col("event_time").isNotNull())
    return ev.groupBy("facility_id", utc_month(F.col("event_time")).alias("month")).agg(
        F.count("*").alias("readings"), F.count_distinct("ehr_id").alias("patients"),
        F.avg("systolic").alias("mean_systolic"), F.avg("diastolic").alias("mean_diastolic"),
    )


def late_arrival_report(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    s = C.submissions(read_table(spark, root, "composition_feed")).where("parse_ok AND start_time IS NOT NULL")
    delay = F.unix_micros("received_at") - F.unix_micros("start_time")
    s = s.withColumn("_delay", delay)
    return s.groupBy(utc_month(F.col("start_time")).alias("month")).agg(
        F.count("*").alias("submissions"),
        F.count(F.when(F.col("_delay") > F.lit(late_days * 86_400_000_000), 1)).alias("late"),
        F.floor(F.max("_delay") / F.lit(86_400_000_000)).cast("bigint").alias("max_delay_days"),
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries, resubmitted identical bodies and repeated uids.

    Bodies are compared by SHA-256 and length, so only fixed-size keys are shuffled.
    """
    feed = read_table(spark, root, "composition_feed")
    body_key = F.concat(F.sha2(F.col("body"), 256), F.lit(":"), F.length("body").cast("string"))
    subs = feed.select("submission_id", "uid", body_key.alias("body_key")).dropDuplicates(["submission_id"])
    rows = feed.agg(F.count("*").alias("rows"), F.count_distinct("submission_id").alias("subs")).select(
        F.lit("repeated_delivery").alias("kind"), (F.col("rows") - F.col("subs")).alias("groups"), (F.col("rows") - F.col("subs")).alias("extra")
    )

    def repeated(col: str, kind: str) -> DataFrame:
        g = subs.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n")).where(F.col("n") >= 2)
        return g.agg(F.count("*").alias("groups"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra")).select(
            F.lit(kind).alias("kind"), "groups", "extra"
        )

    out = rows.unionByName(repeated("body_key", "identical_body")).unionByName(repeated("uid", "repeated_uid"))
    return out.select("kind", F.col("groups").cast("bigint"), F.col("extra").cast("bigint"))


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gaps(RecordSet.from_root(spark, root).bp_events)


def approx_patients_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per template and month from mergeable HLL sketches (exact compositions)."""
    cur = RecordSet.from_root(spark, root).current.where(F.col("start_time").isNotNull())
    g = cur.groupBy("template_id", utc_month(F.col("start_time")).alias("month")).agg(
        F.count("*").alias("compositions"), F.hll_sketch_agg("ehr_id", HLL_LG_CONFIG_K).alias("_sketch")
    )
    return g.select("template_id", "month", "compositions", F.hll_sketch_estimate("_sketch").cast("bigint").alias("patients_estimate"))


def systolic_percentiles_by_facility(spark: SparkSession, root: str) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    ev = rs.bp_events_with("facility_id").where(F.col("systolic").isNotNull())
    q = F.percentile_approx("systolic", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = ev.groupBy("facility_id").agg(F.count("*").alias("readings"), q.alias("_q"))
    return g.select("facility_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def device_recall(spark: SparkSession, root: str) -> DataFrame:
    """Every measuring device by serial number with the patients and readings it served, for a recall."""
    records = RecordSet.from_root(spark, root).materialize("current")
    return trace_devices(device_parts(records.nodes).checkpoint(), records.bp_events)
