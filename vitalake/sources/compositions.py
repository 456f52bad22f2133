"""Composition submissions: typed headers, accept/reject outcomes, versions.

Bodies are large (free-text notes run to tens of thousands of words), so the
header is parsed once with a pruned typed schema and every decision (outcome,
version, currency) is made on narrow header rows. The body text is joined back
only for the current compositions that need it, in one shuffle keyed on
``submission_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.identifiers import uuid_from
from vitalake.functions.times import iso_instant
from vitalake.runtime import path_has_data, shared_dir
from vitalake.sources.ehr_status import known_ehr_ids

_ID = "struct<value:string>"
_PARTY = f"struct<name:string,external_ref:struct<id:{_ID}>>"
_CODED = "struct<defining_code:struct<code_string:string>>"
HEADER_SCHEMA = (
    "struct<_type:string,"
    f"archetype_details:struct<template_id:{_ID}>,"
    "language:struct<code_string:string>,territory:struct<code_string:string>,"
    f"category:{_CODED},composer:{_PARTY},"
    f"context:struct<start_time:{_ID},end_time:{_ID},setting:{_CODED},health_care_facility:{_PARTY},"
    f"participations:array<struct<function:{_ID},performer:{_PARTY}>>>,"
    "content:array<struct<_type:string>>,_corrupt_record:string>"
)

HEADER_COLUMNS = [
    "body_template_id",
    "start_time",
    "end_time",
    "language",
    "territory",
    "category_code",
    "setting_code",
    "composer_id",
    "composer_name",
    "facility_id",
    "facility_name",
    "participations",
    "content_entries",
]

OUTCOME_COLUMNS = ["submission_id", "outcome", "uid", "ehr_id", "template_id", "received_at"]


def parse_header(feed: DataFrame, *carry: str) -> DataFrame:
    """Feed rows (without body unless in ``carry``) plus ``parse_ok`` and typed header columns.

    ``parse_ok`` is true when the body is a JSON object with ``_type``
    COMPOSITION; otherwise every header column is NULL.
    """
    # Parse once into its own column: the optimizer keeps a costly expression
    # that is referenced many times in a separate projection instead of
    # inlining (and re-parsing) it into every header column.
    parsed = feed.select(
        "submission_id", "ehr_id", "template_id", "uid", "source_system", "received_at", *carry,
        F.from_json(F.col("body"), HEADER_SCHEMA).alias("_h"),
        F.ltrim(F.col("body")).startswith("{").alias("_object"),
    )
    h = F.col("_h")
    # A document cut off within a nested member still yields the members before it; only the corrupt record tells.
    ok = F.coalesce((h["_type"] == "COMPOSITION") & h["_corrupt_record"].isNull() & F.col("_object"), F.lit(False))

    def keep(c):
        return F.when(ok, c)

    ctx = h["context"]
    return parsed.select(
        "submission_id",
        "ehr_id",
        "template_id",
        "uid",
        "source_system",
        "received_at",
        *carry,
        ok.alias("parse_ok"),
        keep(h["archetype_details"]["template_id"]["value"]).alias("body_template_id"),
        keep(iso_instant(ctx["start_time"]["value"])).alias("start_time"),
        keep(iso_instant(ctx["end_time"]["value"])).alias("end_time"),
        keep(h["language"]["code_string"]).alias("language"),
        keep(h["territory"]["code_string"]).alias("territory"),
        keep(h["category"]["defining_code"]["code_string"]).alias("category_code"),
        keep(ctx["setting"]["defining_code"]["code_string"]).alias("setting_code"),
        keep(h["composer"]["external_ref"]["id"]["value"]).alias("composer_id"),
        keep(h["composer"]["name"]).alias("composer_name"),
        keep(ctx["health_care_facility"]["external_ref"]["id"]["value"]).alias("facility_id"),
        keep(ctx["health_care_facility"]["name"]).alias("facility_name"),
        keep(F.coalesce(F.size(ctx["participations"]), F.lit(0)).cast("int")).alias("participations_n"),
        keep(F.coalesce(F.size(h["content"]), F.lit(0)).cast("int")).alias("content_entries"),
    ).withColumn("participations_n", F.when(F.col("participations_n") < 0, 0).otherwise(F.col("participations_n")))


def submissions(feed: DataFrame) -> DataFrame:
    """One header row per distinct submission_id (repeated deliveries are copies)."""
    return parse_header(feed).dropDuplicates(["submission_id"])


def read_compositions(feed: DataFrame) -> DataFrame:
    """Typed header columns per distinct submission, flagging bodies that do not parse."""
    s = submissions(feed)
    return s.select(
        "submission_id",
        "parse_ok",
        *[F.col("participations_n").alias("participations") if c == "participations" else c for c in HEADER_COLUMNS],
    )


def local_uid(submission_id) -> F.Column:
    """Version uid for a local submission: stable per submission_id, first version."""
    return F.concat(uuid_from(F.lit("local-submission"), submission_id), F.lit("::local::1"))


def judge_alone(subs: DataFrame, known_ehrs: DataFrame, template_ids: DataFrame) -> DataFrame:
    """Submissions with the ``outcome`` that each has by itself; null if only its uid can still be taken."""
    ehrs = known_ehrs.select(F.col("ehr_id").alias("_known_ehr"))
    tmpl = template_ids.select(F.col("template_id").alias("_known_template")).distinct()
    j = subs.join(ehrs, subs["ehr_id"] == ehrs["_known_ehr"], "left").join(
        tmpl, F.col("template_id") == F.col("_known_template"), "left"
    )
    first = (
        F.when(~F.col("parse_ok"), "malformed")
        .when(F.col("_known_ehr").isNull(), "unknown_ehr")
        .when(F.col("_known_template").isNull(), "unknown_template")
        .when(~F.col("body_template_id").eqNullSafe(F.col("template_id")), "template_mismatch")
    )
    return j.withColumn("outcome", first).drop("_known_ehr", "_known_template")


def judge_submissions(subs: DataFrame, known_ehrs: DataFrame, template_ids: DataFrame) -> DataFrame:
    """Outcome per submission, first rule that applies.

    malformed → unknown_ehr → unknown_template → template_mismatch →
    duplicate_uid (a non-null uid already taken by an earlier, otherwise
    acceptable submission, ordered by received_at then submission_id) → accepted.
    The submission header columns are carried along for later steps.
    """
    j = judge_alone(subs, known_ehrs, template_ids)
    # Only acceptable rows with a given uid compete for it; NULL uids never meet in one group.
    # The first contender per uid is found by a grouped min (combined map-side),
    # not a window, so a uid resubmitted very many times never lands in one task.
    contenders = j.where(F.col("outcome").isNull() & F.col("uid").isNotNull())
    rank = F.struct("received_at", "submission_id")
    winners = contenders.groupBy("uid").agg(F.min(rank).alias("_first"))
    contenders = contenders.join(winners, "uid").withColumn(
        "outcome", F.when(rank.eqNullSafe(F.col("_first")), "accepted").otherwise("duplicate_uid")
    ).drop("_first")
    rest = j.where(F.col("outcome").isNotNull() | F.col("uid").isNull()).withColumn(
        "outcome", F.coalesce(F.col("outcome"), F.lit("accepted"))
    )
    judged = contenders.unionByName(rest)
    return judged.withColumn(
        "uid",
        F.when(F.col("outcome") == "accepted", F.coalesce(F.col("uid"), local_uid(F.col("submission_id")))),
    )


def ingest_outcomes(feed: DataFrame, status_feed: DataFrame, template_docs: DataFrame) -> DataFrame:
    """Judged submissions with header columns (one row per distinct submission_id)."""
    return judge_submissions(submissions(feed), known_ehr_ids(status_feed), template_docs.select("template_id"))


def ingest_compositions(feed: DataFrame, status_feed: DataFrame, template_docs: DataFrame) -> DataFrame:
    """Accept or reject every submission: the outcome table."""
    return ingest_outcomes(feed, status_feed, template_docs).select(*OUTCOME_COLUMNS)


def object_and_version(uid_col: str = "uid") -> tuple[F.Column, F.Column]:
    uid = F.col(uid_col)
    return F.substring_index(uid, "::", 1), F.substring_index(uid, "::", -1).try_cast("int")


def latest_versions(judged: DataFrame) -> DataFrame:
    """Highest version of each accepted object: the current compositions (headers only).

    Versions compare as numbers, whatever the arrival order. All header columns
    of the winning submission are kept for later steps.
    """
    obj, ver = object_and_version()
    acc = judged.where(F.col("outcome") == "accepted").withColumn("object_id", obj).withColumn("version", ver)
    carry = [c for c in acc.columns if c not in ("object_id", "outcome")]
    best = F.max_by(F.struct(*carry), F.struct("version", "uid"))
    return (
        acc.groupBy("object_id")
        .agg(best.alias("b"), F.count_distinct("version").alias("versions_seen"))
        .select("object_id", "b.*", "versions_seen")
    )


LATEST_COLUMNS = ["object_id", "uid", "version", "versions_seen", "submission_id", "ehr_id", "template_id"]


def attach_bodies(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Join the original body text onto current headers (one shuffle on submission_id).

    The feed may hold a submission several times; the copies are identical, and
    the dedup after the join reuses the join's partitioning. Bodies compress so
    well that Spark may take them for a small table; the hint keeps them from
    being broadcast.
    """
    bodies = feed.select("submission_id", "body").hint("merge")
    return current.join(bodies, "submission_id").dropDuplicates(["submission_id"])


def write_store(judged: DataFrame, feed: DataFrame, target: str) -> dict[str, str]:
    """Store accepted compositions once and rejected submissions with their reason.

    Compositions are written partitioned by ``template_id`` with typed header
    columns and the original JSON text. Submissions already present in the
    store are skipped, so a rerun or a restart adds no second copy.
    """
    spark = judged.sparkSession
    store, quarantine = f"{target}/compositions", f"{target}/rejected_submissions"
    accepted = judged.where(F.col("outcome") == "accepted")
    obj, ver = object_and_version()
    rows = attach_bodies(accepted, feed).withColumn("object_id", obj).withColumn("version", ver)
    cols = ["submission_id", "uid", "object_id", "version", "ehr_id", "source_system", "received_at",
            "start_time", "end_time", "language", "territory", "category_code", "setting_code", "composer_id",
            "composer_name", "facility_id", "facility_name", "body", "template_id"]
    rows = rows.select(*cols)
    rejected = judged.where(F.col("outcome") != "accepted").select(
        "submission_id", "ehr_id", "template_id", "uid", "received_at", F.col("outcome").alias("reason")
    )
    for path, df in ((store, rows), (quarantine, rejected)):
        if path_has_data(spark, path):
            seen = spark.read.parquet(path).select("submission_id")
            df = df.join(seen, "submission_id", "left_anti")
        writer = df.write.mode("append")
        if path == store:
            writer = writer.partitionBy("template_id")
        writer.parquet(path)
    return {"compositions": store, "rejected": quarantine}


def stored_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """The outcome of every submission that ``write_store`` has put under ``target``."""
    common = "submission_id bigint, uid string, ehr_id string, template_id string, received_at timestamp"
    accepted = spark.read.schema(common).parquet(f"{target}/compositions").withColumn("outcome", F.lit("accepted"))
    rejected = spark.read.schema(common + ", reason string").parquet(f"{target}/rejected_submissions").withColumnRenamed("reason", "outcome")
    return accepted.unionByName(rejected).select(*OUTCOME_COLUMNS)


def store_submissions(feed: DataFrame, known_ehrs: DataFrame, template_ids: DataFrame, target: str) -> DataFrame:
    """Judge ``feed`` once, store accepted and rejected submissions under ``target`` and return the stored outcomes."""
    shared_dir(feed.sparkSession)
    write_store(judge_submissions(submissions(feed), known_ehrs, template_ids).checkpoint(), feed, target)
    return stored_outcomes(feed.sparkSession, target)
