"""EHR status documents to one current status row per patient record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EHR_COLUMNS = [
    "ehr_id",
    "subject_id",
    "subject_namespace",
    "is_queryable",
    "is_modifiable",
    "recorded_at",
    "first_recorded_at",
    "status_versions",
]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (any kind), keep case."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_status(feed: DataFrame) -> DataFrame:
    """Status rows with parsed fields and a ``usable`` flag (the text is a JSON object)."""
    v = F.try_parse_json(F.col("status_json"))
    is_object = v.isNotNull() & F.ltrim(F.col("status_json")).startswith("{")
    return feed.select(
        "ehr_id",
        "recorded_at",
        is_object.alias("usable"),
        strip_ws(F.try_variant_get(v, "$.subject.external_ref.id.value", "string")).alias("subject_id"),
        F.try_variant_get(v, "$.subject.external_ref.namespace", "string").alias("subject_namespace"),
        F.coalesce(F.try_variant_get(v, "$.is_queryable", "boolean"), F.lit(True)).alias("is_queryable"),
        F.coalesce(F.try_variant_get(v, "$.is_modifiable", "boolean"), F.lit(True)).alias("is_modifiable"),
    )


def current_status(parsed: DataFrame) -> DataFrame:
    """One row per ehr_id from its latest usable status (partial aggregation, skew-safe)."""
    latest = F.max_by(
        F.struct("subject_id", "subject_namespace", "is_queryable", "is_modifiable", "recorded_at"),
        F.col("recorded_at"),
    )
    return (
        parsed.where("usable")
        .groupBy("ehr_id")
        .agg(
            latest.alias("s"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.count_distinct("recorded_at").alias("status_versions"),
        )
        .select(
            "ehr_id",
            "s.subject_id",
            "s.subject_namespace",
            "s.is_queryable",
            "s.is_modifiable",
            "s.recorded_at",
            "first_recorded_at",
            "status_versions",
        )
    )


def ingest_ehr_status(feed: DataFrame) -> DataFrame:
    """The EHR table: one current status row per patient record with a usable row."""
    return current_status(parse_status(feed))


def status_quarantine(feed: DataFrame) -> DataFrame:
    """Unparseable status rows with their ehr_id and recorded_at (exact repeats once)."""
    return parse_status(feed).where(~F.col("usable")).select("ehr_id", "recorded_at").distinct()


def write_ehr_table(feed: DataFrame, target: str) -> DataFrame:
    """Write the EHR table and its quarantine under ``target``; rerunning rewrites the same rows."""
    ehr = ingest_ehr_status(feed)
    ehr.repartition("ehr_id").sortWithinPartitions("ehr_id").write.mode("overwrite").parquet(f"{target}/ehr")
    status_quarantine(feed).write.mode("overwrite").parquet(f"{target}/ehr_quarantine")
    return ehr.sparkSession.read.parquet(f"{target}/ehr")


def known_ehr_ids(feed: DataFrame) -> DataFrame:
    """Distinct ehr_id with at least one parseable status row."""
    return parse_status(feed).where("usable").select("ehr_id").distinct()
