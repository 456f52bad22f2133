"""Cohort jobs over the landing tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions import release
from vitalake.functions.identifiers import hmac_sha256_hex
from vitalake.functions.times import utc_year
from vitalake.operators import cohorts as K
from vitalake.operators.nodes import SYSTOLIC_PATH
from vitalake.operators.records import RecordSet
from vitalake.runtime import scratch_path, ship_module, stored
from vitalake.sources.compositions import attach_bodies

ship_module(release)


def latest_names(current: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Name of each id from the latest composition naming it (start_time NULLs last, then highest uid)."""
    order = F.struct(F.col("start_time").isNotNull().alias("has_start"), F.col("start_time"), F.col("uid"))
    return (
        current.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max_by(F.col(name_col), order).alias(name_col), F.count("*").alias("compositions"))
    )


def high_systolic_by_facility(spark: SparkSession, root: str, threshold: float = 160, min_hits: int = K.MIN_HITS) -> DataFrame:
    """Patients per facility with a systolic reading at or above ``threshold``, masked under ``min_hits``."""
    rs = RecordSet.from_root(spark, root)
    readings = rs.bp_events_with("facility_id").where(F.col("systolic") >= threshold)
    per = readings.groupBy("facility_id").agg(F.count_distinct("ehr_id").alias("n"))
    names = latest_names(rs.current, "facility_id", "facility_name").select("facility_id", "facility_name")
    masked = K.mask_small_counts(per.where(F.col("n") > 0), "n", min_hits)
    return masked.join(names, "facility_id", "left").select("facility_id", "facility_name", "patients", "masked")


def cohort_criterion(spark: SparkSession, root: str, criterion: K.Criterion = K.Criterion()) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    return K.cohort_criterion(rs.ehrs, rs.elements_at(criterion.path), criterion)


def cohort_size(spark: SparkSession, root: str, criterion: K.Criterion = K.Criterion()) -> DataFrame:
    """Distinct qualifying patients per territory of the qualifying readings' compositions."""
    rs = RecordSet.from_root(spark, root)
    m = K.matching_elements(rs.elements_at(criterion.path), criterion).select("uid", "ehr_id")
    m = m.join(rs.ehrs.select("ehr_id"), "ehr_id", "left_semi")
    return K.cohort_size(rs.with_header(m, "territory"), ["territory"]).select("territory", "patients")


def mask_small_counts(spark: SparkSession, root: str, min_value: float = 174, min_hits: int = K.MIN_HITS) -> DataFrame:
    """Masked counts of patients with systolic at least ``min_value`` per facility."""
    rs = RecordSet.from_root(spark, root)
    crit = K.Criterion(min_value=min_value)
    m = K.matching_elements(rs.elements_at(crit.path), crit).select("uid", "ehr_id").join(rs.ehrs.select("ehr_id"), "ehr_id", "left_semi")
    per = rs.with_header(m, "facility_id").groupBy("facility_id").agg(F.count_distinct("ehr_id").alias("n"))
    return K.mask_small_counts(per, "n", min_hits).select("facility_id", "patients", "masked")


def cohort_counts_by_year(spark: SparkSession, root: str, min_hits: int = K.MIN_HITS) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    e = rs.elements_at(SYSTOLIC_PATH).where(
        (F.col("path") == SYSTOLIC_PATH) & (F.col("magnitude") >= 160) & F.col("event_time").isNotNull()
    )
    per = e.groupBy(utc_year(F.col("event_time")).alias("year")).agg(F.count_distinct("ehr_id").alias("n"))
    return K.mask_small_counts(per, "n", min_hits).select(F.col("year").cast("int"), "patients", "masked")


def release_cohort_records(spark: SparkSession, root: str, secret: str = "demo-secret", min_hits: int = K.MIN_HITS,
                           criterion: K.Criterion = K.Criterion(), target: str | None = None) -> DataFrame:
    """Current compositions of a cohort without direct identifiers, written under ``target``.

    Only patients whose record may be queried take part; if fewer than ``min_hits`` remain, nothing is released. One
    person has one pseudonym in all documents of one secret.
    """
    target = target or scratch_path(spark, "release")
    rs = RecordSet.from_root(spark, root).materialize("current")
    members = K.cohort_criterion(rs.ehrs.where("is_queryable"), rs.elements_at(criterion.path), criterion).select("ehr_id").checkpoint()
    chosen = rs.current.join(members, "ehr_id", "left_semi") if members.count() >= min_hits else rs.current.limit(0)
    documents = attach_bodies(chosen.select("submission_id", "uid", "ehr_id", "template_id"), rs.feed)
    clean = documents.select("uid", "ehr_id", "template_id", "body").mapInPandas(lambda batches: release.released_batches(batches, secret), release.RELEASE_SCHEMA)
    return stored(clean.select(
        hmac_sha256_hex(secret, F.concat(F.lit("uid|"), F.col("uid"))).alias("pseudo_uid"),
        hmac_sha256_hex(secret, F.concat(F.lit("ehr|"), F.col("ehr_id"))).alias("pseudo_ehr_id"),
        "template_id", "body", "parties", "texts_removed",
    ), f"{target}/documents")
