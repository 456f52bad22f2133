"""Record jobs: ingest, versions, nodes, elements, projections, counts and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.identifiers import archetype_parts, hmac_sha256_hex, split_version_uids as split_uids
from vitalake.functions.pressures import derive_pressures as derive
from vitalake.operators import nodes as N
from vitalake.operators.records import RecordSet, ehr_contains as contains
from vitalake.sources import compositions as C
from vitalake.runtime import scratch_path, stored
from vitalake.sources.ehr_status import ingest_ehr_status as ingest_status, known_ehr_ids, write_ehr_table
from vitalake.sources.landing import read_table
from vitalake.sources.templates import register_templates


def ingest_ehr_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The patient table, written under ``target`` beside its quarantined status rows."""
    return write_ehr_table(read_table(spark, root, "ehr_status_feed"), target or scratch_path(spark, "ehr"))


def ingest_compositions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The outcome of every submission as stored under ``target``; a second run over the same store adds nothing."""
    known = known_ehr_ids(read_table(spark, root, "ehr_status_feed"))
    templates = read_table(spark, root, "template_docs").select("template_id")
    return C.store_submissions(read_table(spark, root, "composition_feed"), known, templates, target or scratch_path(spark, "records"))


def read_compositions(spark: SparkSession, root: str) -> DataFrame:
    return C.read_compositions(read_table(spark, root, "composition_feed"))


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return RecordSet.from_root(spark, root).current.select(*C.LATEST_COLUMNS)


def split_version_uids(spark: SparkSession, root: str) -> DataFrame:
    return split_uids(read_table(spark, root, "composition_feed"))


def flatten_nodes(spark: SparkSession, root: str) -> DataFrame:
    return N.flatten_nodes(RecordSet.from_root(spark, root).nodes)


def extract_elements(spark: SparkSession, root: str) -> DataFrame:
    return RecordSet.from_root(spark, root).elements.select(*N.ELEMENT_OUTPUT)


def pivot_observations(spark: SparkSession, root: str) -> DataFrame:
    return RecordSet.from_root(spark, root).bp_events


def explode_participations(spark: SparkSession, root: str) -> DataFrame:
    return N.explode_participations(RecordSet.from_root(spark, root).documents)


def search_text(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    return N.search_text(RecordSet.from_root(spark, root).elements, ["repeat", "reading"] if terms is None else terms)


def split_archetype_ids(spark: SparkSession, root: str) -> DataFrame:
    nodes = RecordSet.from_root(spark, root).nodes
    g = nodes.where(F.col("archetype_id").isNotNull()).groupBy("archetype_id").agg(F.count("*").alias("nodes"))
    p = archetype_parts(F.col("archetype_id"))
    return g.select("archetype_id", *[p[k].alias(k) for k in ("rm_originator", "rm_name", "rm_entity", "concept", "version")], "nodes")


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_times(RecordSet.from_root(spark, root).documents)


def select_ehrs(spark: SparkSession, root: str, ids: list[str] | None = None, queryable: bool | None = None,
                modifiable: bool | None = None) -> DataFrame:
    ehrs = ingest_status(read_table(spark, root, "ehr_status_feed"))
    if ids is not None:
        ehrs = ehrs.where(F.col("ehr_id").isin(list(ids)))
    if queryable is not None:
        ehrs = ehrs.where(F.col("is_queryable") == F.lit(queryable))
    if modifiable is not None:
        ehrs = ehrs.where(F.col("is_modifiable") == F.lit(modifiable))
    return ehrs.select("ehr_id", "subject_id", "subject_namespace", "is_queryable", "is_modifiable")


def ehr_contains(spark: SparkSession, root: str) -> DataFrame:
    return contains(RecordSet.from_root(spark, root))


def contains_archetype(spark: SparkSession, root: str, archetype: str = "openEHR-EHR-CLUSTER.device.v1",
                       within: str | None = "openEHR-EHR-OBSERVATION.blood_pressure.v2") -> DataFrame:
    """Nodes of an archetype at any depth, optionally beneath a node of another archetype."""
    nodes = RecordSet.from_root(spark, root).nodes.where(F.col("node_id") == archetype)
    if within is None:
        return nodes.select("uid", "ehr_id", "instance_path", F.col("depth").alias("depth_below"))
    # ancestors[k] sits at depth k; the nearest match is the last occurrence.
    rev = F.array_position(F.reverse(F.col("ancestors")), F.lit(within))
    nearest_depth = F.size("ancestors") - rev
    return nodes.where(rev > 0).select("uid", "ehr_id", "instance_path", (F.col("depth") - nearest_depth).cast("int").alias("depth_below"))


def count_ehrs(spark: SparkSession, root: str) -> DataFrame:
    """One row of totals; an empty store gives zeros (ungrouped aggregates always yield a row)."""
    rs = RecordSet.from_root(spark, root)
    ehrs = rs.ehrs.select("ehr_id")
    with_comp = ehrs.join(rs.current.select("ehr_id").distinct(), "ehr_id", "left_semi")
    labelled = (
        ehrs.select(F.lit("ehrs").alias("k"))
        .unionByName(with_comp.select(F.lit("ehrs_with_compositions").alias("k")))
        .unionByName(rs.outcomes.where(F.col("outcome") == "unknown_ehr").select(F.lit("compositions_without_ehr").alias("k")))
    )
    names = ["ehrs", "ehrs_with_compositions", "compositions_without_ehr"]
    return labelled.agg(*[F.count(F.when(F.col("k") == n, 1)).alias(n) for n in names])


def count_compositions(spark: SparkSession, root: str) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    cat = register_templates(rs.template_docs).where(F.col("outcome") == "created").select("template_id")
    per = contains(rs).groupBy("template_id").agg(F.count("*").alias("n"))
    return cat.join(per, "template_id", "left").select("template_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("compositions"))


def pseudonymize(spark: SparkSession, root: str, secret: str = "demo-secret") -> DataFrame:
    ehrs = ingest_status(read_table(spark, root, "ehr_status_feed"))
    return ehrs.select(
        hmac_sha256_hex(secret, F.concat(F.lit("ehr|"), F.col("ehr_id"))).alias("pseudo_ehr_id"),
        hmac_sha256_hex(secret, F.concat(F.lit("subject|"), F.col("subject_namespace"), F.lit("|"), F.col("subject_id"))).alias("pseudo_subject"),
        "is_queryable",
    )


def export_order(df: DataFrame) -> list:
    return [F.col("start_time").asc_nulls_last(), F.col("uid").asc()]


def page_compositions(spark: SparkSession, root: str, limit: int = 5000, offset: int = 0) -> DataFrame:
    """One page in export order (start time ascending, NULLs last, then uid).

    Positions are counted over sorted ranges, so any page costs the same and no task orders all rows.
    """
    from vitalake.operators.paging import global_positions

    numbered = global_positions(contains(RecordSet.from_root(spark, root)).select("ehr_id", "uid", "start_time"), "start_time", "uid")
    return numbered.where((F.col("position") > offset) & (F.col("position") <= offset + limit)).select(
        "position", "ehr_id", "uid", "start_time"
    )


def assign_export_pages(spark: SparkSession, root: str, steps: int = 5000) -> DataFrame:
    from vitalake.operators.paging import global_positions

    rows = contains(RecordSet.from_root(spark, root)).select("uid", "start_time")
    pos = global_positions(rows, "start_time", "uid")
    return pos.select("uid", "position", (F.floor((F.col("position") - 1) / steps) + 1).cast("bigint").alias("page"))


def select_paths(spark: SparkSession, root: str) -> DataFrame:
    docs = RecordSet.from_root(spark, root).documents
    return N.select_paths(docs, {
        "start_time_text": "context/start_time/value",
        "composer_name": "composer/name",
        "facility_name": "context/health_care_facility/name",
    })


def compositions_of_template(spark: SparkSession, root: str, template_id: str = "vital_signs.blood_pressure.v1") -> DataFrame:
    cur = RecordSet.from_root(spark, root).current
    return cur.where(F.col("template_id") == F.lit(template_id)).select("uid", "ehr_id", "start_time")


def derive_pressures(spark: SparkSession, root: str) -> DataFrame:
    return derive(RecordSet.from_root(spark, root).bp_events)


def rank_tables_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Landing tables by exact row count and stored bytes (from file metadata), most rows first."""
    from functools import reduce

    from vitalake.sources.landing import LANDING_TABLES

    parts = []
    for name in LANDING_TABLES:
        df = read_table(spark, root, name).select("_metadata.file_path", "_metadata.file_size")
        files = df.groupBy("file_path").agg(F.count("*").alias("n"), F.max("file_size").alias("size"))
        parts.append(files.agg(F.sum("n").alias("rows"), F.sum("size").alias("bytes")).select(
            F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")))
    u = reduce(DataFrame.unionByName, parts)
    # A window over one row per landing table.
    w = Window.orderBy(F.desc("rows"), F.asc("table_name"))
    return u.withColumn("rank", F.row_number().over(w).cast("int"))


def insert_if_absent(spark: SparkSession, root: str, cutoff: str = "2024-01-01T00:00:00Z", target: str | None = None) -> DataFrame:
    """The patient table before ``cutoff``, stored, with later status rows appended only for unseen ehr_ids."""
    from vitalake.operators.upsert import append_absent
    from vitalake.sources.ehr_status import parse_status

    feed = read_table(spark, root, "ehr_status_feed")
    cut = F.lit(cutoff).cast("timestamp")
    path = target or scratch_path(spark, "patients")
    known = ingest_status(feed.where(F.col("recorded_at") < cut)).select("ehr_id", "recorded_at", "is_queryable", "is_modifiable")
    stored(known.withColumn("source", F.lit("existing")), path)
    batch = parse_status(feed.where(F.col("recorded_at") >= cut)).where("usable")
    earliest = batch.groupBy("ehr_id").agg(
        F.min_by(F.struct("recorded_at", "is_queryable", "is_modifiable"), F.col("recorded_at")).alias("b")
    ).select("ehr_id", "b.recorded_at", "b.is_queryable", "b.is_modifiable")
    append_absent(spark, path, earliest.withColumn("source", F.lit("inserted")), ["ehr_id"])
    return spark.read.parquet(path)
