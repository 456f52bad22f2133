"""Exchange jobs: device and FHIR import, FHIR export and round trip, canonical export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.functions.document_fold import Fold
from vitalake.functions.identifiers import stable_id
from vitalake.functions.times import iso_instant
from vitalake.operators import exchange as X
from vitalake.operators import fhir_bundles as FB
from vitalake.operators.archive import archive_manifest, write_archive
from vitalake.operators.mapped_import import build_documents, read_documents, read_template
from vitalake.operators.nodes import pivot_observations, walk_nodes
from vitalake.operators.records import RecordSet
from vitalake.runtime import scratch_path, stored
from vitalake.sources.compositions import store_submissions
from vitalake.sources.device_csv import import_device_csv as parse_device_csv
from vitalake.sources.ehr_status import ingest_ehr_status, known_ehr_ids
from vitalake.sources.landing import read_table
from vitalake.plans.templates import write_verdicts
from vitalake.sources.templates import TemplateSet, template_constraints, template_terms


def _ehrs(spark, root):
    return ingest_ehr_status(read_table(spark, root, "ehr_status_feed"))


def device_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the device files with its reading and status."""
    return parse_device_csv(read_table(spark, root, "landing_lines"), _ehrs(spark, root))


def fhir_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every inbound FHIR resource with its reading and status."""
    return X.import_fhir_observations(read_table(spark, root, "fhir_inbound"), _ehrs(spark, root), read_table(spark, root, "fhir_map_rules"))


def store_readings(readings: DataFrame, source: str, key: Column, target: str) -> DataFrame:
    """Store usable readings as compositions and keep all rows, with their status, under ``target``.

    A patient that a usable reading names is known, and its template is the one the compositions are built by.
    """
    spark = readings.sparkSession
    kept = stored(readings, f"{target}/{source}_readings")
    ok = kept.where("status = 'ok'")
    templates = spark.createDataFrame([(X.BP_TEMPLATE,)], "template_id string")
    store_submissions(X.as_submissions(ok, source, key), ok.select("ehr_id").distinct(), templates, target)
    return kept


def import_device_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Device readings; the usable ones are stored as compositions."""
    return store_readings(device_readings(spark, root), "device_csv", F.concat_ws("#", "path", "line_no"), target or scratch_path(spark, "device"))


def import_fhir_observations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """FHIR readings; the usable ones are stored as compositions, the others stay listed with their status."""
    readings = fhir_readings(spark, root).withColumnRenamed("effective_time", "measured_at")
    kept = store_readings(readings, "fhir", F.concat_ws("#", F.col("message_id").cast("string"), F.coalesce("resource_id", F.lit(""))), target or scratch_path(spark, "fhir"))
    return kept.withColumnRenamed("measured_at", "effective_time")


def reading_key() -> Column:
    """What tells readings of all sources apart."""
    return F.concat_ws("|", "source", "source_key")


def store_external_readings(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Store usable device and FHIR readings as compositions, one each; returns all readings with their status."""
    templates = read_table(spark, root, "template_docs")
    device = device_readings(spark, root).select(F.lit("device_csv").alias("source"), F.concat_ws("#", "path", "line_no").alias("source_key"), "ehr_id", "measured_at",
                                                 F.col("systolic").cast("double"), F.col("diastolic").cast("double"), "position", "comment", "status")
    fhir = fhir_readings(spark, root).select(F.lit("fhir").alias("source"), F.concat(F.col("message_id").cast("string"), F.lit("#"), F.coalesce("resource_id", F.lit(""))).alias("source_key"),
                                             "ehr_id", F.col("effective_time").alias("measured_at"), "systolic", "diastolic", "status")
    labels = X.position_labels(template_constraints(templates), template_terms(templates))
    readings = device.unionByName(fhir, allowMissingColumns=True)
    readings = stored(readings.join(labels, F.lower("position") == F.col("label"), "left").drop("label"), f"{target}/readings")
    submissions = X.as_submissions(readings.where("status = 'ok'"), "reading", reading_key())
    store_submissions(submissions, known_ehr_ids(read_table(spark, root, "ehr_status_feed")), templates.select("template_id"), target)
    return readings


def onboard_external_readings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Device and FHIR readings stored as compositions, one each, and read back from the record store."""
    target = target or scratch_path(spark, "onboarding")
    ok = store_external_readings(spark, root, target).where("status = 'ok'")
    accepted = spark.read.parquet(f"{target}/compositions").select("submission_id", "uid", "ehr_id", "template_id", "body")
    events = pivot_observations(walk_nodes(accepted)).drop("ehr_id")
    named = ok.select(X.submission_id("reading", reading_key()).alias("submission_id"), "source", "source_key")
    return accepted.select("submission_id", "uid", "ehr_id").join(named, "submission_id").join(events, "uid").select(
        "source", "source_key", "uid", "ehr_id", "event_time", "systolic", "diastolic", "position_code", "comment"
    )


def import_csv(path: str, template_id: str, columns: list[tuple[str, str]], repeated: str, report: str, time: str,
               templates: DataFrame, ehrs: DataFrame, target: str) -> DataFrame:
    """Store the lines of CSV files as records of any registered template, and read them back.

    ``columns`` maps columns to paths of the template; one column may fill several. Lines with the same ``report`` make
    one composition, in which each has a node of its own at ``repeated``, in the order of the file. The files have a header
    and the columns ``report``, ``time`` (when the report was made) and ``ehr_id``. Fields may be quoted with ``"`` and
    then hold commas, quotes and line breaks. An empty cell writes nothing.

    Under ``target`` the compositions are stored once, also after a rerun, with their violations and verdicts, and
    ``refused_cells`` lists what is no number where the template wants one. Returns every line whose composition was
    accepted: the mapped columns as read from it, the others as they are in the file.
    """
    spark = ehrs.sparkSession
    options = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}
    # A file with quoted line breaks is read by one task, so its lines are numbered in order.
    lines = spark.read.options(**options).csv(path).select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line")).alias("_line"))
    lines = stored(lines, f"{target}/lines")
    template_set = TemplateSet(templates)
    fold = Fold(read_template(template_set, template_id), columns, repeated)

    made = stored(build_documents(lines, fold, report, F.col("_line")), f"{target}/documents")
    stored(made.select("report", F.explode("refused").alias("cell")), f"{target}/refused_cells")
    about = lines.groupBy(F.col(report).alias("report")).agg(F.min("ehr_id").alias("ehr_id"), F.min(iso_instant(F.col(time))).alias("received_at"))
    key = stable_id(F.lit("csv"), F.lit(template_id), F.col("report"))
    feed = made.join(about, "report").select(
        key.alias("submission_id"), "ehr_id", F.lit(template_id).alias("template_id"), F.lit(None).cast("string").alias("uid"), F.lit("local").alias("source_system"), "received_at", "body")
    store_submissions(feed, known_ehr_ids(ehrs), templates.select("template_id"), target)

    compositions = spark.read.parquet(f"{target}/compositions")
    write_verdicts(RecordSet.from_store(compositions, ehrs, templates).materialize("current", "nodes"), template_set, target)
    place = Window.partitionBy(report).orderBy("_line")
    mapped = {name for name, _ in columns}
    numbered = lines.withColumn("position", F.row_number().over(place) - 1).withColumn("submission_id", stable_id(F.lit("csv"), F.lit(template_id), F.col(report)))
    numbered = numbered.select("submission_id", "position", *[c for c in lines.columns if c not in mapped and c != "_line"])
    return read_documents(compositions, fold, "submission_id").join(numbered, ["submission_id", "position"]).drop("submission_id", "position")


def read_back(bodies: DataFrame, key_cols: list[str]) -> DataFrame:
    """Walk generated bodies exactly like stored ones and pivot their blood-pressure events."""
    docs = bodies.select(F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]).alias("uid"),
                         F.col("ehr_id"), F.lit(X.BP_TEMPLATE).alias("template_id"), "body")
    nodes = walk_nodes(docs)
    events = pivot_observations(nodes)
    origins = nodes.where("is_event").select("uid", F.col("instance_path").alias("event_path"), "origin_raw")
    return events.join(origins, ["uid", "event_path"], "left")


def fill_compositions(spark: SparkSession, root: str) -> DataFrame:
    filled = X.fill_compositions(device_readings(spark, root).where("status = 'ok'"))
    back = read_back(filled, ["path", "line_no"])
    keyed = filled.withColumn("uid", F.concat_ws("|", F.col("path"), F.col("line_no").cast("string")))
    j = keyed.select("uid", "path", "line_no", "ehr_id", "body").join(back.drop("ehr_id"), "uid", "left")
    return j.select("path", "line_no", "ehr_id", "systolic", "diastolic", "event_time",
                    iso_instant(F.col("origin_raw")).alias("origin_time"), "body")


def write_observations(records: RecordSet, rules: DataFrame, target: str) -> DataFrame:
    """Write mapped blood-pressure events under ``target`` as rows and as FHIR Observations; returns the rows."""
    out = stored(X.fhir_export(records.elements, records.bp_events, records.ehrs, rules), f"{target}/events")
    out.select(X.observation_json(out).alias("value")).write.mode("overwrite").text(f"{target}/observations")
    return out.drop("_components")


def fhir_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Blood-pressure events as FHIR Observations, written as newline-delimited JSON under ``target``."""
    target = target or scratch_path(spark, "fhir-export")
    return write_observations(RecordSet.from_root(spark, root).narrow_to_blood_pressure(), read_table(spark, root, "fhir_map_rules"), target)


def fhir_clinical_record(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Diagnoses, medications, procedures and specimens as FHIR resources, read back from the Bundles they are written in.

    Each patient's Bundle, a line of newline-delimited JSON under ``target``, also holds the Patient and the
    blood-pressure Observations.
    """
    target = target or scratch_path(spark, "fhir-bundles")
    rs = RecordSet.from_root(spark, root).materialize("current", "ehrs", "elements")
    subjects = rs.ehrs.select("ehr_id", "subject_namespace", "subject_id")
    facts = FB.coded_facts(rs.elements, FB.entry_times(rs.documents), read_table(spark, root, "omop_map_rules")).join(subjects, "ehr_id", "left")
    readings = X.fhir_export(rs.elements, rs.bp_events, rs.ehrs, read_table(spark, root, "fhir_map_rules")).join(rs.current.select("uid", "ehr_id"), "uid")
    patient = F.to_json(F.struct(F.lit("Patient").alias("resourceType"), F.col("ehr_id").alias("id"), F.array(FB.identifier()).alias("identifier")))
    resources = subjects.select("ehr_id", patient.alias("resource")).unionByName(
        facts.select("ehr_id", FB.resource_json(facts).alias("resource"))
    ).unionByName(readings.select("ehr_id", X.observation_json(readings).alias("resource")))
    FB.bundles(resources).write.mode("overwrite").text(target)
    return FB.read_bundles(spark.read.text(target))


def fhir_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Each exported event rendered as an Observation, read back by the FHIR import and compared."""
    rs = RecordSet.from_root(spark, root).narrow_to_blood_pressure()
    rules = read_table(spark, root, "fhir_map_rules")
    out = X.fhir_export(rs.elements, rs.bp_events, rs.ehrs, rules)
    msgs = out.select(
        "uid", "event_path", X.message_ids(F.col("uid"), F.col("event_path")).alias("message_id"),
        F.current_timestamp().alias("received_at"), X.observation_json(out).alias("resource_json"),
    )
    back = X.import_fhir_observations(msgs.select("message_id", "received_at", "resource_json"), rs.ehrs, rules)
    back = back.select(
        "message_id", F.col("ehr_id").alias("ehr_back"), F.col("systolic").alias("systolic_back"), F.col("diastolic").alias("diastolic_back")
    ).join(msgs.select("uid", "event_path", "message_id"), "message_id")
    ev = rs.bp_events.select("uid", "event_path", "ehr_id", "systolic", "diastolic")
    j = back.join(ev, ["uid", "event_path"], "left")
    agrees = (
        F.col("systolic_back").eqNullSafe(F.col("systolic")) & F.col("diastolic_back").eqNullSafe(F.col("diastolic"))
        & F.col("ehr_back").eqNullSafe(F.col("ehr_id"))
    )
    return j.select("uid", "event_path", "ehr_back", "systolic_back", "diastolic_back", agrees.alias("agrees"))


def export_documents(documents: DataFrame, target: str) -> None:
    """Write each composition's original JSON text as one line under a folder per ehr_id.

    The rebalance hint lets AQE split the folder of a patient with very many
    records across several tasks instead of one.
    """
    documents.select("ehr_id", F.col("body").alias("value")).hint("rebalance", "ehr_id").write.mode("overwrite").partitionBy(
        "ehr_id"
    ).text(target)


def export_archive(spark: SparkSession, root: str, target: str | None = None, buckets: int = 64) -> DataFrame:
    """Every current composition in one of ``buckets`` folders under ``target``; returns the manifest stored beside them.

    More patients never give more folders. The manifest is taken from the written files.
    """
    target = target or scratch_path(spark, "archive")
    write_archive(RecordSet.from_root(spark, root).documents, f"{target}/texts", buckets)
    written = spark.read.schema("ehr_id string, uid string, body string, bucket int").parquet(f"{target}/texts")
    return stored(archive_manifest(written), f"{target}/manifest")


def export_report(spark: SparkSession, target: str, exported: DataFrame) -> DataFrame:
    """Per template: compositions, EHR folders and documents read back; plus a totals row (template NULL)."""
    written = spark.read.text(target).select(
        F.get_json_object("value", "$.archetype_details.template_id.value").alias("template_id"), "ehr_id"
    )
    docs = written.groupBy("template_id").agg(F.count("*").alias("documents"))
    per = exported.groupBy("template_id").agg(F.count("*").alias("compositions"), F.count_distinct("ehr_id").alias("ehr_folders"))
    per = per.join(docs, "template_id", "left").select("template_id", "compositions", "ehr_folders",
                                                         F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))
    total = exported.agg(F.count("*").alias("compositions"), F.count_distinct("ehr_id").alias("ehr_folders")).select(
        F.lit(None).cast("string").alias("template_id"), "compositions", "ehr_folders"
    )
    total_docs = written.agg(F.count("*").alias("documents"))
    both = total.select("template_id", "compositions", "ehr_folders", F.lit(None).cast("bigint").alias("documents")).unionByName(
        total_docs.select(F.lit(None).cast("string").alias("template_id"), F.lit(None).cast("bigint").alias("compositions"),
                          F.lit(None).cast("bigint").alias("ehr_folders"), "documents")
    ).agg(F.max("compositions").alias("compositions"), F.max("ehr_folders").alias("ehr_folders"), F.max("documents").alias("documents"))
    totals = both.select(F.lit(None).cast("string").alias("template_id"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("compositions", "ehr_folders", "documents")])
    return per.unionByName(totals)


def export_canonical(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or scratch_path(spark, "export")
    rs = RecordSet.from_root(spark, root)
    export_documents(rs.documents, target)
    return export_report(spark, target, rs.current.select("template_id", "ehr_id"))


def inbound_link_report(spark: SparkSession, root: str) -> DataFrame:
    dev = device_readings(spark, root).select(F.lit("device_csv").alias("source"), "ehr_id")
    fh = fhir_readings(spark, root).where(~F.col("status").isin("malformed", "unsupported")).select(
        F.lit("fhir").alias("source"), "ehr_id"
    )
    u = dev.unionByName(fh)
    g = u.groupBy("source").agg(F.count("*").alias("total"), F.count("ehr_id").alias("linked"))
    labels = spark.createDataFrame([("device_csv",), ("fhir",)], "source string")
    g = labels.join(g, "source", "left")
    return g.select("source", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked"),
                    (F.coalesce("total", F.lit(0)) - F.coalesce("linked", F.lit(0))).cast("bigint").alias("unlinked"))


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mapped and unmapped elements per template path, including rules that match nothing."""
    rs = RecordSet.from_root(spark, root)
    e = rs.elements.groupBy("template_id", "path").agg(F.count("*").alias("elements"))
    o = read_table(spark, root, "omop_map_rules").groupBy("template_id", "path").agg(F.count("*").alias("omop_rules"))
    f = read_table(spark, root, "fhir_map_rules").groupBy("template_id", "path").agg(F.count("*").alias("fhir_rules"))
    j = e.join(o, ["template_id", "path"], "full").join(f, ["template_id", "path"], "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("elements", "omop_rules", "fhir_rules")}
    return j.select("template_id", "path", z["elements"].alias("elements"), z["omop_rules"].alias("omop_rules"),
                    z["fhir_rules"].alias("fhir_rules"), ((z["omop_rules"] + z["fhir_rules"]) > 0).alias("mapped"))
