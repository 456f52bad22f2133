"""Template and validation jobs over the landing tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import validation as V
from vitalake.operators.records import RecordSet
from vitalake.runtime import scratch_path, stored
from vitalake.sources import templates as T
from vitalake.sources.landing import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "template_docs")


def register_templates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The outcome of every upload; created templates are stored under ``target`` and never replaced."""
    return T.write_catalogue(_docs(spark, root), target or scratch_path(spark, "templates"))


def template_constraints(spark: SparkSession, root: str) -> DataFrame:
    return T.template_constraints(_docs(spark, root))


def template_quantity_ranges(spark: SparkSession, root: str) -> DataFrame:
    return T.template_quantity_ranges(_docs(spark, root))


def template_terms(spark: SparkSession, root: str) -> DataFrame:
    return T.template_terms(_docs(spark, root))


def template_bindings(spark: SparkSession, root: str) -> DataFrame:
    return T.template_bindings(_docs(spark, root))


def _setup(spark, root):
    rs = RecordSet.from_root(spark, root)
    return rs, T.TemplateSet(rs.template_docs)


def validate_quantities(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.validate_quantities(rs.elements, ts).select(*V.VIOLATION_COLUMNS)


def validate_codes(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.validate_codes(rs.elements, rs.current, ts).select(*V.VIOLATION_COLUMNS)


def validate_occurrences(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.validate_occurrences(rs.nodes, ts).select(*V.VIOLATION_COLUMNS)


def validate_structure(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.validate_structure(rs.nodes, ts).select(*V.VIOLATION_COLUMNS)


def validate_slots(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.validate_slots(rs.nodes, ts).select(*V.VIOLATION_COLUMNS)


def validate_event_offsets(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.validate_event_offsets(rs.nodes, ts).select(*V.VIOLATION_COLUMNS)


def validate_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Broken list cardinalities in clinical records and, under their own templates, in laboratory records."""
    status = read_table(spark, root, "ehr_status_feed")
    clinical, laboratory = (
        RecordSet(read_table(spark, root, feed), status, read_table(spark, root, docs))
        for feed, docs in (("composition_feed", "template_docs"), ("panel_feed", "panel_templates"))
    )
    found = [V.validate_cardinality(rs, T.TemplateSet(rs.template_docs)) for rs in (clinical, laboratory)]
    return found[0].unionByName(found[1]).select(*V.VIOLATION_COLUMNS)


def template_upgrade_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many stored records each rejected template upload would make invalid or valid."""
    return V.upgrade_impact(RecordSet.from_root(spark, root))


def write_verdicts(records: RecordSet, templates: T.TemplateSet, target: str) -> DataFrame:
    """Write violation rows and per-composition verdicts under ``target``; returns the verdicts."""
    violations = V.all_violations(records.nodes, records.elements, records.current, templates)
    found = stored(violations.select(*V.VIOLATION_COLUMNS), f"{target}/violations")
    return stored(V.composition_verdicts(records.current, found), f"{target}/verdicts")


def validate_compositions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write violation rows and per-composition verdicts; invalid compositions are flagged, never dropped.

    The walk is stored once and read by all checks.
    """
    target = target or scratch_path(spark, "validation")
    rs, ts = _setup(spark, root)
    rs.materialize("current", "nodes")
    return write_verdicts(rs, ts, target)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    rs.materialize("current", "nodes")
    v = V.all_violations(rs.nodes, rs.elements, rs.current, ts)
    per = v.groupBy("template_id", "rule").agg(F.count("*").alias("violations"), F.count_distinct("uid").alias("compositions"))
    totals = rs.current.groupBy("template_id").agg(F.count("*").alias("_total"))
    return per.join(totals, "template_id", "left").select(
        "template_id", "rule", "violations", "compositions", (F.col("compositions") / F.col("_total")).alias("share")
    )


def apply_assumed_values(spark: SparkSession, root: str) -> DataFrame:
    rs, ts = _setup(spark, root)
    return V.apply_assumed_values(rs.nodes, ts)


def decode_terms(spark: SparkSession, root: str) -> DataFrame:
    """Template labels of each element's node id and, for local codes, of its code (own archetype only)."""
    rs, ts = _setup(spark, root)
    terms = ts.terms.select("template_id", "archetype_id", "code", "label").dropDuplicates(["template_id", "archetype_id", "code"])
    nl = terms.select("template_id", "archetype_id", F.col("code").alias("node_id"), F.col("label").alias("node_label"))
    cl = terms.select("template_id", "archetype_id", F.col("code").alias("_local_code"), F.col("label").alias("code_label"))
    e = rs.elements.withColumn("_local_code", F.when(F.col("terminology") == "local", F.col("code")))
    j = e.join(nl, ["template_id", "archetype_id", "node_id"], "left").join(
        cl, ["template_id", "archetype_id", "_local_code"], "left"
    )
    return j.select("uid", "instance_path", "node_id", "node_label", "code", "code_label")


def bind_terminology(spark: SparkSession, root: str) -> DataFrame:
    """External codes bound to record nodes; an archetype root matches its archetype's at0000 binding."""
    rs, ts = _setup(spark, root)
    b = ts.bindings.select("template_id", "archetype_id", F.col("code").alias("_code"), "terminology", "external_code")
    n = rs.nodes.select("uid", "instance_path", "node_id", "template_id", "archetype_id").withColumn("_code", F.when(F.col("node_id").startswith("openEHR-"), F.lit("at0000")).otherwise(F.col("node_id")))
    return n.join(b, ["template_id", "archetype_id", "_code"]).select(
        "uid", "instance_path", "node_id", "terminology", "external_code"
    ).dropDuplicates(["uid", "instance_path", "terminology"])
