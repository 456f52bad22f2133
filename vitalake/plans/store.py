"""The record store: everything that the landing tables hold, stored in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.nodes import ELEMENT_OUTPUT, pivot_observations
from vitalake.operators.records import RecordSet
from vitalake.plans.exchange import store_external_readings, write_observations
from vitalake.plans.templates import write_verdicts
from vitalake.runtime import scratch_path, stored
from vitalake.sources.compositions import store_submissions
from vitalake.sources.ehr_status import write_ehr_table
from vitalake.sources.landing import read_table
from vitalake.sources.templates import TemplateSet, write_catalogue


def build_record_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fill the store under ``target`` from all landing sources and count the rows of its tables.

    Templates and patients come first, as compositions are judged by them. Submissions and external readings are only
    added if the store lacks them, and what is derived from them (elements, violations, verdicts, FHIR Observations,
    quarantine) is written anew, so a stopped run can be repeated and a second run changes nothing.
    """
    target = target or scratch_path(spark, "store")
    status = read_table(spark, root, "ehr_status_feed")
    write_catalogue(read_table(spark, root, "template_docs"), target)
    ehrs, templates = write_ehr_table(status, target), spark.read.parquet(f"{target}/templates")
    store_submissions(read_table(spark, root, "composition_feed"), ehrs.select("ehr_id"), templates.select("template_id"), target)
    readings = store_external_readings(spark, root, target)

    compositions = spark.read.parquet(f"{target}/compositions")
    records = RecordSet.from_store(compositions, status, templates).materialize("current", "nodes")
    records.__dict__["bp_events"] = pivot_observations(records.nodes)
    stored(records.elements.select(*ELEMENT_OUTPUT), f"{target}/elements")
    write_verdicts(records, TemplateSet(templates), target)
    observations = write_observations(records, read_table(spark, root, "fhir_map_rules"), f"{target}/fhir")

    rejected = spark.read.parquet(f"{target}/rejected_submissions").select(F.lit("composition").alias("source"), F.col("submission_id").cast("string").alias("source_key"), "reason")
    unreadable = spark.read.parquet(f"{target}/ehr_quarantine").select(F.lit("ehr_status"), F.concat_ws("#", "ehr_id", "recorded_at"), F.lit("malformed"))
    unusable = readings.where("status <> 'ok'").select("source", "source_key", "status")
    quarantine = stored(rejected.union(unreadable).union(unusable), f"{target}/quarantine")

    tables = {"template": templates, "ehr": ehrs, "composition": compositions, "fhir_observation": observations, "quarantine": quarantine}
    return reduce(DataFrame.unionByName, [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])
