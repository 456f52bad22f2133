"""Access to the landing tables of one folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "composition_feed",
    "ehr_status_feed",
    "template_docs",
    "landing_lines",
    "fhir_inbound",
    "omop_map_rules",
    "fhir_map_rules",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table from ``root``."""
    return spark.read.parquet(table_path(root, name))
