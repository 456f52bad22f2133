"""OMOP vocabulary files from landing lines: header-bound parsing and a resumable load.

A file is the set of ``landing_lines`` rows of one path. Line 0 is the header;
its names bind the fields of every data line by name, case-insensitively and
in any order, so a reordered or upper-case header is read correctly. The
header is joined to the data lines on the path (one header row per file, a
broadcast hash join), so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.runtime import is_complete, path_has_data

# The nine vocabulary tables in load order (the sentinel drug_strength last),
# each with its columns and types as declared by the OMOP CDM v5.4 DDL.
VOCABULARY_TABLES: dict[str, list[tuple[str, str]]] = {
    "concept": [
        ("concept_id", "bigint"), ("concept_name", "string"), ("domain_id", "string"), ("vocabulary_id", "string"),
        ("concept_class_id", "string"), ("standard_concept", "string"), ("concept_code", "string"),
        ("valid_start_date", "date"), ("valid_end_date", "date"), ("invalid_reason", "string"),
    ],
    "concept_class": [("concept_class_id", "string"), ("concept_class_name", "string"), ("concept_class_concept_id", "bigint")],
    "domain": [("domain_id", "string"), ("domain_name", "string"), ("domain_concept_id", "bigint")],
    "vocabulary": [
        ("vocabulary_id", "string"), ("vocabulary_name", "string"), ("vocabulary_reference", "string"),
        ("vocabulary_version", "string"), ("vocabulary_concept_id", "bigint"),
    ],
    "relationship": [
        ("relationship_id", "string"), ("relationship_name", "string"), ("is_hierarchical", "string"),
        ("defines_ancestry", "string"), ("reverse_relationship_id", "string"), ("relationship_concept_id", "bigint"),
    ],
    "concept_relationship": [
        ("concept_id_1", "bigint"), ("concept_id_2", "bigint"), ("relationship_id", "string"),
        ("valid_start_date", "date"), ("valid_end_date", "date"), ("invalid_reason", "string"),
    ],
    "concept_ancestor": [
        ("ancestor_concept_id", "bigint"), ("descendant_concept_id", "bigint"),
        ("min_levels_of_separation", "int"), ("max_levels_of_separation", "int"),
    ],
    "concept_synonym": [("concept_id", "bigint"), ("concept_synonym_name", "string"), ("language_concept_id", "bigint")],
    "drug_strength": [
        ("drug_concept_id", "bigint"), ("ingredient_concept_id", "bigint"), ("amount_value", "decimal(38,12)"),
        ("amount_unit_concept_id", "bigint"), ("numerator_value", "decimal(38,12)"), ("numerator_unit_concept_id", "bigint"),
        ("denominator_value", "decimal(38,12)"), ("denominator_unit_concept_id", "bigint"), ("box_size", "int"),
        ("valid_start_date", "date"), ("valid_end_date", "date"), ("invalid_reason", "string"),
    ],
}
SENTINEL = "drug_strength"


def file_path(table: str) -> str:
    return f"vocab/{table.upper()}.csv"


def _typed(text: Column, dtype: str) -> Column:
    if dtype == "date":
        t = F.trim(text)
        return F.coalesce(
            F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd")),
            F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        )
    if dtype in ("bigint", "int"):
        return F.when(F.trim(text).rlike(r"^[+-]?\d+$"), F.trim(text).try_cast(dtype))
    if dtype.startswith("decimal"):
        return F.trim(text).try_cast(dtype)
    return text


def read_vocabulary(lines: DataFrame, table: str) -> DataFrame:
    """One vocabulary table parsed from its landing lines: tab-separated, no quoting, empty is NULL."""
    path = file_path(table)
    f = lines.where(F.col("path") == path)
    header = f.where(F.col("line_no") == 0).select(
        "path", F.transform(F.split(F.col("line"), "\t", -1), lambda h: F.lower(F.trim(h))).alias("names")
    ).dropDuplicates(["path"])
    data = f.where((F.col("line_no") > 0) & (F.length("line") > 0)).select("path", "line_no", F.split("line", "\t", -1).alias("fields"))
    # The header side is one row: the first line of the one file.
    j = data.join(F.broadcast(header), "path")
    cols = []
    for name, dtype in VOCABULARY_TABLES[table]:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        cols.append(_typed(F.nullif(raw, F.lit("")), dtype).cast(dtype).alias(name))
    out = j.select(*cols)
    if table == "concept":
        out = out.where(F.col("concept_id").isNotNull())
    return out


class Vocabulary:
    """The nine vocabulary tables, read from landing lines or from a loaded target folder."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Vocabulary":
        return cls({t: read_vocabulary(lines, t) for t in VOCABULARY_TABLES})

    @classmethod
    def from_target(cls, spark: SparkSession, target: str) -> "Vocabulary":
        out = {}
        for t, cols in VOCABULARY_TABLES.items():
            p = f"{target}/{t}"
            out[t] = spark.read.parquet(p) if path_has_data(spark, p) else spark.createDataFrame([], ", ".join(f"{n} {d}" for n, d in cols))
        return cls(out)

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]


def _stored_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if is_complete(spark, path) else 0


def load_vocabulary(lines: DataFrame, target: str, force: bool = False) -> DataFrame:
    """Resumable load of the nine tables into ``target``; returns (table_name, action, rows).

    A table is skipped when its file has no lines, or (without ``force``) when
    the target table already has rows; when the sentinel ``drug_strength`` has
    rows every table is skipped. ``force`` replaces tables instead of
    appending. Tables are written one by one, so a stopped run resumes with the
    tables not yet loaded.
    """
    spark = lines.sparkSession
    per_file = {r["path"]: r["n"] for r in lines.where(F.col("path").startswith("vocab/")).groupBy("path").agg(F.count("*").alias("n")).collect()}
    sentinel_loaded = _stored_rows(spark, f"{target}/{SENTINEL}") > 0
    report = []
    for table in VOCABULARY_TABLES:
        path = f"{target}/{table}"
        existing = _stored_rows(spark, path)
        if per_file.get(file_path(table), 0) == 0:
            report.append((table, "skipped_missing", existing))
            continue
        if not force and (sentinel_loaded or existing > 0):
            report.append((table, "skipped_present", existing))
            continue
        df = read_vocabulary(lines, table)
        sort_key = VOCABULARY_TABLES[table][0][0]
        df.sortWithinPartitions(sort_key).write.mode("overwrite").parquet(path)
        report.append((table, "replaced" if existing > 0 else "loaded", _stored_rows(spark, path)))
    return spark.createDataFrame(report, "table_name string, action string, rows bigint")
