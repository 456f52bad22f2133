"""Blood-pressure readings from device CSV exports dropped in the landing zone.

Lines are comma-separated with double-quote quoting ("" is a quote); the
header binds columns by name, case-insensitively. Each line is parsed with the
native CSV parser (``from_csv``) into positional fields, and the header of its
file (joined on the path) picks the fields by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.times import day_month_year_minute_utc, iso_instant

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def _fields(line, width: int) -> F.Column:
    parsed = F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), _CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def device_lines(lines: DataFrame, prefix: str = "imports/") -> DataFrame:
    """Data lines of the device files with their fields bound by header name.

    The widest header decides how many fields are read: no name reaches beyond it.
    """
    f = lines.where(F.col("path").startswith(prefix)).withColumn("clean", F.regexp_replace("line", r"\r$", ""))
    titles = f.where(F.col("line_no") == 0)
    width = titles.agg(F.max(F.size(F.split("clean", ",")))).first()[0] or 1
    header = titles.select(
        "path", F.transform(_fields(F.col("clean"), width), lambda h: F.lower(F.trim(h))).alias("names")
    ).dropDuplicates(["path"])
    data = f.where((F.col("line_no") > 0) & (F.length(F.trim("clean")) > 0)).select("path", "line_no", _fields(F.col("clean"), width).alias("fields"))
    return data.join(header, "path")


def field(name: str) -> F.Column:
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def _reading(c: F.Column) -> F.Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^-?\d+(\.0+)?$"), F.regexp_replace(t, r"\.0+$", "").try_cast("int"))


def import_device_csv(lines: DataFrame, ehrs: DataFrame) -> DataFrame:
    """One row per usable data line with its patient, time, readings and a status."""
    d = device_lines(lines)
    measured = F.trim(field("measured_at"))
    position = F.lower(F.trim(field("position")))
    rows = d.select(
        "path", "line_no",
        F.trim(field("patient_ref")).alias("patient_ref"),
        F.coalesce(iso_instant(measured), day_month_year_minute_utc(measured)).alias("measured_at"),
        _reading(field("systolic_mmhg")).alias("systolic"),
        _reading(field("diastolic_mmhg")).alias("diastolic"),
        F.when(position != "", position).alias("position"),
        field("comment").alias("comment"),
    )
    subjects = ehrs.select(F.col("subject_id").alias("patient_ref"), "ehr_id").where(F.col("patient_ref").isNotNull())
    subjects = subjects.groupBy("patient_ref").agg(F.min("ehr_id").alias("ehr_id"))
    j = rows.join(subjects, "patient_ref", "left")
    status = (
        F.when(F.col("ehr_id").isNull(), "no_patient")
        .when(F.col("measured_at").isNull(), "bad_time")
        .when(F.col("systolic").isNull() & F.col("diastolic").isNull(), "no_values")
        .otherwise("ok")
    )
    return j.select("path", "line_no", "ehr_id", "measured_at", "systolic", "diastolic", "position", "comment", status.alias("status"))
