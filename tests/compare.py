"""Helpers to compare a Spark result with DuckDB reference SQL, row for row."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.sources.landing import LANDING_TABLES


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df: DataFrame, root: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(root, sql)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    assert not missing and not extra and len(got) == len(want), (
        f"{len(got)} rows vs {len(want)}; missing {missing[:3]}; extra {extra[:3]}"
    )
