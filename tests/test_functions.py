"""Column functions on small hand-built rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from vitalake.functions.identifiers import split_version_uids
from vitalake.functions.times import duration_seconds, iso_instant, offset_minutes, utc_iso_text
from vitalake.sources.compositions import parse_header

UTC = dt.timezone.utc


def _one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_iso_instant_zones_and_bad_text(spark):
    df = _one_col(spark, [
        "2024-03-01T10:00:00Z",
        "2024-03-01T12:00:00+02:00",
        "2024-03-01T10:00",          # no seconds, no zone: UTC
        "2024-03-01 10:00:00.123456Z",
        "2024-03-01",                 # date only: not a date-time
        "not a time",
        None,
    ])
    got = [r[0] for r in df.select(iso_instant(F.col("s"))).collect()]
    base = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
    expected = [base, base, base, base.replace(microsecond=123456), None, None, None]
    assert [g.astimezone(UTC) if g else None for g in got] == expected


def test_offset_minutes(spark):
    df = _one_col(spark, ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00-05:30", "2024-03-01T10:00:00", "2024-03-01"])
    assert [r[0] for r in df.select(offset_minutes(F.col("s"))).collect()] == [0, -330, None, None]


def test_duration_seconds(spark):
    df = _one_col(spark, ["PT0S", "P1DT2H", "-PT30M", "PT1.5S", "P1Y", "P", "PT", "junk", None])
    got = [r[0] for r in df.select(duration_seconds(F.col("s"))).collect()]
    assert got == [0.0, 93600.0, -1800.0, 1.5, None, None, None, None, None]


def test_utc_iso_text_round_trip(spark):
    df = _one_col(spark, ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00.5+01:00"])
    got = [r[0] for r in df.select(utc_iso_text(iso_instant(F.col("s")))).collect()]
    assert got == ["2024-03-01T10:00:00Z", "2024-03-01T09:00:00.500000Z"]


def test_split_version_uids_distinct_and_validity(spark):
    df = _one_col(spark, [
        "a1::sys.example::3", "a1::sys.example::3",   # repeated row counts once
        "a2::sys.example::x",                          # non-numeric version
        "a3::sys.example",                             # two parts
        "a4",                                          # one part
        None,
    ], name="uid")
    rows = {r["uid"]: r for r in split_version_uids(df).collect()}
    assert set(rows) == {"a1::sys.example::3", "a2::sys.example::x", "a3::sys.example", "a4"}
    a1 = rows["a1::sys.example::3"]
    assert (a1.object_id, a1.system_id, a1.version, a1.valid) == ("a1", "sys.example", 3, True)
    assert rows["a2::sys.example::x"].valid is False and rows["a2::sys.example::x"].version is None
    assert rows["a3::sys.example"].system_id == "sys.example" and rows["a3::sys.example"].valid is False
    assert rows["a4"].object_id == "a4" and rows["a4"].system_id is None


def test_a_body_cut_off_anywhere_does_not_parse(spark):
    """Cut within nested members, the fields before the cut must not pass for a whole document. The bodies are made up."""
    body = '{"_type":"COMPOSITION","composer":{"name":"N","external_ref":{"id":{"value":"S1"}}},"content":[{"_type":"OBSERVATION"}]}'
    rows = [(k, "e", "t", None, "local", None, body[:k]) for k in range(len(body) + 1)]
    feed = spark.createDataFrame(rows, "submission_id long, ehr_id string, template_id string, uid string, source_system string, received_at timestamp, body string")
    found = parse_header(feed).collect()
    assert [r["submission_id"] for r in found if r["parse_ok"]] == [len(body)]
    assert {r["composer_name"] for r in found if not r["parse_ok"]} == {None}
