"""Device files and FHIR messages to stored compositions. All readings and names here are made up."""

import json
from datetime import datetime
from vitalake.plans import exchange
from vitalake.sources.compositions import stored_outcomes
from vitalake.sources.device_csv import import_device_csv

EHRS = "ehr_id string, subject_id string, subject_namespace string"
LINES = "path string, line_no long, line string"


def test_columns_are_bound_by_name_however_many_there_are(spark):
    names = [f"extra{k}" for k in range(34)] + ["Patient_Ref", "MEASURED_AT", "systolic_mmhg", "diastolic_mmhg", "position", "comment"]
    lines = [
        ("imports/a/bp.csv", 0, ",".join(names) + "\r"),
        ("imports/a/bp.csv", 1, "x," * 34 + 'P1,01.02.2024 10:30,120,80.0,Sitting,"said ""fine"", twice"\r'),
        ("imports/a/bp.csv", 2, "x," * 34 + "P2,2024-02-01T10:30:00+02:00,n/a,,,"),
        ("imports/a/bp.csv", 3, ""),
        ("vocab/CONCEPT.csv", 1, "no device line"),
    ]
    ehrs = spark.createDataFrame([("e1", "P1", "ns"), ("e2", "P2", "ns")], EHRS)
    found = sorted(map(tuple, import_device_csv(spark.createDataFrame(lines, LINES), ehrs).collect()))
    assert found == [
        ("imports/a/bp.csv", 1, "e1", datetime(2024, 2, 1, 10, 30), 120, 80, "sitting", 'said "fine", twice', "ok"),
        ("imports/a/bp.csv", 2, "e2", datetime(2024, 2, 1, 8, 30), None, None, None, None, "no_values"),
    ]


def observation(subject, systolic, unit="mm[Hg]"):
    quantity = lambda code, value, u: {"code": {"coding": [{"system": "s", "code": code}]}, "valueQuantity": {"value": value, "unit": u}}
    return {
        "resourceType": "Observation", "id": f"o-{subject}", "code": {"coding": [{"system": "s", "code": "VS-0100"}]},
        "subject": {"identifier": {"system": "urn:clinic", "value": subject}}, "effectiveDateTime": "2024-02-01T10:30:00Z",
        "component": [quantity("VS-0101", systolic, unit), quantity("VS-0102", 80, "mm[Hg]")],
    }


def test_usable_readings_are_stored_once_and_read_back(spark, sf001, tmp_path):
    target = str(tmp_path / "store")
    rows = exchange.onboard_external_readings(spark, sf001, target).collect()
    again = exchange.onboard_external_readings(spark, sf001, target).collect()
    assert rows and sorted(rows, key=str) == sorted(again, key=str)
    assert stored_outcomes(spark, target).count() == len(rows) == len({r["uid"] for r in rows})
    device = {(r["path"] + "#" + str(r["line_no"])): r for r in exchange.device_readings(spark, sf001).where("status = 'ok'").collect()}
    read = {r["source_key"]: r for r in rows if r["source"] == "device_csv"}
    assert read.keys() == device.keys()
    for key, r in read.items():
        assert (r["ehr_id"], r["event_time"], r["systolic"], r["diastolic"], r["comment"]) == tuple(device[key][c] for c in ("ehr_id", "measured_at", "systolic", "diastolic", "comment"))
