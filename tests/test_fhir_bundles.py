"""Clinical facts as FHIR Bundles, against made-up elements and the landing tables."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from vitalake.operators import fhir_bundles as FB
from vitalake.operators.records import RecordSet
from vitalake.plans import exchange

DAY, LATER = datetime(2020, 5, 1, 12, 30), datetime(2020, 6, 1)
ELEMENT = "uid string, ehr_id string, template_id string, instance_path string, path string, event_path string, terminology string, code string, text string, datetime timestamp, magnitude double, units string"


def test_values_come_from_the_same_entry_and_survive_the_bundle(spark):
    def element(place, path, **values):
        names = ["terminology", "code", "text", "datetime", "magnitude", "units"]
        return ("u", "e", "t", place, path, None, *[values.get(n) for n in names])

    rows = [
        element("/content[0]/items[0]", "/drug", terminology="X", code="1", text='a "b"'),
        element("/content[0]/items[10]", "/start", datetime=LATER),
        element("/content[0]/items[9]", "/start", datetime=DAY),
        element("/content[0]/items[2]", "/amount", magnitude=2.5, units="mg"),
        element("/content[1]/items[0]", "/drug", terminology="X", code="unknown"),
        element("/content[2]/items[0]", "/drug", text="no code"),
    ]
    rules = spark.createDataFrame(
        [("t", p, "drug_exposure", f) for p, f in [("/drug", "drug_concept_id"), ("/start", "drug_exposure_start_datetime"), ("/amount", "quantity")]],
        "template_id string, path string, target_table string, target_field string",
    )
    times = spark.createDataFrame([], "uid string, template_id string, instance_path string, path string, datetime timestamp")
    facts = FB.coded_facts(spark.createDataFrame(rows, ELEMENT), times, rules).withColumns({"subject_namespace": F.lit("ns"), "subject_id": F.lit("7")})
    back = FB.read_bundles(FB.bundles(facts.select("ehr_id", FB.resource_json(facts).alias("resource")))).orderBy("source_path").collect()
    assert [tuple(r) for r in back] == [
        ("MedicationStatement", "u", "/content[0]/items[0]", "ns", "7", "X", "1", 'a "b"', DAY, None, 2.5, "mg"),
        ("MedicationStatement", "u", "/content[1]/items[0]", "ns", "7", "X", "unknown", None, None, None, None, None),
    ]


def test_every_patient_has_one_bundle(spark, sf001, tmp_path):
    found = exchange.fhir_clinical_record(spark, sf001, str(tmp_path / "bundles")).collect()
    assert {r["resource_type"] for r in found} == set(FB.RESOURCES.values())
    assert all(r["start_time"] for r in found if r["resource_type"] == "Procedure")
    lines = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "bundles")).collect()]
    kinds = [[e["resource"]["resourceType"] for e in b["entry"]] for b in lines]
    assert len(lines) == RecordSet.from_root(spark, sf001).ehrs.count() and all(k.count("Patient") == 1 for k in kinds)
    assert sum(k.count("Observation") for k in kinds) == exchange.fhir_export(spark, sf001).count() > 0
