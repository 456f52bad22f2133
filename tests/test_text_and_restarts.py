"""Case folding, exact strengths, cohort expressions, and jobs that go on after a stopped run."""

import os
from datetime import date, datetime
from decimal import Decimal
from vitalake.operators.nodes import search_text
from vitalake.operators.vocabulary_ops import drug_ingredients, synonym_index
from vitalake.plans import records, templates
from vitalake.sources.vocabulary import load_vocabulary


def stopped_write(path):
    """Leave what a first write leaves that was stopped before it ended."""
    os.makedirs(f"{path}/_temporary/0")


def test_search_ignores_case_in_any_script(spark):
    texts = ["In der Hauptstraße", "STRASSE", "η ΟΔΌΣ", "ein οδός weg", "street", "kız", "KIZ"]
    df = spark.createDataFrame([(str(k), "e", "t", "/x", "DV_TEXT", t) for k, t in enumerate(texts)], "uid string, ehr_id string, template_id string, instance_path string, value_type string, text string")
    found = lambda *terms: sorted(r["uid"] for r in search_text(df, list(terms)).collect())
    assert found("Straße") == ["1"] and found("hauptstrasse") == ["0"] and found("οδός") == ["2", "3"] and found("Οδός", "EIN", "ein") == ["3"] and found() == []
    assert found("kız") == ["5"] and found("kiz") == ["6"]


def test_names_that_differ_in_case_are_one_key(spark):
    synonyms = spark.createDataFrame([(1, " Große  Dosis", 5), (2, "GROSSE DOSIS", 5)], "concept_id long, concept_synonym_name string, language_concept_id long")
    concepts = spark.createDataFrame([(3, "Other")], "concept_id long, concept_name string")
    found = {r["concept_id"]: (r["name_key"], r["ambiguous"]) for r in synonym_index(synonyms, concepts).collect()}
    assert found == {1: ("grosse dosis", True), 2: ("grosse dosis", True), 3: ("other", False)}


def test_strengths_keep_twelve_places(spark):
    exposures = spark.createDataFrame([(1, 10, datetime(2024, 5, 1))], "drug_exposure_id long, drug_concept_id long, drug_exposure_start_datetime timestamp")
    number = "decimal(38,12)"
    strengths = spark.createDataFrame(
        [(10, 7, None, None, Decimal(1), 8, Decimal(3), date(2024, 1, 1), date(2024, 5, 1)), (10, 8, None, None, Decimal("0.000000004"), 8, Decimal(2), date(2024, 1, 1), date(2024, 5, 1)), (10, 9, None, None, Decimal(1), 8, Decimal(0), date(2024, 1, 1), date(2024, 5, 1))],
        f"drug_concept_id long, ingredient_concept_id long, amount_value {number}, amount_unit_concept_id long, numerator_value {number}, numerator_unit_concept_id long, denominator_value {number}, valid_start_date date, valid_end_date date",
    )
    assert {r["ingredient_concept_id"]: r["strength"] for r in drug_ingredients(exposures, strengths).collect()} == {7: Decimal("0.333333333333"), 8: Decimal("0.000000002"), 9: None}


def test_vocabulary_load_goes_on_after_a_stop(spark, tmp_path):
    lines = [("vocab/DOMAIN.csv", 0, "domain_id\tdomain_name\tdomain_concept_id"), ("vocab/DOMAIN.csv", 1, "Drug\tDrug\t13")]
    df = spark.createDataFrame(lines, "path string, line_no long, line string")
    stopped_write(f"{tmp_path}/domain")
    report = lambda **more: {r["table_name"]: (r["action"], r["rows"]) for r in load_vocabulary(df, str(tmp_path), **more).collect()}
    assert report()["domain"] == ("loaded", 1) and report()["domain"] == ("skipped_present", 1) and report(force=True)["domain"] == ("replaced", 1)
    assert report()["concept"] == ("skipped_missing", 0)


def test_stored_jobs_add_nothing_on_a_second_run(spark, sf001, tmp_path):
    for name, job in {"ehr": records.ingest_ehr_status, "records": records.ingest_compositions, "patients": records.insert_if_absent, "templates": templates.register_templates}.items():
        first, second = (sorted(map(str, job(spark, sf001, target=f"{tmp_path}/{name}").collect())) for _ in range(2))
        assert first == second and first, name
    assert spark.read.parquet(f"{tmp_path}/templates/templates").groupBy("template_id").count().where("count > 1").isEmpty()


def mirrored_row(submission, uid, minute, system="site-a"):
    return (submission, "e", "t", uid, system, datetime(2024, 1, 1, 0, minute), '{"_type": "COMPOSITION"}')
