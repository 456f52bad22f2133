"""Standard layout and plausibility of CDM tables, over a few made-up rows."""

import json
from datetime import date, datetime

from vitalake.operators import cdm_tables as T
from vitalake.plans import omop

DAY = datetime(2020, 5, 1, 12)
EARLIER = datetime(2020, 4, 30, 12)


def conditions(spark):
    rows = [
        (1, 10, 100, DAY, None),
        (2, 10, 0, DAY, EARLIER),
        (3, 10, 200, EARLIER, DAY),
        (4, 11, 999, None, DAY),
        (5, 12, 100, EARLIER, EARLIER),
    ]
    schema = "condition_occurrence_id int, person_id bigint, condition_concept_id bigint, condition_start_datetime timestamp, condition_end_datetime timestamp"
    return T.conform(spark.createDataFrame(rows, schema).selectExpr("*", "1 condition_type_concept_id", "'x' uid"), "condition_occurrence")


def test_conformed_rows_have_the_standard_columns_and_types(spark):
    rows = conditions(spark)
    assert rows.dtypes == [(name, dtype) for name, dtype, _ in T.layout("condition_occurrence")]
    first = rows.where("condition_occurrence_id = 3").first()
    assert (first["condition_start_date"], first["condition_end_date"], first["stop_reason"]) == (date(2020, 4, 30), date(2020, 5, 1), None)


def test_drugs_without_an_end_last_a_day(spark):
    rows = spark.createDataFrame([(1, DAY, None)], "drug_exposure_id bigint, drug_exposure_start_datetime timestamp, drug_exposure_end_datetime timestamp")
    assert T.conform(rows, "drug_exposure").select("drug_exposure_end_date", "verbatim_end_date").first() == (date(2020, 5, 1), None)


def test_rows_without_a_required_value_are_set_apart(spark):
    complete, rejected = T.split_incomplete(conditions(spark), "condition_occurrence")
    assert sorted(r["condition_occurrence_id"] for r in complete.collect()) == [1, 2, 3, 5]
    (row,) = rejected.collect()
    assert row["missing"] == ["condition_start_date"] and json.loads(row["record"])["condition_occurrence_id"] == 4


def test_each_rule_counts_only_rows_it_applies_to(spark):
    person = spark.createDataFrame([(10, 2020, 5, 1), (11, 2021, 1, 1), (12, 2021, None, None)], "person_id bigint, year_of_birth int, month_of_birth int, day_of_birth int")
    concept = spark.createDataFrame([(0, "Metadata"), (100, "Condition"), (200, "Drug")], "concept_id bigint, domain_id string")
    checked = T.check_facts({"condition_occurrence": conditions(spark)}, person, concept)
    assert {r["row_id"]: r["broken"] for r in checked.collect()} == {1: [], 2: ["unmapped", "end_before_start"], 3: ["wrong_domain", "before_birth"], 4: ["no_date"], 5: []}
    counts = {(r["table_name"], r["rule"]): (r["checked"], r["failed"]) for r in T.count_failures(checked).collect()}
    assert {rule: n for (table, rule), n in counts.items() if table == "condition_occurrence"} == {
        "unmapped": (5, 1), "no_date": (5, 1), "wrong_domain": (3, 1), "before_birth": (3, 1), "end_before_start": (3, 1),
    }
    assert len(counts) == 26 and counts["specimen", "unmapped"] == (0, 0)


def test_load_writes_standard_tables_and_the_report_covers_their_rows(spark, sf001, tmp_path):
    rows = {r["table_name"]: r["rows"] for r in omop.omop_cdm_load(spark, sf001, str(tmp_path / "load")).collect()}
    for table in omop.CDM_TABLES:
        assert spark.read.parquet(str(tmp_path / "load" / table)).dtypes == [(name, dtype) for name, dtype, _ in T.layout(table)]
    report = omop.cdm_plausibility_report(spark, sf001, str(tmp_path / "report")).collect()
    assert {r["table_name"]: r["checked"] for r in report if r["rule"] == "unmapped"} == {t: rows[t] for t in T.CLINICAL}
    kept = sum(spark.read.parquet(str(tmp_path / "report" / t)).count() for t in omop.CDM_TABLES)
    assert kept + spark.read.parquet(str(tmp_path / "report" / "rejected")).count() == sum(rows.values())
    assert spark.read.parquet(str(tmp_path / "report" / "implausible")).count() == sum(r["failed"] for r in report)
