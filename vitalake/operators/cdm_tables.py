"""The standard layout of the CDM tables (version 5.4), and checks whether their rows are fit for research."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.times import utc_date

# Columns of each table in their standard order; "!" marks those that must have a value. Ids are 64-bit.
LAYOUT = {
    "person": """person_id bigint!, gender_concept_id bigint!, year_of_birth int!, month_of_birth int, day_of_birth int,
        birth_datetime timestamp, race_concept_id bigint!, ethnicity_concept_id bigint!, location_id bigint, provider_id bigint,
        care_site_id bigint, person_source_value string, gender_source_value string, gender_source_concept_id bigint,
        race_source_value string, race_source_concept_id bigint, ethnicity_source_value string, ethnicity_source_concept_id bigint""",
    "measurement": """measurement_id bigint!, person_id bigint!, measurement_concept_id bigint!, measurement_date date!,
        measurement_datetime timestamp, measurement_time string, measurement_type_concept_id bigint!, operator_concept_id bigint,
        value_as_number double, value_as_concept_id bigint, unit_concept_id bigint, range_low double, range_high double,
        provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, measurement_source_value string,
        measurement_source_concept_id bigint, unit_source_value string, unit_source_concept_id bigint, value_source_value string,
        measurement_event_id bigint, meas_event_field_concept_id bigint""",
    "observation": """observation_id bigint!, person_id bigint!, observation_concept_id bigint!, observation_date date!,
        observation_datetime timestamp, observation_type_concept_id bigint!, value_as_number double, value_as_string string,
        value_as_concept_id bigint, qualifier_concept_id bigint, unit_concept_id bigint, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, observation_source_value string, observation_source_concept_id bigint,
        unit_source_value string, qualifier_source_value string, value_source_value string, observation_event_id bigint,
        obs_event_field_concept_id bigint""",
    "condition_occurrence": """condition_occurrence_id bigint!, person_id bigint!, condition_concept_id bigint!,
        condition_start_date date!, condition_start_datetime timestamp, condition_end_date date, condition_end_datetime timestamp,
        condition_type_concept_id bigint!, condition_status_concept_id bigint, stop_reason string, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, condition_source_value string, condition_source_concept_id bigint,
        condition_status_source_value string""",
    "drug_exposure": """drug_exposure_id bigint!, person_id bigint!, drug_concept_id bigint!, drug_exposure_start_date date!,
        drug_exposure_start_datetime timestamp, drug_exposure_end_date date!, drug_exposure_end_datetime timestamp,
        verbatim_end_date date, drug_type_concept_id bigint!, stop_reason string, refills int, quantity double, days_supply int,
        sig string, route_concept_id bigint, lot_number string, provider_id bigint, visit_occurrence_id bigint,
        visit_detail_id bigint, drug_source_value string, drug_source_concept_id bigint, route_source_value string,
        dose_unit_source_value string""",
    "procedure_occurrence": """procedure_occurrence_id bigint!, person_id bigint!, procedure_concept_id bigint!,
        procedure_date date!, procedure_datetime timestamp, procedure_end_date date, procedure_end_datetime timestamp,
        procedure_type_concept_id bigint!, modifier_concept_id bigint, quantity int, provider_id bigint,
        visit_occurrence_id bigint, visit_detail_id bigint, procedure_source_value string, procedure_source_concept_id bigint,
        modifier_source_value string""",
    "specimen": """specimen_id bigint!, person_id bigint!, specimen_concept_id bigint!, specimen_type_concept_id bigint!,
        specimen_date date!, specimen_datetime timestamp, quantity double, unit_concept_id bigint, anatomic_site_concept_id bigint,
        disease_status_concept_id bigint, specimen_source_id string, specimen_source_value string, unit_source_value string,
        anatomic_site_source_value string, disease_status_source_value string""",
    "observation_period": """observation_period_id bigint!, person_id bigint!, observation_period_start_date date!,
        observation_period_end_date date!, period_type_concept_id bigint!""",
    "care_site": """care_site_id bigint!, care_site_name string, place_of_service_concept_id bigint, location_id bigint,
        care_site_source_value string, place_of_service_source_value string""",
}

# Clinical tables: domain of their concepts, concept, and start and end columns without "date" or "datetime".
CLINICAL = {
    "measurement": ("Measurement", "measurement_concept_id", "measurement_", None),
    "observation": ("Observation", "observation_concept_id", "observation_", None),
    "condition_occurrence": ("Condition", "condition_concept_id", "condition_start_", "condition_end_"),
    "drug_exposure": ("Drug", "drug_concept_id", "drug_exposure_start_", "drug_exposure_end_"),
    "procedure_occurrence": ("Procedure", "procedure_concept_id", "procedure_", None),
    "specimen": ("Specimen", "specimen_concept_id", "specimen_", None),
}


def layout(table: str) -> list[tuple[str, str, bool]]:
    """(column, type, required) of each column of ``table``."""
    return [(*column.strip(" !").split(), column.endswith("!")) for column in map(str.strip, LAYOUT[table].split(","))]


def conform(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with exactly the standard columns and types of ``table``.

    Dates come from the datetime beside them, in UTC. Drug exposures without an end are taken to end on the day they
    start; patients of unknown race or ethnicity get concept 0. Other columns that ``rows`` lacks are null, and columns
    that the standard does not know are left out.
    """
    have = set(rows.columns)
    derived = {name: utc_date(F.col(name + "time")) for name, dtype, _ in layout(table) if dtype == "date" and name + "time" in have}
    if table == "person":
        derived |= {"race_concept_id": F.lit(0), "ethnicity_concept_id": F.lit(0)}
    if table == "drug_exposure":
        derived["verbatim_end_date"] = derived["drug_exposure_end_date"]
        derived["drug_exposure_end_date"] = F.coalesce(derived["drug_exposure_end_date"], derived["drug_exposure_start_date"])
    if table == "observation_period":
        derived["observation_period_id"] = F.col("person_id")  # each patient has one
    value = lambda name: F.col(name) if name in have else derived.get(name, F.lit(None))
    return rows.select(*[value(name).cast(dtype).alias(name) for name, dtype, _ in layout(table)])


def split_incomplete(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Conformed rows with all required values, and the others as (table_name, missing, record as JSON)."""
    required = [name for name, _, needed in layout(table) if needed]
    missing = F.filter(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in required]), lambda x: x.isNotNull())
    complete = reduce(lambda x, y: x & y, [F.col(name).isNotNull() for name in required])
    return rows.where(complete), rows.where(~complete).select(F.lit(table).alias("table_name"), missing.alias("missing"), F.to_json(F.struct("*")).alias("record"))


def check_facts(tables: dict[str, DataFrame], person: DataFrame, concept: DataFrame) -> DataFrame:
    """Every row of the conformed clinical ``tables`` with the rules that apply to it and those that it breaks.

    unmapped: the concept is 0. no_date: there is no start. wrong_domain: a known concept belongs to another table.
    before_birth: the start lies before the patient's full birth date. end_before_start: for conditions and drugs.
    """
    parts = []
    for table, rows in tables.items():
        domain, concept_id, start, end = CLINICAL[table]
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.lit(domain).alias("domain"), F.col(layout(table)[0][0]).alias("row_id"), "person_id",
            F.col(concept_id).alias("concept_id"), F.col(start + "datetime").alias("start"),
            (F.col(end + "datetime") if end else F.lit(None).cast("timestamp")).alias("end"),
        ))
    facts = reduce(DataFrame.unionByName, parts)
    domains = concept.where("concept_id <> 0").groupBy("concept_id").agg(F.collect_set("domain_id").alias("domains"))
    born = F.format_string("%04d-%02d-%02d", "year_of_birth", "month_of_birth", "day_of_birth").try_cast("date")
    births = person.dropna(subset=["year_of_birth", "month_of_birth", "day_of_birth"]).groupBy("person_id").agg(F.min(born).alias("born"))
    facts = facts.join(domains, "concept_id", "left").join(births, "person_id", "left")
    rules = {
        "unmapped": (F.lit(True), F.col("concept_id") == 0),
        "no_date": (F.lit(True), F.col("start").isNull()),
        "wrong_domain": (F.col("domains").isNotNull(), ~F.array_contains("domains", F.col("domain"))),
        "before_birth": (F.col("start").isNotNull() & F.col("born").isNotNull(), utc_date(F.col("start")) < F.col("born")),
        "end_before_start": (F.col("start").isNotNull() & F.col("end").isNotNull(), F.col("end") < F.col("start")),
    }
    names = lambda chosen: F.filter(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in chosen.items()]), lambda x: x.isNotNull())
    applies = names({rule: use for rule, (use, _) in rules.items()})
    broken = names({rule: use & fails for rule, (use, fails) in rules.items()})
    return facts.select("table_name", "row_id", "person_id", "concept_id", "start", "end", applies.alias("applies"), broken.alias("broken"))


def count_failures(checked: DataFrame) -> DataFrame:
    """(table_name, rule, checked, failed) for every clinical table and rule, also where nothing was checked."""
    expected = [(table, rule) for table, (*_, end) in CLINICAL.items() for rule in ["unmapped", "no_date", "wrong_domain", "before_birth"] + ["end_before_start"] * bool(end)]
    every = checked.sparkSession.createDataFrame(expected, "table_name string, rule string")
    found = checked.select("table_name", F.explode("applies").alias("rule"), "broken").groupBy("table_name", "rule").agg(
        F.count("*").alias("checked"), F.count_if(F.array_contains("broken", F.col("rule"))).alias("failed")
    )
    return every.join(found, ["table_name", "rule"], "left").fillna(0, ["checked", "failed"])
