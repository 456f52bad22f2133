"""OMOP CDM jobs over the landing tables of one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.times import utc_date
from vitalake.operators import cdm_analysis as A
from vitalake.operators import cdm_tables as T
from vitalake.operators import cohorts as K
from vitalake.operators import omop as O
from vitalake.operators import vocabulary_ops as VO
from vitalake.operators.exchange import bp_composition_json
from vitalake.operators.records import RecordSet
from vitalake.plans.vocabulary import vocabulary_of
from vitalake.runtime import path_has_data, scratch_path, stored
from vitalake.sources.landing import read_table
from vitalake.sources.vocabulary import VOCABULARY_TABLES, load_vocabulary as load_vocab

CDM_TABLES = [
    "person", "measurement", "observation", "condition_occurrence", "drug_exposure",
    "procedure_occurrence", "specimen", "observation_period", "care_site",
]


def mapper(spark: SparkSession, root: str, materialize: bool = True) -> O.OmopMapper:
    """The OMOP mapper over one landing folder.

    Every CDM table reads the current headers and the rule-matched elements
    several times (facts, concept keys, standard maps, persons, start times),
    so by default those shared inputs are checkpointed once to the shared
    folder instead of re-walking the record bodies for each use.
    """
    rs = RecordSet.from_root(spark, root)
    return O.OmopMapper(rs, vocabulary_of(spark, root), read_table(spark, root, "omop_map_rules"), materialize)


def omop_person(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).person


def omop_measurement(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).measurement


def omop_observation(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).observation


def omop_condition(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).condition_occurrence


def omop_drug_exposure(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).drug_exposure


def omop_procedure(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).procedure_occurrence


def omop_specimen(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).specimen


def omop_observation_period(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).observation_period


def omop_omitted_facts(spark: SparkSession, root: str) -> DataFrame:
    return mapper(spark, root).omitted_facts


def omop_health_system(spark: SparkSession, root: str) -> DataFrame:
    return O.health_system(RecordSet.from_root(spark, root).current)


def omop_to_openehr(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Blood-pressure events rebuilt from measurements, and written under ``target`` as canonical JSON compositions."""
    target = target or scratch_path(spark, "rebuilt")
    m = mapper(spark, root)
    events = stored(O.omop_to_openehr(m.measurement, m.person, m.vocab["concept"]), f"{target}/events")
    body = bp_composition_json(F.col("systolic"), F.col("diastolic"), F.col("event_time"), F.col("mean_pressure"), F.col("pulse_pressure"))
    events.select(body.alias("value")).write.mode("overwrite").text(f"{target}/compositions")
    return events


def omop_visit_occurrence(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One visit for each encounter; measurements and conditions are written with the visit of their composition."""
    target = target or scratch_path(spark, "visits")
    m = mapper(spark, root)
    visit = stored(A.visits(m.records.documents), f"{target}/visit_occurrence")
    for name in ("measurement", "condition_occurrence"):
        getattr(m, name).join(visit.select("uid", "visit_occurrence_id"), "uid", "left").write.mode("overwrite").parquet(f"{target}/{name}")
    return visit


def omop_eras(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Drug eras by ingredient and condition eras, each written as a table of its own."""
    target = target or scratch_path(spark, "eras")
    m = mapper(spark, root)
    drugs = m.drug_exposure.withColumnsRenamed({"drug_exposure_start_datetime": "start", "drug_exposure_end_datetime": "end"})
    ingredients = VO.drug_ingredients(drugs.withColumn("drug_exposure_start_datetime", F.col("start")), m.vocab["drug_strength"], carry=("person_id", "start", "end"))
    conditions = m.condition_occurrence.where("condition_concept_id <> 0").select(
        "person_id", F.col("condition_concept_id").alias("concept_id"), F.col("condition_start_datetime").alias("start"), F.col("condition_end_datetime").alias("end")
    )
    people = m.records.ehrs.select("ehr_id", O.person_id(F.col("ehr_id")).alias("person_id"))
    parts = []
    for name, rows, idle in (("drug_era", ingredients.withColumnRenamed("ingredient_concept_id", "concept_id"), F.col("idle_days")), ("condition_era", conditions, F.lit(None).cast("bigint"))):
        found = A.eras(rows).join(people, "person_id").select(
            F.lit(name).alias("table_name"), "ehr_id", "person_id", "concept_id", "era_start_date", "era_end_date", "occurrence_count", idle.alias("gap_days")
        )
        parts.append(stored(found, f"{target}/{name}"))
    return parts[0].unionByName(parts[1])


def concept_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many records and patients each concept has in the CDM tables, alone and with its descendants."""
    m = mapper(spark, root)
    tables = {
        "measurement_concept_id": m.measurement, "observation_concept_id": m.observation, "condition_concept_id": m.condition_occurrence,
        "drug_concept_id": m.drug_exposure, "procedure_concept_id": m.procedure_occurrence, "specimen_concept_id": m.specimen,
    }
    return A.concept_counts(tables, m.vocab["concept_ancestor"], m.vocab["concept"])


def cohort_by_age_band(spark: SparkSession, root: str, band_years: int = 20, min_hits: int = K.MIN_HITS) -> DataFrame:
    """Patients with a high systolic reading by their age at the first one, small counts hidden."""
    m = mapper(spark, root)
    people = m.person.select(F.col("person_source_value").alias("ehr_id"), "year_of_birth", "month_of_birth", "day_of_birth")
    members = K.cohort_criterion(m.records.ehrs, m.records.elements_at(K.Criterion().path)).join(people, "ehr_id", "left")
    per = members.groupBy(K.age_band(utc_date(F.col("first_time")), band_years).alias("age_from")).agg(F.count_distinct("ehr_id").alias("n"))
    return K.mask_small_counts(per, "n", min_hits).select("age_from", "patients", "masked")


def write_cdm(m: O.OmopMapper, target: str) -> dict[str, str]:
    """Write each CDM table in its standard layout (person first) and the omitted facts; a rerun replaces, never duplicates.

    Every row is kept, also where a required value is unknown; ``cdm_plausibility_report`` sets such rows apart.
    """
    paths = {}
    spark = m.records.spark
    for name in CDM_TABLES:
        path = f"{target}/{name}"
        T.conform(getattr(m, name), name).write.mode("overwrite").parquet(path)
        paths[name] = path
        # Later tables (the observation period) read what was written, not its lineage.
        m.__dict__[name] = spark.read.parquet(path)
    omitted = m.omitted_facts.withColumn("reason", F.lit("unknown source concept"))
    omitted.write.mode("overwrite").parquet(f"{target}/omitted_facts")
    paths["omitted_facts"] = f"{target}/omitted_facts"
    return paths


def omop_cdm_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the whole transform, write the CDM tables and report rows per table."""
    target = target or scratch_path(spark, "cdm")
    paths = write_cdm(mapper(spark, root), target)
    counts = [
        spark.read.parquet(paths[t]).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in CDM_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def cdm_plausibility_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """How many rows of each clinical CDM table break a rule of plausibility.

    Under ``target`` are written: the tables in their standard layout, ``rejected`` with the rows that lack a required
    value, and ``implausible`` with each row that breaks a rule.
    """
    target = target or scratch_path(spark, "cdm-checked")
    m = mapper(spark, root)
    conformed, rejected = {}, []
    for name in CDM_TABLES:
        conformed[name] = T.conform(getattr(m, name), name).checkpoint()
        complete, incomplete = T.split_incomplete(conformed[name], name)
        complete.write.mode("overwrite").parquet(f"{target}/{name}")
        rejected.append(incomplete)
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(f"{target}/rejected")
    checked = T.check_facts({name: conformed[name] for name in T.CLINICAL}, conformed["person"], m.vocab["concept"]).checkpoint()
    checked.select("table_name", "row_id", "person_id", "concept_id", "start", "end", F.explode("broken").alias("rule")).write.mode("overwrite").parquet(f"{target}/implausible")
    return T.count_failures(checked)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled row counts of the loaded vocabulary tables and the CDM tables, with thousands separators."""
    base = scratch_path(spark, "row-counts")
    load_vocab(read_table(spark, root, "landing_lines"), f"{base}/vocabulary")
    cdm = write_cdm(mapper(spark, root), f"{base}/cdm")
    parts = []
    for t in VOCABULARY_TABLES:
        p = f"{base}/vocabulary/{t}"
        df = spark.read.parquet(p) if path_has_data(spark, p) else None
        rows = df.agg(F.count("*").alias("rows")) if df is not None else spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        parts.append(rows.select(F.lit("vocabulary").alias("kind"), F.lit(t).alias("table_name"), "rows"))
    for t in CDM_TABLES:
        parts.append(spark.read.parquet(cdm[t]).agg(F.count("*").alias("rows")).select(
            F.lit("cdm").alias("kind"), F.lit(t).alias("table_name"), "rows"))
    u = reduce(DataFrame.unionByName, parts)
    return u.select("kind", "table_name", F.col("rows").cast("bigint"), VO.format_thousands(F.col("rows")).alias("rows_text"))


def drug_ingredients(spark: SparkSession, root: str) -> DataFrame:
    m = mapper(spark, root)
    return VO.drug_ingredients(m.drug_exposure, m.vocab["drug_strength"])


def drug_ingredient_summary(spark: SparkSession, root: str) -> DataFrame:
    m = mapper(spark, root)
    di = VO.drug_ingredients(m.drug_exposure, m.vocab["drug_strength"], carry=("person_id",))
    g = di.groupBy("ingredient_concept_id").agg(
        F.count_distinct("drug_exposure_id").alias("exposures"), F.count_distinct("person_id").alias("patients")
    )
    names = m.vocab["concept"].select(F.col("concept_id").alias("ingredient_concept_id"), F.col("concept_name").alias("ingredient_name"))
    names = names.join(g.select("ingredient_concept_id"), "ingredient_concept_id", "left_semi").dropDuplicates(["ingredient_concept_id"])
    return g.join(names, "ingredient_concept_id", "left").select("ingredient_concept_id", "ingredient_name", "exposures", "patients")


def bp_change_by_ingredient(spark: SparkSession, root: str, min_hits: int = K.MIN_HITS) -> DataFrame:
    """Mean change of patients' systolic pressure when they first received each drug ingredient, small groups hidden."""
    m = mapper(spark, root)
    exposures = m.drug_exposure.withColumn("start", F.col("drug_exposure_start_datetime"))
    starts = VO.drug_ingredients(exposures, m.vocab["drug_strength"], carry=("person_id", "start")).groupBy(
        "person_id", F.col("ingredient_concept_id").alias("concept_id")
    ).agg(F.min("start").alias("start"))
    readings = m.records.bp_events.select(O.person_id(F.col("ehr_id")).alias("person_id"), F.col("event_time").alias("time"), F.col("systolic").alias("value"))
    per = A.change_at_start(starts, readings).groupBy("concept_id").agg(F.count("*").alias("n"), F.avg("change").alias("change"))
    names = m.vocab["concept"].select("concept_id", "concept_name").dropDuplicates(["concept_id"])
    return K.mask_small_counts(per, "n", min_hits).join(names, "concept_id", "left").select(
        F.col("concept_id").alias("ingredient_concept_id"), F.col("concept_name").alias("ingredient_name"), "patients",
        F.when(~F.col("masked"), F.col("change")).alias("mean_change"), "masked",
    )


def condition_cohort_by_concept_set(spark: SparkSession, root: str, min_hits: int = K.MIN_HITS) -> DataFrame:
    m = mapper(spark, root)
    seeds = VO.default_condition_seeds(m.vocab["concept"])
    sets = VO.expand_descendants(seeds, m.vocab["concept_ancestor"]).select(
        "seed_concept_id", F.col("descendant_concept_id").alias("condition_concept_id")
    )
    hits = m.condition_occurrence.select("person_id", "condition_concept_id").join(sets, "condition_concept_id")
    per = hits.groupBy("seed_concept_id").agg(F.count_distinct("person_id").alias("n"))
    all_seeds = seeds.join(per, "seed_concept_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return K.mask_small_counts(all_seeds, "n", min_hits).select("seed_concept_id", "patients", "masked")


def combine_cohorts(spark: SparkSession, root: str, expression=("or", ("and", "H", "D"), ("not", "M"))) -> DataFrame:
    m = mapper(spark, root)
    rs = m.records
    persons = rs.ehrs.select("ehr_id", O.person_id(F.col("ehr_id")).alias("person_id"))
    h = K.cohort_criterion(rs.ehrs, rs.elements_at(K.Criterion().path))
    seeds = VO.default_condition_seeds(m.vocab["concept"])
    d_set = VO.expand_descendants(seeds, m.vocab["concept_ancestor"]).select(F.col("descendant_concept_id").alias("condition_concept_id")).distinct()
    d = m.condition_occurrence.join(d_set, "condition_concept_id", "left_semi").select("person_id").join(persons, "person_id").select("ehr_id")
    mm = m.drug_exposure.select("person_id").join(persons, "person_id").select("ehr_id")
    return K.evaluate(expression, {"H": h, "D": d, "M": mm}, rs.ehrs).select("ehr_id")
