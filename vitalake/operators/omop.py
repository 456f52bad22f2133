"""Records to OMOP CDM tables, driven by a table of mapping rules.

A rule maps ``(template_id, path)`` (optionally only elements with a given
code) to a CDM table and field. Concept fields resolve a source concept from
the rule's vocabulary and code (the element's own code when the rule has
none); facts whose source concept is unknown are left out of the CDM and
listed as omitted facts, so nothing is lost silently. Standard concepts come
from valid 'Maps to' edges; several targets fan out, none gives 0.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.identifiers import stable_id
from vitalake.functions.times import iso_instant, utc_date
from vitalake.operators.records import RecordSet
from vitalake.operators.vocabulary_ops import concepts_for, map_to_standard
from vitalake.sources.vocabulary import Vocabulary

TYPE_FROM_RECORD = 301
TYPE_SPECIMEN = 302
PERSON_TEMPLATE = "admin.person_details.v1"



def entry_path() -> F.Column:
    """Instance path of the content entry holding a node ('/content[i]')."""
    return F.regexp_extract(F.col("instance_path"), r"^(/content\[\d+\])", 1)


def person_id(ehr_id) -> F.Column:
    return stable_id(F.lit("person"), ehr_id)


class OmopMapper:
    """Builds each CDM table once per job from a record set, a vocabulary and mapping rules."""

    def __init__(self, records: RecordSet, vocab: Vocabulary, rules: DataFrame, materialize: bool = False):
        """With ``materialize`` the shared inputs (current headers, matched facts, entry times)
        are checkpointed once to the shared folder, so jobs that build many CDM tables
        walk the records once and keep their plans small."""
        self.records = records
        self.vocab = vocab
        self.rules = rules
        self.materialize = materialize
        if materialize:
            from vitalake.runtime import shared_dir

            shared_dir(records.spark)
            records.__dict__["current"] = records.current.checkpoint()
            records.__dict__["ehrs"] = records.ehrs.checkpoint()

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint() if self.materialize else df

    # --- shared pieces ---------------------------------------------------
    @cached_property
    def small_rules(self) -> DataFrame:
        return self.rules

    @cached_property
    def matched(self) -> DataFrame:
        """Elements joined to every rule that matches them (template, path and optional code)."""
        r = self.small_rules.select(
            "template_id", "path", "target_table", "target_field", F.col("vocabulary_id").alias("rule_vocabulary"),
            F.col("concept_code").alias("rule_code"), F.col("source_code").alias("rule_source_code"),
        )
        e = self.records.elements_of(r).join(r, ["template_id", "path"])
        e = e.where(F.col("rule_source_code").isNull() | (F.col("rule_source_code") == F.col("code")))
        e = e.withColumn("sought_code", F.coalesce(F.col("rule_code"), F.col("code"))).withColumn("entry_path", entry_path())
        return self._keep(e)

    def concept_facts(self, field: str) -> DataFrame:
        return self.matched.where(F.col("target_field") == field)

    @cached_property
    def concept_keys(self) -> DataFrame:
        """Concepts of every (vocabulary, code) any concept rule seeks, vocabulary reduced first."""
        sought = self.matched.where(F.col("target_field").endswith("_concept_id")).select(
            F.col("rule_vocabulary").alias("terminology"), F.col("sought_code").alias("code")
        ).distinct()
        c = concepts_for(self.vocab["concept"], sought)
        return self._keep(c.groupBy("vocabulary_id", "concept_code").agg(F.min("concept_id").alias("source_concept_id")))

    def with_source(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        keys = self.concept_keys.withColumnRenamed("vocabulary_id", "rule_vocabulary").withColumnRenamed("concept_code", "sought_code")
        return facts.join(keys, ["rule_vocabulary", "sought_code"], how)

    @cached_property
    def standard(self) -> DataFrame:
        return self._keep(map_to_standard(self.concept_keys, self.vocab["concept_relationship"], self.vocab["concept"]))

    def with_standard(self, facts: DataFrame) -> DataFrame:
        return self.with_source(facts).join(self.standard, "source_concept_id")

    @cached_property
    def units(self) -> DataFrame:
        u = self.vocab["concept"].where(F.col("vocabulary_id") == "UNITS")
        return u.groupBy(F.col("concept_code").alias("units")).agg(F.min("concept_id").alias("unit_concept_id"))

    def with_unit(self, df: DataFrame, units_col: str = "units") -> DataFrame:
        u = self.units.withColumnRenamed("units", units_col)
        return df.join(u, units_col, "left").withColumn("unit_concept_id", F.coalesce("unit_concept_id", F.lit(0).cast("bigint")))

    def starts(self) -> DataFrame:
        return self.records.current.select("uid", "ehr_id", "start_time")

    def field_values(self, table: str, field: str, value: str, key: list[str]) -> DataFrame:
        """One value of ``field`` per key (entry or event): the max over matched elements."""
        m = self.matched.where((F.col("target_table") == table) & (F.col("target_field") == field))
        return m.groupBy(*key).agg(F.max(value).alias(field))

    # --- CDM tables --------------------------------------------------------
    @cached_property
    def person(self) -> DataFrame:
        ehrs = self.records.ehrs.select("ehr_id")
        cur = self.records.current.where(F.col("template_id") == PERSON_TEMPLATE)
        order = F.struct(F.col("start_time").isNotNull(), F.col("start_time"), F.col("uid"))
        latest = cur.groupBy("ehr_id").agg(F.max_by("uid", order).alias("uid"))
        g = self.matched.where(F.col("target_field") == "gender_concept_id").join(
            self.concept_keys.withColumnRenamed("vocabulary_id", "rule_vocabulary").withColumnRenamed("concept_code", "sought_code"),
            ["rule_vocabulary", "sought_code"], "left",
        ).groupBy("uid").agg(F.max("source_concept_id").alias("gender_concept_id"))
        b = self.matched.where(F.col("target_field") == "birth_datetime").groupBy("uid").agg(F.max("datetime").alias("birth"))
        demo = latest.join(g, "uid", "left").join(b, "uid", "left")
        j = ehrs.join(demo, "ehr_id", "left")
        bd = utc_date(F.col("birth"))
        return j.select(
            person_id(F.col("ehr_id")).alias("person_id"),
            F.col("ehr_id").alias("person_source_value"),
            F.coalesce("gender_concept_id", F.lit(0)).cast("bigint").alias("gender_concept_id"),
            F.year(bd).cast("int").alias("year_of_birth"),
            F.month(bd).cast("int").alias("month_of_birth"),
            F.dayofmonth(bd).cast("int").alias("day_of_birth"),
        )

    @cached_property
    def measurement(self) -> DataFrame:
        f = self.with_standard(self.concept_facts("measurement_concept_id"))
        f = f.join(self.starts().select("uid", "start_time"), "uid").withColumn("person_id", person_id(F.col("ehr_id")))
        f = self.with_unit(f)
        return f.select(
            stable_id(F.lit("measurement"), F.col("uid"), F.col("instance_path"), F.col("standard_concept_id")).alias("measurement_id"),
            "uid", "instance_path", "person_id",
            F.col("standard_concept_id").alias("measurement_concept_id"),
            F.col("source_concept_id").cast("bigint").alias("measurement_source_concept_id"),
            F.coalesce("event_time", "start_time").alias("measurement_datetime"),
            F.col("magnitude").alias("value_as_number"),
            F.col("unit_concept_id").cast("bigint"),
            F.col("units").alias("unit_source_value"),
            F.lit(TYPE_FROM_RECORD).cast("bigint").alias("measurement_type_concept_id"),
        ).dropDuplicates(["uid", "instance_path", "measurement_concept_id"])

    @cached_property
    def observation(self) -> DataFrame:
        f = self.with_standard(self.concept_facts("observation_concept_id"))
        f = f.join(self.starts().select("uid", "start_time"), "uid").withColumn("person_id", person_id(F.col("ehr_id")))
        return f.select(
            stable_id(F.lit("observation"), F.col("uid"), F.col("instance_path"), F.col("standard_concept_id")).alias("observation_id"),
            "uid", "instance_path", "person_id",
            F.col("standard_concept_id").alias("observation_concept_id"),
            F.col("source_concept_id").cast("bigint").alias("observation_source_concept_id"),
            F.coalesce("event_time", "start_time").alias("observation_datetime"),
            F.col("text").alias("value_as_string"),
            F.col("magnitude").alias("value_as_number"),
            F.lit(TYPE_FROM_RECORD).cast("bigint").alias("observation_type_concept_id"),
        ).dropDuplicates(["uid", "instance_path", "observation_concept_id"])

    def _entry_table(self, table: str, concept_field: str) -> DataFrame:
        f = self.with_standard(self.concept_facts(concept_field).where(F.col("target_table") == table))
        return f.join(self.starts().select("uid", "start_time"), "uid").withColumn("person_id", person_id(F.col("ehr_id")))

    @cached_property
    def condition_occurrence(self) -> DataFrame:
        f = self._entry_table("condition_occurrence", "condition_concept_id")
        key = ["uid", "entry_path"]
        f = f.join(self.field_values("condition_occurrence", "condition_start_datetime", "datetime", key), key, "left")
        f = f.join(self.field_values("condition_occurrence", "condition_end_datetime", "datetime", key), key, "left")
        return f.select(
            stable_id(F.lit("condition"), F.col("uid"), F.col("entry_path"), F.col("standard_concept_id")).alias("condition_occurrence_id"),
            "uid", "entry_path", "person_id",
            F.col("standard_concept_id").alias("condition_concept_id"),
            F.col("source_concept_id").cast("bigint").alias("condition_source_concept_id"),
            F.col("code").alias("condition_source_value"),
            F.coalesce("condition_start_datetime", "start_time").alias("condition_start_datetime"),
            F.col("condition_end_datetime"),
            F.lit(TYPE_FROM_RECORD).cast("bigint").alias("condition_type_concept_id"),
        ).dropDuplicates(["uid", "entry_path", "condition_concept_id"])

    @cached_property
    def drug_exposure(self) -> DataFrame:
        f = self._entry_table("drug_exposure", "drug_concept_id")
        key = ["uid", "entry_path"]
        for field, value in (("drug_exposure_start_datetime", "datetime"), ("drug_exposure_end_datetime", "datetime"), ("quantity", "magnitude")):
            f = f.join(self.field_values("drug_exposure", field, value, key), key, "left")
        return f.select(
            stable_id(F.lit("drug"), F.col("uid"), F.col("entry_path"), F.col("standard_concept_id")).alias("drug_exposure_id"),
            "uid", "entry_path", "person_id",
            F.col("standard_concept_id").alias("drug_concept_id"),
            F.col("source_concept_id").cast("bigint").alias("drug_source_concept_id"),
            F.col("code").alias("drug_source_value"),
            F.coalesce("drug_exposure_start_datetime", "start_time").alias("drug_exposure_start_datetime"),
            F.col("drug_exposure_end_datetime"),
            F.col("quantity").cast("double"),
            F.lit(TYPE_FROM_RECORD).cast("bigint").alias("drug_type_concept_id"),
        ).dropDuplicates(["uid", "entry_path", "drug_concept_id"])

    @cached_property
    def entry_times(self) -> DataFrame:
        """The ``time`` member of each content entry (ACTION.time), read from the body with a pruned schema."""
        docs = self.records.documents.select(
            "uid", F.from_json(F.col("body"), "struct<content:array<struct<time:struct<value:string>>>>")["content"].alias("c")
        )
        x = docs.select("uid", F.posexplode("c").alias("i", "entry"))
        return self._keep(x.select(
            "uid", F.concat(F.lit("/content["), F.col("i").cast("string"), F.lit("]")).alias("entry_path"),
            iso_instant(F.col("entry.time.value")).alias("entry_time"),
        ).where(F.col("entry_time").isNotNull()))

    @cached_property
    def procedure_occurrence(self) -> DataFrame:
        f = self._entry_table("procedure_occurrence", "procedure_concept_id")
        f = f.join(self.entry_times, ["uid", "entry_path"], "left")
        return f.select(
            stable_id(F.lit("procedure"), F.col("uid"), F.col("entry_path"), F.col("standard_concept_id")).alias("procedure_occurrence_id"),
            "uid", "entry_path", "person_id",
            F.col("standard_concept_id").alias("procedure_concept_id"),
            F.col("source_concept_id").cast("bigint").alias("procedure_source_concept_id"),
            F.col("code").alias("procedure_source_value"),
            F.coalesce("entry_time", "start_time").alias("procedure_datetime"),
            F.lit(TYPE_FROM_RECORD).cast("bigint").alias("procedure_type_concept_id"),
        ).dropDuplicates(["uid", "entry_path", "procedure_concept_id"])

    @cached_property
    def specimen(self) -> DataFrame:
        f = self.with_standard(self.concept_facts("specimen_concept_id").where(F.col("target_table") == "specimen"))
        f = f.withColumn("person_id", person_id(F.col("ehr_id")))
        key = ["uid", "event_path"]
        m = self.matched.where(F.col("target_table") == "specimen")
        dt = m.where(F.col("target_field") == "specimen_datetime").groupBy(*key).agg(F.max("datetime").alias("specimen_dt"))
        q = m.where(F.col("target_field") == "quantity").groupBy(*key).agg(
            F.max_by(F.struct("magnitude", "units"), F.col("instance_path")).alias("q")
        )
        f = f.join(dt, key, "left").join(q, key, "left").withColumn("q_units", F.col("q.units"))
        u = self.units.withColumnRenamed("units", "q_units").withColumnRenamed("unit_concept_id", "q_unit")
        f = f.join(u, "q_units", "left")
        return f.select(
            stable_id(F.lit("specimen"), F.col("uid"), F.col("event_path"), F.col("standard_concept_id")).alias("specimen_id"),
            "uid", "event_path", "person_id",
            F.col("standard_concept_id").alias("specimen_concept_id"),
            F.col("code").alias("specimen_source_value"),
            F.coalesce("specimen_dt", "event_time").alias("specimen_datetime"),
            F.col("q.magnitude").alias("quantity"),
            F.when(F.col("q").isNotNull(), F.coalesce("q_unit", F.lit(0))).cast("bigint").alias("unit_concept_id"),
            F.lit(TYPE_SPECIMEN).cast("bigint").alias("specimen_type_concept_id"),
        ).dropDuplicates(["uid", "event_path", "specimen_concept_id"])

    @cached_property
    def observation_period(self) -> DataFrame:
        dates = [
            self.measurement.select("person_id", F.col("measurement_datetime").alias("t")),
            self.observation.select("person_id", F.col("observation_datetime").alias("t")),
            self.condition_occurrence.select("person_id", F.col("condition_start_datetime").alias("t")),
            self.condition_occurrence.select("person_id", F.col("condition_end_datetime").alias("t")),
            self.drug_exposure.select("person_id", F.col("drug_exposure_start_datetime").alias("t")),
            self.drug_exposure.select("person_id", F.col("drug_exposure_end_datetime").alias("t")),
            self.procedure_occurrence.select("person_id", F.col("procedure_datetime").alias("t")),
            self.specimen.select("person_id", F.col("specimen_datetime").alias("t")),
        ]
        u = reduce(DataFrame.unionByName, dates).where(F.col("t").isNotNull())
        return u.groupBy("person_id").agg(
            F.min(utc_date(F.col("t"))).alias("observation_period_start_date"),
            F.max(utc_date(F.col("t"))).alias("observation_period_end_date"),
        ).select("person_id", "observation_period_start_date", "observation_period_end_date",
                 F.lit(TYPE_FROM_RECORD).cast("bigint").alias("period_type_concept_id"))

    @cached_property
    def omitted_facts(self) -> DataFrame:
        concept_rules = self.matched.where(
            F.col("target_field").endswith("_concept_id") & (F.col("target_field") != "gender_concept_id")
        )
        missing = self.with_source(concept_rules, "left").where(F.col("source_concept_id").isNull())
        return missing.select(
            "uid", "instance_path", "target_table", F.col("rule_vocabulary").alias("vocabulary_id"), F.col("sought_code").alias("concept_code")
        ).dropDuplicates(["uid", "instance_path", "target_table"])

    @cached_property
    def care_site(self) -> DataFrame:
        from vitalake.plans.cohorts import latest_names

        n = latest_names(self.records.current, "facility_id", "facility_name")
        return n.select(
            stable_id(F.lit("care_site"), F.col("facility_id")).alias("care_site_id"),
            F.col("facility_name").alias("care_site_name"), F.col("facility_id").alias("care_site_source_value"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """The CDM tables in write order: person first, then clinical events and derived tables."""
        return {
            "person": self.person,
            "measurement": self.measurement,
            "observation": self.observation,
            "condition_occurrence": self.condition_occurrence,
            "drug_exposure": self.drug_exposure,
            "procedure_occurrence": self.procedure_occurrence,
            "specimen": self.specimen,
            "observation_period": self.observation_period,
            "care_site": self.care_site,
        }


def health_system(current: DataFrame) -> DataFrame:
    """care_site, provider and location rows from facilities, composers and territories."""
    from vitalake.plans.cohorts import latest_names

    cs = latest_names(current, "facility_id", "facility_name").select(
        F.lit("care_site").alias("table_name"), F.col("facility_id").alias("source_value"), F.col("facility_name").alias("name"), "compositions"
    )
    pr = latest_names(current, "composer_id", "composer_name").select(
        F.lit("provider").alias("table_name"), F.col("composer_id").alias("source_value"), F.col("composer_name").alias("name"), "compositions"
    )
    lo = current.where(F.col("territory").isNotNull()).groupBy("territory").agg(F.count("*").alias("compositions")).select(
        F.lit("location").alias("table_name"), F.col("territory").alias("source_value"), F.lit(None).cast("string").alias("name"), "compositions"
    )
    return cs.unionByName(pr).unionByName(lo)


BP_SOURCE_CODES = {"SYS": "systolic", "DIA": "diastolic", "MAP": "mean_pressure", "PP": "pulse_pressure"}


def omop_to_openehr(measurement: DataFrame, person: DataFrame, concept: DataFrame, vocabulary_id: str = "LOCALVS") -> DataFrame:
    """Blood-pressure events rebuilt from measurements by inverting the LOCALVS rules."""
    keys = concept.where((F.col("vocabulary_id") == vocabulary_id) & F.col("concept_code").isin(*BP_SOURCE_CODES)).select(
        F.col("concept_id").alias("measurement_source_concept_id"), F.col("concept_code").alias("slot")
    )
    m = measurement.join(keys, "measurement_source_concept_id")
    m = m.join(person.select("person_id", F.col("person_source_value").alias("ehr_id")), "person_id")
    g = m.groupBy("ehr_id", F.col("measurement_datetime").alias("event_time")).agg(
        *[F.max(F.when(F.col("slot") == code, F.col("value_as_number"))).alias(name) for code, name in BP_SOURCE_CODES.items()]
    )
    return g.select("ehr_id", "event_time", "systolic", "diastolic", "mean_pressure", "pulse_pressure")
