"""Diagnoses, medications, procedures and specimens as FHIR R4 resources, and one Bundle per patient."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.times import iso_instant, utc_iso_text

RESOURCES = {
    "condition_concept_id": "Condition",
    "drug_concept_id": "MedicationStatement",
    "procedure_concept_id": "Procedure",
    "specimen_concept_id": "Specimen",
}
COLUMNS = ["resource_type", "uid", "source_path", "subject_namespace", "subject_id", "code_system", "code", "display", "start_time", "end_time", "quantity", "unit"]

_IDENTIFIER = "struct<system:string,value:string>"
_CONCEPT = "struct<coding:array<struct<system:string,code:string,display:string>>>"
_PERIOD = "struct<start:string,end:string>"
_QUANTITY = "struct<value:double,unit:string>"
BUNDLE = (
    f"struct<entry:array<struct<resource:struct<resourceType:string,identifier:array<{_IDENTIFIER}>,subject:struct<identifier:{_IDENTIFIER}>,"
    f"code:{_CONCEPT},medicationCodeableConcept:{_CONCEPT},type:{_CONCEPT},onsetDateTime:string,abatementDateTime:string,"
    f"effectivePeriod:{_PERIOD},performedPeriod:{_PERIOD},dosage:array<struct<doseAndRate:array<struct<doseQuantity:{_QUANTITY}>>>>,"
    f"collection:struct<collectedPeriod:{_PERIOD},quantity:{_QUANTITY}>>>>>"
)


def entry_times(documents: DataFrame) -> DataFrame:
    """The time that a content entry itself carries, shaped like an element at the path ``/content[...]/time``."""
    entries = documents.select("uid", "template_id", F.posexplode(F.from_json("body", "struct<content:array<struct<archetype_node_id:string,time:struct<value:string>>>>")["content"]).alias("i", "entry"))
    place = F.format_string("/content[%d]/time", "i")
    return entries.select("uid", "template_id", place.alias("instance_path"), F.format_string("/content[%s]/time", "entry.archetype_node_id").alias("path"), iso_instant(F.col("entry.time.value")).alias("datetime"))


def coded_facts(elements: DataFrame, times: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per coded element that a rule names as a concept, with the times and the quantity recorded beside it.

    These come from the same event, or from the same content entry if the element stands in no event; the first value in
    document order counts. No vocabulary is consulted, so unknown codes stay.
    """
    field = F.col("target_field")
    resource = reduce(lambda x, y: x.when(field == y[0], y[1]), list(RESOURCES.items())[1:], F.when(field == "condition_concept_id", "Condition"))
    wanted = rules.select("template_id", "path", "target_table", resource.alias("resource_type")).where("resource_type is not null").distinct()
    tables = wanted.select("target_table").distinct()
    slot = F.when(field.endswith("_end_datetime"), "end").when(field.endswith("_datetime"), "start").when(field == "quantity", "quantity")
    beside = rules.join(tables, "target_table", "left_semi").select("template_id", "path", "target_table", slot.alias("slot")).where("slot is not null").distinct()

    context = F.coalesce("event_path", F.regexp_extract("instance_path", r"^/content\[\d+\]", 0)).alias("context")
    order = F.transform(F.regexp_extract_all("instance_path", F.lit(r"\[(\d+)\]"), 1), lambda x: x.cast("int"))
    columns = ["uid", "template_id", "path", "event_path", "instance_path", "datetime", "magnitude", "units"]
    values = elements.select(*columns).unionByName(times, allowMissingColumns=True).join(beside, ["template_id", "path"])
    first = lambda name, needed, value: F.min_by(value, F.when((F.col("slot") == name) & F.col(needed).isNotNull(), order))
    found = values.groupBy("uid", context, "target_table").agg(
        first("start", "datetime", "datetime").alias("start_time"), first("end", "datetime", "datetime").alias("end_time"), first("quantity", "magnitude", F.struct("magnitude", "units")).alias("q")
    )
    facts = elements.where("code is not null").join(wanted, ["template_id", "path"]).select("*", context)
    return facts.join(found, ["uid", "context", "target_table"], "left").select(
        "resource_type", "uid", F.col("instance_path").alias("source_path"), "ehr_id", F.col("terminology").alias("code_system"), "code", F.col("text").alias("display"),
        "start_time", "end_time", F.col("q.magnitude").alias("quantity"), F.col("q.units").alias("unit"),
    ).dropDuplicates(["resource_type", "uid", "source_path"])


def identifier(namespace: str = "subject_namespace", value: str = "subject_id") -> Column:
    return F.struct(F.concat(F.lit("urn:"), F.col(namespace)).alias("system"), F.col(value).alias("value"))


def resource_json(facts: DataFrame) -> Column:
    """The FHIR JSON of a row of ``coded_facts`` with its patient's subject columns."""
    of = lambda kind, value: F.when(F.col("resource_type") == kind, value)
    concept = F.struct(F.array(F.struct(F.col("code_system").alias("system"), "code", "display")).alias("coding"))
    start, end = utc_iso_text(F.col("start_time")), utc_iso_text(F.col("end_time"))
    period = F.struct(start.alias("start"), end.alias("end"))
    quantity = F.when(F.col("quantity").isNotNull(), F.struct(F.col("quantity").alias("value"), "unit"))
    source = F.array(*[F.struct(F.lit(f"urn:record:{name}").alias("system"), F.col(name).alias("value")) for name in ("uid", "source_path")])
    return F.to_json(F.struct(
        F.col("resource_type").alias("resourceType"), F.substring(F.sha2(F.concat_ws("|", "resource_type", "uid", "source_path"), 256), 1, 32).alias("id"),
        source.alias("identifier"), F.struct(identifier().alias("identifier")).alias("subject"),
        F.when(F.col("resource_type").isin("MedicationStatement", "Procedure"), "unknown").alias("status"),
        F.when(F.col("resource_type").isin("Condition", "Procedure"), concept).alias("code"),
        of("MedicationStatement", concept).alias("medicationCodeableConcept"), of("Specimen", concept).alias("type"),
        of("Condition", start).alias("onsetDateTime"), of("Condition", end).alias("abatementDateTime"),
        of("MedicationStatement", period).alias("effectivePeriod"), of("Procedure", period).alias("performedPeriod"),
        of("MedicationStatement", F.array(F.struct(F.array(F.struct(quantity.alias("doseQuantity"))).alias("doseAndRate")))).alias("dosage"),
        of("Specimen", F.struct(period.alias("collectedPeriod"), quantity.alias("quantity"))).alias("collection"),
    ))


def bundles(resources: DataFrame) -> DataFrame:
    """One Bundle as JSON text (value) for each patient of ``resources`` (ehr_id, resource); it must fit one task."""
    entries = F.transform(F.array_sort(F.collect_list("resource")), lambda x: F.concat(F.lit('{"resource":'), x, F.lit("}")))
    text = F.concat(F.lit('{"resourceType":"Bundle","type":"collection","entry":['), F.array_join(entries, ","), F.lit("]}"))
    return resources.groupBy("ehr_id").agg(text.alias("value")).select("value")


def read_bundles(lines: DataFrame) -> DataFrame:
    """The clinical resources of written Bundles, one row each."""
    r = lines.select(F.explode(F.from_json("value", BUNDLE)["entry"]["resource"]).alias("r")).where(F.col("r.resourceType").isin(*RESOURCES.values())).select("r.*")
    coding = F.coalesce("code", "medicationCodeableConcept", "type")["coding"][0]
    period = F.coalesce("effectivePeriod", "performedPeriod", "collection.collectedPeriod")
    quantity = F.coalesce(F.get(F.get("dosage", F.lit(0))["doseAndRate"], F.lit(0))["doseQuantity"], F.col("collection.quantity"))
    return r.select(
        F.col("resourceType").alias("resource_type"), F.col("identifier")[0]["value"].alias("uid"), F.col("identifier")[1]["value"].alias("source_path"),
        F.expr("substring(subject.identifier.system, 5)").alias("subject_namespace"), F.col("subject.identifier.value").alias("subject_id"),
        coding["system"].alias("code_system"), coding["code"].alias("code"), coding["display"].alias("display"),
        iso_instant(F.coalesce("onsetDateTime", period["start"])).alias("start_time"), iso_instant(F.coalesce("abatementDateTime", period["end"])).alias("end_time"),
        quantity["value"].alias("quantity"), quantity["unit"].alias("unit"),
    ).select(*COLUMNS)
