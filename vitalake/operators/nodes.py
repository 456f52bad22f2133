"""Record trees as tables: nodes, typed elements, events and text projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import record_walk
from vitalake.functions.record_walk import NODE_SCHEMA, TIME_SCHEMA, nodes_of_batches, times_of_batches, wanted_nodes_of_batches
from vitalake.functions.text import fold_case
from vitalake.functions.times import iso_date_midnight, iso_instant, offset_minutes
from vitalake.runtime import ship_module

ship_module(record_walk)

BP_ARCHETYPE = "openEHR-EHR-OBSERVATION.blood_pressure.v2"
BP_EVENT_PATH = f"/content[{BP_ARCHETYPE}]/data[at0001]/events[at0002]"
SYSTOLIC_PATH = f"{BP_EVENT_PATH}/data[at0003]/items[at0004]"

NODE_OUTPUT = [
    "uid", "ehr_id", "template_id", "instance_path", "path", "parent_instance_path",
    "archetype_id", "node_id", "rm_type", "depth",
]
ELEMENT_OUTPUT = [
    "uid", "ehr_id", "template_id", "instance_path", "path", "archetype_id", "node_id", "value_type",
    "magnitude", "units", "precision", "text", "terminology", "code", "datetime", "event_time",
]


def walk_nodes(documents: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Every archetyped node of every document, or those at the paths in the array ``wanted``, with value fields of leaf elements.

    ``documents`` needs uid, ehr_id, template_id and body. One narrow stage:
    no shuffle, the documents stay in their partitions.
    """
    columns = ["uid", "ehr_id", "template_id", "body"]
    if wanted is None:
        raw = documents.select(*columns).mapInArrow(nodes_of_batches, NODE_SCHEMA)
    else:
        raw = documents.select(*columns, wanted.alias("wanted")).mapInArrow(wanted_nodes_of_batches, NODE_SCHEMA)
    return raw.withColumn("event_time", iso_instant(F.col("event_time_raw"))).withColumn(
        "datetime",
        F.when(F.col("value_type") == "DV_DATE_TIME", iso_instant(F.col("text"))).when(
            F.col("value_type") == "DV_DATE", iso_date_midnight(F.col("text"))
        ),
    )


def flatten_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.select(*NODE_OUTPUT)


def extract_elements(nodes: DataFrame) -> DataFrame:
    """Leaf elements (nodes whose value member is an object) with typed value columns."""
    return nodes.where("has_value").select(*ELEMENT_OUTPUT)


def pivot_observations(nodes: DataFrame) -> DataFrame:
    """One row per blood-pressure event with its own readings side by side.

    Values pair on the event's instance path, never on the composition alone, so
    two events of one composition keep their own systolic and diastolic. The
    event node and its value elements are read in one pass and pivoted by one
    grouped aggregate on (uid, event_path), which combines map-side; a group
    is kept when it holds the event node itself.
    """
    is_event = F.col("path") == BP_EVENT_PATH
    rows = nodes.where(
        F.col("event_path").isNotNull()
        & (is_event | (F.col("has_value") & F.col("path").startswith(BP_EVENT_PATH + "/")))
    )
    rel = F.expr(f"substring(path, {len(BP_EVENT_PATH) + 1})")

    def pick(suffix: str, col: str):
        return F.max(F.when(F.col("has_value") & (rel == suffix), F.col(col)))

    vals = rows.groupBy("uid", "event_path").agg(
        F.max(is_event).alias("_has_event"),
        F.max(F.when(is_event, F.col("ehr_id"))).alias("ehr_id"),
        F.max(F.when(is_event, F.col("event_time"))).alias("event_time"),
        pick("/data[at0003]/items[at0004]", "magnitude").alias("systolic"),
        pick("/data[at0003]/items[at0005]", "magnitude").alias("diastolic"),
        pick("/data[at0003]/items[at1006]", "magnitude").alias("mean_pressure"),
        pick("/data[at0003]/items[at1007]", "magnitude").alias("pulse_pressure"),
        pick("/state[at0007]/items[at0008]", "code").alias("position_code"),
        pick("/data[at0003]/items[at0033]", "text").alias("comment"),
    )
    return vals.where("_has_event").select(
        "uid", "ehr_id", "event_path", "event_time", "systolic", "diastolic", "mean_pressure",
        "pulse_pressure", "position_code", "comment",
    )


_ELEMENTS = "items:array<struct<archetype_node_id:string,value:struct<magnitude:double,value:string,defining_code:struct<code_string:string>>>>"
_BP_SCHEMA = (
    "struct<_type:string,content:array<struct<archetype_node_id:string,data:struct<archetype_node_id:string,events:array<struct<"
    f"archetype_node_id:string,time:struct<value:string>,data:struct<archetype_node_id:string,{_ELEMENTS}>,state:struct<archetype_node_id:string,{_ELEMENTS}>>>>>>>"
)


def blood_pressure_events(documents: DataFrame, *carry: str) -> DataFrame:
    """One row per blood-pressure event of ``documents`` (uid, ehr_id, body): the rows of ``pivot_observations``.

    The event stands at a fixed depth, so a typed schema reads it from the body without walking the whole document.
    Two values for one slot give the larger. ``carry`` names header columns to keep on every row.
    """
    content = documents.select("uid", "ehr_id", *carry, F.from_json("body", _BP_SCHEMA).alias("d")).where("d._type = 'COMPOSITION'").select("uid", "ehr_id", *carry, F.posexplode("d.content").alias("i", "entry"))
    entries = content.where((F.col("entry.archetype_node_id") == BP_ARCHETYPE) & (F.col("entry.data.archetype_node_id") == "at0001"))
    events = entries.select("uid", "ehr_id", *carry, "i", F.posexplode("entry.data.events").alias("j", "e")).where("e.archetype_node_id = 'at0002'")

    def largest(part: str, part_id: str, node_id: str, value: str) -> F.Column:
        items = F.when(F.col(f"e.{part}.archetype_node_id") == part_id, F.col(f"e.{part}.items"))
        found = F.filter(items, lambda x: x["archetype_node_id"] == node_id)["value"]
        return F.array_max(found["defining_code"]["code_string"] if value == "code" else found[value])

    return events.select(
        "uid", "ehr_id", F.format_string("/content[%d]/data/events[%d]", "i", "j").alias("event_path"), iso_instant(F.col("e.time.value")).alias("event_time"),
        largest("data", "at0003", "at0004", "magnitude").alias("systolic"), largest("data", "at0003", "at0005", "magnitude").alias("diastolic"),
        largest("data", "at0003", "at1006", "magnitude").alias("mean_pressure"), largest("data", "at0003", "at1007", "magnitude").alias("pulse_pressure"),
        largest("state", "at0007", "at0008", "code").alias("position_code"), largest("data", "at0003", "at0033", "value").alias("comment"), *carry,
    )


def normalize_times(documents: DataFrame) -> DataFrame:
    """Every date-time text of the documents as a UTC instant with its written offset."""
    raw = documents.select("uid", "body").mapInArrow(times_of_batches, TIME_SCHEMA)
    return raw.select(
        "uid", "instance_path", "raw", iso_instant(F.col("raw")).alias("utc"), offset_minutes(F.col("raw")).alias("offset_minutes")
    )


def explode_participations(documents: DataFrame) -> DataFrame:
    """One row per participation of each composition; none gives one row of NULLs."""
    schema = (
        "struct<context:struct<participations:array<struct<function:struct<value:string>,"
        "performer:struct<name:string,external_ref:struct<id:struct<value:string>>>>>>>"
    )
    p = documents.select(
        "uid", "composer_id", "facility_id", "setting_code",
        F.from_json(F.col("body"), schema)["context"]["participations"].alias("ps"),
    )
    x = p.select(
        "uid", "composer_id", "facility_id", "setting_code", F.posexplode_outer("ps").alias("position", "p")
    )
    return x.select(
        "uid",
        F.col("position").cast("int").alias("position"),
        F.col("p.function.value").alias("function"),
        F.col("p.performer.external_ref.id.value").alias("performer_id"),
        F.col("p.performer.name").alias("performer_name"),
        "composer_id",
        "facility_id",
        "setting_code",
    )


def select_paths(documents: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Project slash-separated member paths as text; missing or non-string values are NULL."""
    parsed = documents.select("uid", "body", F.try_parse_json(F.col("body")).alias("_doc"))
    cols = []
    for name, path in paths.items():
        parts = [p for p in path.split("/") if p]
        json_path = "$" + "".join(f"['{p}']" for p in parts)
        v = F.try_variant_get(F.col("_doc"), json_path, "variant")
        is_string = F.schema_of_variant(v) == "STRING"
        cols.append(F.when(is_string, F.try_variant_get(v, "$", "string")).alias(name))
    return parsed.select("uid", *cols, F.col("body").alias("document"))


def search_text(elements: DataFrame, terms: list[str]) -> DataFrame:
    """Compositions whose text elements hold every term as a whole word, ignoring case.

    Words are maximal runs of Unicode letters and digits. Each element's words
    are exploded and matched against the (small, literal) term list; the
    per-composition check is a grouped count of distinct matched terms.
    """
    wanted = [t.strip() for t in terms if t and t.strip()]
    if not wanted:
        return elements.sparkSession.createDataFrame([], "uid string, ehr_id string, template_id string, matched_elements bigint")
    texts = elements.where(F.col("value_type").isin("DV_TEXT", "DV_CODED_TEXT") & F.col("text").isNotNull())
    words = F.regexp_extract_all(fold_case(F.col("text")), F.lit(r"[\p{L}\p{N}]+"), 0)
    term_arr = F.array_distinct(F.array(*[fold_case(F.lit(t)) for t in wanted]))
    hits = texts.select(
        "uid", "ehr_id", "template_id", "instance_path",
        F.explode(F.array_intersect(F.array_distinct(words), term_arr)).alias("term"),
    )
    per = hits.groupBy("uid", "ehr_id", "template_id").agg(
        F.count_distinct("instance_path").alias("matched_elements"),
        F.count_distinct("term").alias("n_terms"),
    )
    return per.where(F.col("n_terms") == F.size(term_arr)).select("uid", "ehr_id", "template_id", "matched_elements")
