"""Validation, CDM tables, FHIR and streaming over a few made-up blood-pressure records, with literal expectations."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from vitalake.operators.omop import OmopMapper
from vitalake.sources import compositions as C
from vitalake.sources.templates import TemplateSet

WHEN = datetime(2024, 3, 1, 8, 0)


def edited(body, change):
    doc = json.loads(body)
    items = doc["content"][0]["data"]["events"][0]["data"]["items"]
    change(doc, items)
    return json.dumps(doc)


CHANGES = {
    "good": lambda doc, items: None,
    "magnitude": lambda doc, items: items[0]["value"].update(magnitude=1000.0),
    "unit": lambda doc, items: items[1]["value"].update(units="mmHg"),
    "unknown node": lambda doc, items: items[0].update(archetype_node_id="at9999"),
    "nine": lambda doc, items: doc.update(content=doc["content"] * 9),
    "category": lambda doc, items: doc["category"]["defining_code"].update(code_string="999"),
}


def test_bodies_are_never_broadcast(spark):
    current = spark.createDataFrame([(1, "u")], "submission_id long, uid string")
    feed = spark.createDataFrame([(1, "{}"), (1, "{}"), (2, "{}")], "submission_id long, body string")
    joined = C.attach_bodies(current, feed)
    assert [tuple(r) for r in joined.collect()] == [(1, "u", "{}")]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
