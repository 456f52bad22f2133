"""List cardinalities of templates, and the effect of a rejected template upload. All records here are made up."""

import json
import re
from datetime import datetime
from vitalake.plans import templates as plans
from vitalake.sources.templates import TemplateSet

WHEN = datetime(2024, 3, 1, 8, 0)
FEED = "submission_id long, ehr_id string, template_id string, uid string, source_system string, received_at timestamp, body string"
DOCS = "template_id string, uploaded_at timestamp, opt_xml string"
STATUS = "ehr_id string, recorded_at timestamp, status_json string"

TEMPLATE = """<template xmlns="http://schemas.openehr.org/v1" xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">
<concept>list</concept><definition><rm_type_name>COMPOSITION</rm_type_name><node_id>at0000</node_id>
<attributes xsi:type="C_MULTIPLE_ATTRIBUTE"><rm_attribute_name>content</rm_attribute_name>
{children}
<cardinality><is_ordered>true</is_ordered><is_unique>true</is_unique><interval><lower_included>true</lower_included>
<upper_included>false</upper_included><lower>1</lower><upper>4</upper></interval></cardinality></attributes>
<archetype_id><value>openEHR-EHR-COMPOSITION.list.v1</value></archetype_id></definition></template>""".format(children="".join(
    f'<children xsi:type="C_COMPLEX_OBJECT"><rm_type_name>SECTION</rm_type_name><node_id>{i}</node_id></children>' for i in ("at1", "at2", "at3")))

LISTS = {
    "fine": [("at1", 1), ("at1", 2), ("at3", 1)],
    "unlisted members have no order": [("at2", 1), ("other", 1), ("at3", 1)],
    "empty": [],
    "absent": None,
    "four": [("at1", 1), ("at1", 2), ("at1", 3), ("at1", 4)],
    "turned": [("at3", 1), ("other", 1), ("at1", 1)],
    "equal numbers": [("at1", 1), ("at1", 1.0)],
    "text with a space": [("at1", "a"), ("at1", "a ")],
    "equal and turned": [("at2", 1), ("at1", 1), ("at2", 1)],
}


def members(rows):
    """List members; every second one has its keys in another order."""
    return [dict(sorted({"archetype_node_id": i, "n": n}.items(), reverse=bool(k % 2))) for k, (i, n) in enumerate(rows)]


def test_no_document_is_broadcast_to_check_its_lists(spark, sf001, capsys):
    """Documents of a feed that is small on disk can fill the driver's memory."""
    plans.validate_cardinality(spark, sf001).explain("formatted")
    sent = re.findall(r"\) BroadcastExchange\nInput +\[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sent and not [columns for columns in sent if "body#" in columns]
