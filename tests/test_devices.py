"""Recall of devices, over made-up records and against a plain walk of the landing tables."""

import json
from collections import defaultdict

from vitalake.operators.devices import DEVICE, device_parts, trace_devices
from vitalake.operators.nodes import BP_ARCHETYPE
from vitalake.operators.records import RecordSet
from vitalake.plans import reports


def devices(node, inside=False):
    """(serial, inside another device) of every device below ``node``."""
    if isinstance(node, list):
        for x in node:
            yield from devices(x, inside)
    elif isinstance(node, dict):
        is_device = node.get("archetype_node_id") == DEVICE
        if is_device:
            first = next((x for x in node.get("items", []) if x.get("archetype_node_id") == "at0002" and isinstance(x.get("value"), dict)), {})
            serial = (first.get("value", {}).get("value") or "").strip()
            if serial:
                yield serial, inside
        for x in node.values():
            yield from devices(x, inside or is_device)


def by_walk(documents, events):
    served = defaultdict(list)
    of_entry = defaultdict(list)
    for e in events:
        of_entry[e["uid"], e["event_path"].split("]")[0] + "]"].append(e["event_time"])
    for d in documents:
        for i, entry in enumerate(json.loads(d["body"])["content"]):
            if entry["archetype_node_id"] == BP_ARCHETYPE:
                found = defaultdict(bool)
                for serial, inside in devices(entry):
                    found[serial] |= inside
                for serial, inside in found.items():
                    served[serial, d["ehr_id"]] += [(t, inside) for t in of_entry[d["uid"], f"/content[{i}]"]]
    return {k: (len(v), min((t for t, _ in v if t), default=None), max((t for t, _ in v if t), default=None), any(x for _, x in v)) for k, v in served.items() if v}


def test_recall_agrees_with_a_plain_walk(spark, sf001):
    records = RecordSet.from_root(spark, sf001)
    expected = by_walk(records.documents.select("uid", "ehr_id", "body").collect(), records.bp_events.collect())
    assert {(r[0], r[1]): tuple(r[2:]) for r in reports.device_recall(spark, sf001).collect()} == expected


def test_nested_repeated_and_nameless_devices(spark):
    base, inner = f"/content[{BP_ARCHETYPE}]/protocol[at0011]/items[{DEVICE}]", f"/items[{DEVICE}]"
    at = "/content[{}]/protocol/items[0]"

    def device(entry, serials, nested=False):
        place, path = at.format(entry) + "/items[5]" * nested, base + inner * nested
        rows = [("u", place, path, at.format(entry), DEVICE, False, None)]
        return rows + [("u", f"{place}/items[{k}]", f"{path}/items[at0002]", place, "at0002", True, s) for k, s in serials]

    nodes = device(0, [(10, "late"), (9, " A \n")]) + device(0, [(0, "A")], nested=True) + device(1, [(0, "  ")]) + device(1, [(0, "a")], nested=True)
    parts = device_parts(spark.createDataFrame(nodes, "uid string, instance_path string, path string, parent_instance_path string, node_id string, has_value boolean, text string"))
    events = spark.createDataFrame([("u", f"/content[{k}]/data/events[{j}]", "e", None) for k, j in [(0, 0), (0, 1), (1, 0), (2, 0)]], "uid string, event_path string, ehr_id string, event_time timestamp")
    assert sorted(map(tuple, trace_devices(parts, events).collect())) == [("A", "e", 2, None, None, True), ("a", "e", 1, None, None, True)]
