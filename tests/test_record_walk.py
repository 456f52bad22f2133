"""The walk over batches of documents: whole results, handed on in parts of bounded size."""

import json

import pyarrow as pa
import pytest

from vitalake.functions import record_walk as W

ELEMENTS = 2 * W.ROWS_AT_ONCE + 1


def _document(elements: int) -> str:
    items = [{"archetype_node_id": "at0001", "_type": "ELEMENT", "time": {"value": f"t{i}"}, "items": []} for i in range(elements)]
    return json.dumps({"_type": "COMPOSITION", "archetype_node_id": "openEHR-EHR-COMPOSITION.made_up.v1", "content": items})


def _batches(**more):
    """A record with very many elements, one that is no document, and more small ones than are taken at once."""
    bodies = [_document(ELEMENTS), "{", None] + [_document(1)] * (W.DOCUMENTS_AT_ONCE + 1)
    columns = {"uid": [f"u{i}" for i in range(len(bodies))], **{name: [value] * len(bodies) for name, value in more.items()}, "body": bodies}
    return iter([pa.RecordBatch.from_pydict(columns)])


@pytest.mark.parametrize("walk, keys, per_record", [
    (W.nodes_of_batches, {"ehr_id": "e", "template_id": "t"}, 1),
    (W.times_of_batches, {}, 0),
])
def test_rows_of_large_records_are_handed_on_in_parts(walk, keys, per_record):
    found = list(walk(_batches(**keys)))
    assert max(batch.num_rows for batch in found) <= W.ROWS_AT_ONCE
    uids = [uid for batch in found for uid in batch["uid"].to_pylist()]
    assert uids.count("u0") == ELEMENTS + per_record and not {"u1", "u2"} & set(uids)
    assert len(uids) == ELEMENTS + per_record + (W.DOCUMENTS_AT_ONCE + 1) * (1 + per_record)


def test_arrays_of_large_records_are_handed_on_in_parts():
    bodies = [_document(ELEMENTS), "{", _document(1)]
    columns = {"uid": ["a", "b", "c"], "template_id": ["t"] * 3, "body": bodies, "wanted": [["/content", "/content[at0001]/items"]] * 3}
    found = list(W.containers_of_batches(iter([pa.RecordBatch.from_pydict(columns)])))
    assert max(batch.num_rows for batch in found) <= W.ROWS_AT_ONCE
    rows = [row for batch in found for row in batch.to_pylist()]
    assert sum(row["uid"] == "a" for row in rows) == ELEMENTS + 1 and sum(row["uid"] == "c" for row in rows) == 2
    assert {row["size"] for row in rows if row["path"] == "/content"} == {ELEMENTS, 1}


def test_only_nodes_at_the_wanted_paths_are_handed_on():
    element = {"archetype_node_id": "at2", "value": {"magnitude": 1}}
    document = {"_type": "COMPOSITION", "archetype_node_id": "at0", "content": [{"archetype_node_id": "at1", "items": [element, element]}, {"archetype_node_id": "at10", "items": [element]}]}
    every = W.walk_nodes(document)
    for wanted in ({"/content[at1]/items[at2]", "/content[at10]"}, {"/"}, {"/content[at1]"}, set()):
        assert W.walk_nodes(document, wanted) == [row for row in every if row[1] in wanted]
    columns = {"uid": ["a", "b"], "ehr_id": ["e"] * 2, "template_id": ["t", "u"], "body": [json.dumps(document)] * 2, "wanted": [["/content[at1]/items[at2]"], ["/"]]}
    found = [row for batch in W.wanted_nodes_of_batches(iter([pa.RecordBatch.from_pydict(columns)])) for row in batch.to_pylist()]
    assert [(row["uid"], row["instance_path"]) for row in found] == [("a", "/content[0]/items[0]"), ("a", "/content[0]/items[1]"), ("b", "/")]
