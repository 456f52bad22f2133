"""Executor-side walk of canonical JSON compositions into node rows.

A composition is a recursive, polymorphic tree: clusters nest to any depth and
objects are typed by ``_type`` rather than by position, so no fixed Spark
schema covers it. Each document is parsed once and walked with an explicit
stack (no recursion limit, so deep documents never lose nodes). The walk runs
inside ``mapInArrow``: Spark splits and schedules the documents, Arrow moves
the batches, and everything after the walk is native Spark. Memory does not
grow with the batches: few documents at a time become Python objects, and rows
are handed on in batches of bounded size.

Addresses: ``path`` uses node ids and is shared with the template, for example
``/content[openEHR-EHR-OBSERVATION.blood_pressure.v2]/data[at0001]``;
``instance_path`` uses array positions (``/content[0]/data``) and is unique
within a composition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa

NODE_COLUMNS = [
    ("uid", "string"),
    ("ehr_id", "string"),
    ("template_id", "string"),
    ("instance_path", "string"),
    ("path", "string"),
    ("parent_instance_path", "string"),
    ("archetype_id", "string"),
    ("node_id", "string"),
    ("rm_type", "string"),
    ("depth", "int"),
    ("ancestors", "array<string>"),
    ("event_path", "string"),
    ("event_time_raw", "string"),
    ("is_event", "boolean"),
    ("origin_raw", "string"),
    ("has_value", "boolean"),
    ("value_type", "string"),
    ("magnitude", "double"),
    ("units", "string"),
    ("precision", "int"),
    ("text", "string"),
    ("terminology", "string"),
    ("code", "string"),
]
NODE_SCHEMA = ", ".join(f"{n} {t}" for n, t in NODE_COLUMNS)

TIME_COLUMNS = [("uid", "string"), ("instance_path", "string"), ("raw", "string")]
TIME_SCHEMA = ", ".join(f"{n} {t}" for n, t in TIME_COLUMNS)

CONTAINER_COLUMNS = [
    ("uid", "string"), ("template_id", "string"), ("instance_path", "string"), ("path", "string"), ("size", "int"),
    ("members", "array<string>"), ("repeated", "boolean"),
]
CONTAINER_SCHEMA = ", ".join(f"{n} {t}" for n, t in CONTAINER_COLUMNS)

# Members whose object value holds a date-time in its "value" member.
TIME_MEMBERS = ("time", "origin", "start_time", "end_time")


def _str(x):
    return x if isinstance(x, str) else None


def _number(x):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return float(x)


def _integer(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float) and x.is_integer():
        return int(x)
    return None


def _value_member(obj, name):
    v = obj.get(name)
    return v.get("value") if isinstance(v, dict) else None


def _children(obj, ip, p):
    """(child, instance_path, path, member) for every object member and array element."""
    base_ip = "" if ip == "/" else ip
    base_p = "" if p == "/" else p
    out = []
    for key, val in obj.items():
        if isinstance(val, dict):
            an = val.get("archetype_node_id")
            step = f"/{key}[{an}]" if isinstance(an, str) else f"/{key}"
            out.append((val, f"{base_ip}/{key}", base_p + step, key))
        elif isinstance(val, list):
            stack = [(val, f"{base_ip}/{key}")]
            while stack:
                arr, prefix = stack.pop()
                for i, item in enumerate(arr):
                    if isinstance(item, dict):
                        an = item.get("archetype_node_id")
                        step = f"/{key}[{an}]" if isinstance(an, str) else f"/{key}"
                        out.append((item, f"{prefix}[{i}]", base_p + step, key + "[]"))
                    elif isinstance(item, list):
                        stack.append((item, f"{prefix}[{i}]"))
    return out


def leads_to(path: str, wanted: str) -> bool:
    """Whether a node at ``path`` is at ``wanted`` or above it."""
    return path == "/" or wanted == path or wanted.startswith(path + "/")


def with_paths_above(wanted: set[str]) -> set[str]:
    """The paths ``wanted`` and those of everything that holds a node there."""
    return {above for path in wanted for above in accumulate(path.split("/"), "{}/{}".format)}


def walk_nodes(doc, wanted: set[str] | None = None) -> list[tuple]:
    """Node tuples (without the composition key columns) of one parsed document.

    With ``wanted``, only nodes at these paths are returned and no branch is entered that cannot lead there.
    """
    leading = None if wanted is None else with_paths_above(wanted)
    rows: list[tuple] = []
    # stack entries: obj, ip, p, parent node ip, archetype id, depth, ancestors,
    # event ip, event time, entered through events, origin of the holder
    stack = [(doc, "/", "/", None, None, 0, (), None, None, False, None)]
    while stack:
        obj, ip, p, parent_ip, arch, depth, ancestors, ev_ip, ev_time, is_event, origin = stack.pop()
        an = obj.get("archetype_node_id")
        is_node = isinstance(an, str)
        if is_event:
            ev_ip = ip
            ev_time = _str(_value_member(obj, "time"))
        if is_node and an.startswith("openEHR-"):
            arch = an
        if is_node and (wanted is None or p in wanted):
            value = obj.get("value")
            has_value = isinstance(value, dict)
            if has_value:
                code = value.get("defining_code")
                code = code if isinstance(code, dict) else {}
                term = code.get("terminology_id")
                rows.append((
                    ip, p, parent_ip, arch, an, _str(obj.get("_type")), depth, list(ancestors),
                    ev_ip, ev_time, is_event, origin if is_event else None, True,
                    _str(value.get("_type")), _number(value.get("magnitude")), _str(value.get("units")),
                    _integer(value.get("precision")), _str(value.get("value")),
                    _str(term.get("value")) if isinstance(term, dict) else None, _str(code.get("code_string")),
                ))
            else:
                rows.append((
                    ip, p, parent_ip, arch, an, _str(obj.get("_type")), depth, list(ancestors),
                    ev_ip, ev_time, is_event, origin if is_event else None, False,
                    None, None, None, None, None, None, None,
                ))
        if is_node:
            child_parent, child_depth, child_anc = ip, depth + 1, ancestors + (an,)
        else:
            child_parent, child_depth, child_anc = parent_ip, depth, ancestors
        holder_origin = _str(_value_member(obj, "origin"))
        for child, cip, cp, member in reversed(_children(obj, ip, p)):
            if leading is not None and cp not in leading:
                continue
            stack.append((
                child, cip, cp, child_parent, arch, child_depth, child_anc,
                ev_ip, ev_time, member == "events[]", holder_origin,
            ))
    return rows


def walk_times(doc) -> list[tuple]:
    """(instance_path, raw) for date-time objects and time-like members of one document."""
    rows = []
    stack = [(doc, "/", "/", None)]
    while stack:
        obj, ip, p, member = stack.pop()
        if obj.get("_type") == "DV_DATE_TIME" or (member in TIME_MEMBERS):
            rows.append((ip, _str(obj.get("value"))))
        for child, cip, cp, m in _children(obj, ip, p):
            stack.append((child, cip, cp, m))
    return rows


def walk_containers(doc, wanted: set[str]) -> list[tuple]:
    """(instance_path, path, size, node ids, repeated) of the arrays at the paths ``wanted`` that nodes hold.

    ``instance_path`` is the holding node's. ``repeated`` tells whether two members are equal as JSON values.
    """
    rows, stack = [], [(doc, "/", "/")]
    while stack:
        obj, ip, p = stack.pop()
        base = "" if p == "/" else p
        if isinstance(obj.get("archetype_node_id"), str):
            for key, val in obj.items():
                if isinstance(val, list) and f"{base}/{key}" in wanted:
                    ids = [_str(x.get("archetype_node_id")) if isinstance(x, dict) else None for x in val]
                    distinct = {json.dumps(x, sort_keys=True) for x in val}
                    rows.append((ip, f"{base}/{key}", len(val), ids, len(distinct) < len(val)))
        for child, cip, cp, _ in _children(obj, ip, p):
            if any(leads_to(cp, w) for w in wanted):
                stack.append((child, cip, cp))
    return rows


def number(text: str):
    """A JSON number with a point or exponent; whole ones become integers, so that 1.0 equals 1."""
    x = float(text)
    return int(x) if x.is_integer() else x


def parse_composition(body, parse_float=None):
    """The parsed document when the body is a JSON object of ``_type`` COMPOSITION, else None."""
    if not isinstance(body, str):
        return None
    try:
        doc = json.loads(body, parse_float=parse_float)
    except ValueError:
        return None
    if isinstance(doc, dict) and doc.get("_type") == "COMPOSITION":
        return doc
    return None


DOCUMENTS_AT_ONCE = 100  # taken out of an Arrow batch together
ROWS_AT_ONCE = 5_000  # handed on together; each takes some kilobytes until then

_ARROW_TYPES = {
    "string": pa.string(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string()),
}


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches``, of which only a few at a time are Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, DOCUMENTS_AT_ONCE).columns))


def _batches(rows: Iterator[tuple], columns: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of at most ``ROWS_AT_ONCE``; a number that is NaN becomes null."""
    names = [name for name, _ in columns]
    while part := list(islice(rows, ROWS_AT_ONCE)):
        arrays = [pa.array(values, _ARROW_TYPES[kind], from_pandas=True) for values, (_, kind) in zip(zip(*part), columns)]
        yield pa.RecordBatch.from_arrays(arrays, names)


def nodes_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (uid, ehr_id, template_id, body) batches to node batches."""
    parsed = ((keys, parse_composition(body)) for *keys, body in _documents(batches))
    return _batches(((*keys, *row) for keys, doc in parsed if doc is not None for row in walk_nodes(doc)), NODE_COLUMNS)


def wanted_nodes_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (uid, ehr_id, template_id, body, wanted) batches to the nodes at the wanted paths."""
    parsed = ((keys, parse_composition(body), set(wanted)) for *keys, body, wanted in _documents(batches))
    return _batches(((*keys, *row) for keys, doc, wanted in parsed if doc is not None for row in walk_nodes(doc, wanted)), NODE_COLUMNS)


def times_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (uid, body) batches to (uid, instance_path, raw) batches."""
    parsed = ((uid, parse_composition(body)) for uid, body in _documents(batches))
    return _batches(((uid, *row) for uid, doc in parsed if doc is not None for row in walk_times(doc)), TIME_COLUMNS)


def containers_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (uid, template_id, body, wanted) batches to the arrays at the wanted paths."""
    parsed = ((uid, template_id, parse_composition(body, number), wanted) for uid, template_id, body, wanted in _documents(batches))
    return _batches((
        (uid, template_id, *row) for uid, template_id, doc, wanted in parsed if doc is not None for row in walk_containers(doc, set(wanted))
    ), CONTAINER_COLUMNS)
