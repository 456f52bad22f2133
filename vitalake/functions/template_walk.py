"""Executor-side walk of operational template XML into constraint, term and binding rows.

Templates are few and small (a catalogue, not data), but their constraint
tree is recursive, so each document is walked with the standard-library XML
parser inside ``mapInPandas``. Paths are built exactly like record paths:
``/`` + attribute name, then ``[node_id]`` (or the archetype id for an
archetype root), so template rows join record nodes on ``(template_id, path)``.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd

NS = "{http://schemas.openehr.org/v1}"
XSI_TYPE = "{http://www.w3.org/2001/XMLSchema-instance}type"

CONSTRAINT_COLUMNS = [
    ("template_id", "string"), ("path", "string"), ("parent_path", "string"), ("rm_type", "string"),
    ("is_slot", "boolean"), ("occ_lower", "int"), ("occ_upper", "int"), ("exist_lower", "int"),
    ("exist_upper", "int"), ("value_type", "string"), ("terminology", "string"), ("codes", "array<string>"),
    ("assumed_code", "string"), ("slot_pattern", "string"), ("offset_lower_s", "double"), ("offset_upper_s", "double"),
]
QUANTITY_COLUMNS = [
    ("template_id", "string"), ("path", "string"), ("units", "string"), ("mag_lower", "double"),
    ("mag_upper", "double"), ("lower_included", "boolean"), ("upper_included", "boolean"), ("precision_upper", "int"),
]
TERM_COLUMNS = [
    ("template_id", "string"), ("archetype_id", "string"), ("code", "string"), ("label", "string"), ("description", "string"),
]
BINDING_COLUMNS = [
    ("template_id", "string"), ("archetype_id", "string"), ("code", "string"), ("binding_terminology", "string"),
    ("terminology", "string"), ("external_code", "string"),
]
CARDINALITY_COLUMNS = [
    ("template_id", "string"), ("path", "string"), ("lower", "int"), ("upper", "int"), ("is_ordered", "boolean"),
    ("is_unique", "boolean"), ("listed", "array<string>"),
]
HEADER_COLUMNS = [("template_id", "string"), ("uploaded_at", "timestamp"), ("concept", "string"), ("root_archetype_id", "string")]


def schema(columns) -> str:
    return ", ".join(f"{n} {t}" for n, t in columns)


def _child(e, name):
    return e.find(NS + name) if e is not None else None


def _text(e, name=None):
    x = _child(e, name) if name else e
    if x is None or x.text is None:
        return None
    return x.text.strip()


def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def _int(s):
    f = _num(s)
    return int(f) if f is not None and f.is_integer() else None


def _bool(s, default=None):
    if s is None:
        return default
    return s.strip().lower() == "true"


_DURATION = re.compile(r"^(-)?P(?:(\d+(?:\.\d+)?)D)?(?:T(?:(\d+(?:\.\d+)?)H)?(?:(\d+(?:\.\d+)?)M)?(?:(\d+(?:\.\d+)?)S)?)?$")


def _seconds(s):
    if s is None:
        return None
    n = _num(s)
    if n is not None:
        return n
    m = _DURATION.match(s.strip().upper())
    if not m or s.strip().upper() in ("P", "PT"):
        return None
    d, h, mi, sec = (float(x) if x else 0.0 for x in m.groups()[1:])
    total = d * 86400 + h * 3600 + mi * 60 + sec
    return -total if m.group(1) else total


def _interval(e):
    """(lower, upper) of an interval element; an unbounded side is None."""
    if e is None:
        return None, None
    lo = None if _bool(_text(e, "lower_unbounded"), False) else _text(e, "lower")
    hi = None if _bool(_text(e, "upper_unbounded"), False) else _text(e, "upper")
    return lo, hi


def _whole_interval(e):
    """(smallest, largest) whole number in an interval element; an unbounded side is None."""
    lo, hi = (_int(x) for x in _interval(e))
    if lo is not None and not _bool(_text(e, "lower_included"), True):
        lo += 1
    if hi is not None and not _bool(_text(e, "upper_included"), True):
        hi -= 1
    return lo, hi


def _member_id(obj):
    """The node id by which records name an object: an archetype root's is its archetype id."""
    own = _text(_child(obj, "archetype_id"), "value") if obj.get(XSI_TYPE) == "C_ARCHETYPE_ROOT" else None
    return own or _text(obj, "node_id") or ""


def _code_phrase(obj):
    """The C_CODE_PHRASE constraint below a node's value (or directly given), if any."""
    if obj is None:
        return None
    if obj.get(XSI_TYPE) == "C_CODE_PHRASE":
        return obj
    for attr in obj.findall(NS + "attributes"):
        if _text(attr, "rm_attribute_name") == "defining_code":
            for ch in attr.findall(NS + "children"):
                if ch.get(XSI_TYPE) == "C_CODE_PHRASE":
                    return ch
    return None


def _value_child(obj, attr_name="value"):
    for attr in obj.findall(NS + "attributes"):
        if _text(attr, "rm_attribute_name") == attr_name:
            return attr.findall(NS + "children")
    return []


def parse_template(xml_text):
    try:
        return ET.fromstring(xml_text)
    except (ET.ParseError, TypeError, ValueError):
        return None


def template_header(root):
    if root is None:
        return None, None
    concept = _text(root, "concept")
    definition = _child(root, "definition")
    arch = _text(_child(definition, "archetype_id"), "value") if definition is not None else None
    return concept, arch


def walk_template(template_id, root):
    """(constraints, quantities, terms, bindings, cardinalities) row lists of one parsed template."""
    cons, quants, terms, binds, cards = [], [], [], [], {}
    definition = _child(root, "definition")
    if definition is None:
        return cons, quants, terms, binds, []
    # stack: element, path, parent row path, existence of the holding attribute, archetype id
    stack = [(definition, "/", None, (None, None), _text(_child(definition, "archetype_id"), "value"), True)]
    while stack:
        obj, path, parent_path, existence, archetype, is_root = stack.pop()
        node_id = _text(obj, "node_id") or ""
        kind = obj.get(XSI_TYPE)
        if kind == "C_ARCHETYPE_ROOT" or is_root:
            own = _text(_child(obj, "archetype_id"), "value")
            archetype = own or archetype
            for td in obj.findall(NS + "term_definitions"):
                label = desc = None
                for it in td.findall(NS + "items"):
                    if it.get("id") == "text":
                        label = (it.text or "").strip()
                    elif it.get("id") == "description":
                        desc = (it.text or "").strip()
                terms.append((template_id, archetype, td.get("code"), label, desc))
            for tb in obj.findall(NS + "term_bindings"):
                for it in tb.findall(NS + "items"):
                    val = _child(it, "value")
                    binds.append((
                        template_id, archetype, (it.get("code") or "").strip(), (tb.get("terminology") or "").strip(),
                        _text(_child(val, "terminology_id"), "value"), _text(val, "code_string"),
                    ))
        is_row = bool(node_id) or is_root
        if is_row:
            occ_lo, occ_hi = _interval(_child(obj, "occurrences"))
            value_children = _value_child(obj, "value")
            value_type = _text(value_children[0], "rm_type_name") if value_children else None
            phrase = None
            if is_root:
                cat = _value_child(obj, "category")
                phrase = _code_phrase(cat[0]) if cat else None
            elif value_children:
                phrase = _code_phrase(value_children[0])
            terminology = codes = assumed = None
            if phrase is not None:
                terminology = _text(_child(phrase, "terminology_id"), "value")
                codes = [(c.text or "").strip() for c in phrase.findall(NS + "code_list")]
                assumed = _text(_child(phrase, "assumed_value"), "code_string")
            pattern = None
            if kind == "ARCHETYPE_SLOT":
                pats = obj.findall(f".//{NS}includes//{NS}pattern")
                pattern = (pats[0].text or "").strip() if pats else None
            off_lo = off_hi = None
            for off in _value_child(obj, "offset"):
                rng = off.find(f"{NS}item/{NS}range/{NS}range")
                if rng is None:
                    rng = off.find(f"{NS}item/{NS}range")
                lo, hi = _interval(rng)
                off_lo, off_hi = _seconds(lo), _seconds(hi)
            cons.append((
                template_id, path, parent_path, _text(obj, "rm_type_name"), kind == "ARCHETYPE_SLOT",
                _int(occ_lo), _int(occ_hi), _int(existence[0]), _int(existence[1]), value_type,
                terminology, codes, assumed, pattern, off_lo, off_hi,
            ))
            for vc in value_children:
                if vc.get(XSI_TYPE) == "C_DV_QUANTITY":
                    for item in vc.findall(NS + "list"):
                        mag = _child(item, "magnitude")
                        lo, hi = _interval(mag)
                        lo_inc = True if lo is None else _bool(_text(mag, "lower_included"), True)
                        hi_inc = True if hi is None else _bool(_text(mag, "upper_included"), True)
                        _, p_hi = _interval(_child(item, "precision"))
                        quants.append((template_id, path, _text(item, "units"), _num(lo), _num(hi), lo_inc, hi_inc, _int(p_hi)))
        row_path = path if is_row else parent_path
        base = "" if path == "/" else path
        for attr in reversed(obj.findall(NS + "attributes")):
            name = _text(attr, "rm_attribute_name")
            ex = _interval(_child(attr, "existence"))
            children = attr.findall(NS + "children")
            cardinality = _child(attr, "cardinality")
            if is_row and cardinality is not None:
                cards.setdefault(f"{base}/{name}", (
                    *_whole_interval(_child(cardinality, "interval")), _bool(_text(cardinality, "is_ordered"), False),
                    _bool(_text(cardinality, "is_unique"), False), [i for i in map(_member_id, children) if i],
                ))
            for ch in reversed(children):
                ch_id = _member_id(ch)
                step = f"/{name}[{ch_id}]" if ch_id else f"/{name}"
                stack.append((ch, base + step, row_path, ex, archetype, False))
    return cons, quants, terms, binds, [(template_id, path, *card) for path, card in cards.items()]


_KIND_INDEX = {"constraints": 0, "quantities": 1, "terms": 2, "bindings": 3, "cardinalities": 4}
_KIND_COLUMNS = {
    "constraints": CONSTRAINT_COLUMNS, "quantities": QUANTITY_COLUMNS, "terms": TERM_COLUMNS, "bindings": BINDING_COLUMNS,
    "cardinalities": CARDINALITY_COLUMNS,
}


def rows_of_batches(kind: str):
    """A mapInPandas body turning (template_id, opt_xml) batches into rows of one kind."""
    names = [n for n, _ in _KIND_COLUMNS[kind]]
    index = _KIND_INDEX[kind]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for tid, xml_text in zip(pdf["template_id"], pdf["opt_xml"]):
                root = parse_template(xml_text)
                if root is not None:
                    out.extend(walk_template(tid, root)[index])
            frame = pd.DataFrame(out, columns=names)
            for n, t in _KIND_COLUMNS[kind]:
                if t == "int":
                    frame[n] = frame[n].astype("Int32")
                elif t == "double":
                    frame[n] = frame[n].astype("float64")
            yield frame

    return run


def headers_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        concepts, roots = [], []
        for xml_text in pdf["opt_xml"]:
            c, r = template_header(parse_template(xml_text))
            concepts.append(c)
            roots.append(r)
        yield pd.DataFrame({
            "template_id": pdf["template_id"], "uploaded_at": pdf["uploaded_at"], "concept": concepts, "root_archetype_id": roots,
        })
