"""Executor-side removal of direct identifiers from canonical JSON compositions."""

from __future__ import annotations

import hmac
import json
from collections.abc import Iterator

import pandas as pd

RELEASE_SCHEMA = "uid string, ehr_id string, template_id string, body string, parties long, texts_removed long"


def pseudonym(secret: str, kind: str, value: str) -> str:
    """Lower-case hex HMAC-SHA-256 of an identifier, scoped by its kind."""
    return hmac.new(secret.encode(), f"{kind}|{value}".encode("utf-8", "surrogatepass"), "sha256").hexdigest()


def remove_identifiers(doc, secret: str) -> tuple[int, int]:
    """Change ``doc`` in place; returns the number of parties and of free texts changed.

    Identified parties lose their name, and the id that refers to them becomes a pseudonym. Nodes lose a value that is
    free text, as it may name anyone.
    """
    parties = texts = 0
    stack = [doc]
    while stack:
        x = stack.pop()
        if isinstance(x, list):
            stack += x
        if not isinstance(x, dict):
            continue
        if x.get("_type") == "PARTY_IDENTIFIED":
            reference = x.get("external_ref")
            own_id = reference.get("id") if isinstance(reference, dict) else None
            known = isinstance(own_id, dict) and own_id.get("value") is not None
            if known:
                value = own_id["value"]
                own_id["value"] = pseudonym(secret, "party", value if isinstance(value, str) else json.dumps(value))
            parties += known or "name" in x
            x.pop("name", None)
        value = x.get("value")
        if "archetype_node_id" in x and isinstance(value, dict) and value.get("_type") == "DV_TEXT":
            del x["value"]
            texts += 1
        stack += x.values()
    return parties, texts


def released(body: str, secret: str) -> tuple[str, int, int]:
    """The text of one document without direct identifiers, with its counts; only one parsed document is held at a time."""
    doc = json.loads(body)
    counts = remove_identifiers(doc, secret)
    return json.dumps(doc, separators=(",", ":")), *counts


def released_batches(batches: Iterator[pd.DataFrame], secret: str) -> Iterator[pd.DataFrame]:
    """mapInPandas body: (uid, ehr_id, template_id, body) batches with bodies free of direct identifiers."""
    for pdf in batches:
        clean = [released(body, secret) for body in pdf["body"]]
        yield pdf.assign(body=[b for b, _, _ in clean], parties=[p for _, p, _ in clean], texts_removed=[t for _, _, t in clean])
