"""Release of a cohort's records, pressure around first exposures, and the record store as a whole."""

import hashlib
import hmac
import json
import tracemalloc
from datetime import datetime

import pandas as pd

from vitalake.functions import release
from vitalake.functions.release import remove_identifiers
from vitalake.plans import cohorts, exchange, records
from vitalake.plans.store import build_record_store


def keyed(text):
    return hmac.new(b"demo-secret", text.encode(), hashlib.sha256).hexdigest()


def test_identifiers_go_and_everything_else_stays():
    """The persons and notes are made up for the test."""
    nurse = lambda: {"_type": "PARTY_IDENTIFIED", "name": "Ann Example", "external_ref": {"namespace": "staff", "id": {"value": "S1"}}}
    doc = {
        "composer": nurse(), "anonymous": {"_type": "PARTY_IDENTIFIED"}, "self": {"_type": "PARTY_SELF", "name": "kept"},
        "items": [[{"archetype_node_id": "a", "name": {"_type": "DV_TEXT", "value": "Comment"}, "value": {"_type": "DV_TEXT", "value": "Ann said"}, "by": nurse()}],
                  {"archetype_node_id": "b", "value": {"_type": "DV_QUANTITY", "magnitude": 1.5}}, {"value": {"_type": "DV_TEXT", "value": "no node"}}],
    }
    assert remove_identifiers(doc, "demo-secret") == (2, 1)
    hidden = {"_type": "PARTY_IDENTIFIED", "external_ref": {"namespace": "staff", "id": {"value": keyed("party|S1")}}}
    assert doc == {
        "composer": hidden, "anonymous": {"_type": "PARTY_IDENTIFIED"}, "self": {"_type": "PARTY_SELF", "name": "kept"},
        "items": [[{"archetype_node_id": "a", "name": {"_type": "DV_TEXT", "value": "Comment"}, "by": hidden}],
                  {"archetype_node_id": "b", "value": {"_type": "DV_QUANTITY", "magnitude": 1.5}}, {"value": {"_type": "DV_TEXT", "value": "no node"}}],
    }


def test_a_cohort_is_released_whole_or_not_at_all(spark, sf001):
    queryable = {r["ehr_id"] for r in records.select_ehrs(spark, sf001, queryable=True).collect()}
    members = {r["ehr_id"] for r in cohorts.cohort_criterion(spark, sf001).collect()} & queryable
    current = records.latest_versions(spark, sf001).collect()
    found = cohorts.release_cohort_records(spark, sf001, min_hits=len(members)).collect()
    wanted = {(keyed("uid|" + r["uid"]), keyed("ehr|" + r["ehr_id"]), r["template_id"]) for r in current if r["ehr_id"] in members}
    assert members and {tuple(r)[:3] for r in found} == wanted and len(found) == len(wanted)
    assert all(json.loads(r["body"])["_type"] == "COMPOSITION" and '"name":"' not in r["body"] for r in found)
    assert cohorts.release_cohort_records(spark, sf001, min_hits=len(members) + 1).count() == 0


def test_the_store_holds_every_source_once(spark, sf001, tmp_path):
    target = str(tmp_path / "store")
    first, again = ({r["table_name"]: r["rows"] for r in build_record_store(spark, sf001, target).collect()} for _ in range(2))
    assert first == again
    outcomes = [r["outcome"] for r in records.ingest_compositions(spark, sf001).collect()]
    readings = [r["status"] for read in (exchange.device_readings, exchange.fhir_readings) for r in read(spark, sf001).collect()]
    unreadable = spark.read.parquet(f"{target}/ehr_quarantine").count()
    assert first["composition"] == outcomes.count("accepted") + readings.count("ok")
    assert first["quarantine"] == sum(o != "accepted" for o in outcomes) + sum(s != "ok" for s in readings) + unreadable
    assert first["ehr"] == records.ingest_ehr_status(spark, sf001).count() and first["template"] == 6
    assert first["fhir_observation"] == exchange.fhir_export(spark, sf001).count() + readings.count("ok") == spark.read.text(f"{target}/fhir/observations").count()
    assert spark.read.parquet(f"{target}/elements").count() and spark.read.parquet(f"{target}/verdicts").where("NOT valid").count()


def test_release_holds_one_parsed_document_at_a_time():
    body = json.dumps({"_type": "COMPOSITION", "content": [{"n": str(k)} for k in range(500)]})
    batch = pd.DataFrame({"uid": "u", "ehr_id": "e", "template_id": "t", "body": [body] * 300})
    tracemalloc.start()
    rows = sum(len(out) for out in release.released_batches(iter([batch]), "made-up secret"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 300 and peak < 3 * 300 * len(body)
