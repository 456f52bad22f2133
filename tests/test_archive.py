"""The bucketed export and its manifest against the same figures in plain Python."""

import hashlib
import os
from collections import defaultdict

from vitalake.operators.archive import archive_manifest, write_archive
from vitalake.operators.records import RecordSet
from vitalake.plans import exchange


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    texts = defaultdict(list)
    for ehr_id, _, body in rows:
        texts[ehr_id].append(body)
    return {e: (len(t), sum(len(x.encode()) for x in t), sha("".join(sorted(map(sha, t))))) for e, t in texts.items()}


def figures(manifest):
    return {r["ehr_id"]: (r["compositions"], r["bytes"], r["digest"]) for r in manifest.collect()}


def test_texts_come_back_byte_for_byte_from_few_folders(spark, tmp_path):
    odd = ["{}", '{"a": "é\\n"}', "{ }\r\n", "", "{}"]  # made-up texts
    rows = [(f"e{k % 97}" if k % 3 else "hot", f"u{k}", odd[k % 5] + " " * (k % 7)) for k in range(30_000)]
    df = spark.createDataFrame(rows, "ehr_id string, uid string, body string").repartition(5)
    target = str(tmp_path / "texts")
    for _ in range(2):  # a second run replaces the first
        write_archive(df, target, 8)
    stored = spark.read.parquet(target)
    assert sorted(map(tuple, stored.select("ehr_id", "uid", "body").collect())) == sorted(rows)
    assert len([x for x in os.listdir(target) if x.startswith("bucket=")]) <= 8
    assert stored.select("ehr_id", "bucket").distinct().count() == len({r[0] for r in rows})
    assert figures(archive_manifest(stored)) == expected(rows)


def test_every_current_composition_is_archived(spark, sf001, tmp_path):
    documents = RecordSet.from_root(spark, sf001).documents.select("ehr_id", "uid", "body").collect()
    manifest = exchange.export_archive(spark, sf001, str(tmp_path), buckets=4)
    assert figures(manifest) == expected(documents) and len(documents) > 100
    assert {r["bucket"] for r in manifest.collect()} <= set(range(4))


def test_nothing_to_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], "ehr_id string, uid string, body string"), str(tmp_path / "texts"), 4)
    empty = spark.read.schema("ehr_id string, uid string, body string, bucket int").parquet(str(tmp_path / "texts"))
    assert archive_manifest(empty).count() == 0
