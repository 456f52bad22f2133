"""A bulk export in a bounded number of folders, with a manifest of what each patient has in them."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MANIFEST = "ehr_id string, bucket int, compositions bigint, bytes bigint, digest string"


def bucket_of(ehr_id: str, buckets: int) -> Column:
    """The folder of a patient: the same in every run, whoever else is exported."""
    return F.pmod(F.xxhash64(ehr_id), F.lit(buckets)).cast("int")


def write_archive(documents: DataFrame, target: str, buckets: int) -> None:
    """Write the original text of each of ``documents`` (ehr_id, uid, body) once, in folders by bucket.

    Rows are dealt by ranges of bucket and patient, so a folder holds few files, a patient's records lie in one or two
    of them, and a patient with very many records is spread over several tasks.
    """
    rows = documents.select("ehr_id", "uid", "body", bucket_of("ehr_id", buckets).alias("bucket"))
    order = ["bucket", "ehr_id", "uid"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("bucket").parquet(target)


def archive_manifest(archive: DataFrame) -> DataFrame:
    """One row per patient of a written archive: bucket, texts, their UTF-8 bytes and a digest of all of them.

    The digest is the SHA-256 of the sorted SHA-256 digests of the texts, in hexadecimal. It is fed row by row from
    sorted partitions, so a patient with any number of records needs no more memory than others.
    """
    texts = archive.select("ehr_id", F.col("bucket").cast("int").alias("bucket"), F.octet_length("body").cast("bigint").alias("bytes"), F.sha2("body", 256).alias("digest"))

    def summarize(batches):
        patient, whole = None, None
        for batch in batches:
            done = []
            for (ehr_id, bucket), rows in batch.groupby(["ehr_id", "bucket"], sort=False):
                if patient is None or patient[0] != ehr_id:
                    if patient:
                        done.append((*patient, whole.hexdigest()))
                    patient, whole = [ehr_id, bucket, 0, 0], hashlib.sha256()
                patient[2] += len(rows)
                patient[3] += int(rows["bytes"].sum())
                whole.update("".join(rows["digest"]).encode())
            yield pd.DataFrame(done, columns=["ehr_id", "bucket", "compositions", "bytes", "digest"])
        if patient:
            yield pd.DataFrame([(*patient, whole.hexdigest())], columns=["ehr_id", "bucket", "compositions", "bytes", "digest"])

    return texts.repartition("ehr_id").sortWithinPartitions("ehr_id", "digest").mapInPandas(summarize, MANIFEST)
