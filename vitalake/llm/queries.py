"""Jobs over the Parquet tables of a corpus folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm.collocations import mine_collocations
from vitalake.llm.decontamination import find_leaks
from vitalake.llm.languages import predict_languages
from vitalake.llm.licenses import scan_licenses
from vitalake.llm.near_duplicates import near_duplicate_classes
from vitalake.llm.packing import pack
from vitalake.llm.personal_data import find_personal_data
from vitalake.llm.quality import select_good
from vitalake.llm.sharding import assign_shards
from vitalake.llm.toxicity import score_toxicity
from vitalake.llm.url_filter import judge_urls
from vitalake.llm.vector_search import nearest_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_hash():
    """A number from each doc_id by which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of one length."""
    return pack(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in documents."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return find_personal_data(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    return predict_languages(table(spark, folder, "documents"), document_hash() % 4 != 2)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good: doc_id, log_ratio and priority."""
    good = table(spark, folder, "labels").where("quality = 1")
    return select_good(table(spark, folder, "documents").select("doc_id", "text"), good).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of a third of them are held out from learning."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), document_hash() % 3 != 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 24, its place there, and its shard among 25."""
    return assign_shards(table(spark, folder, "documents"), 24)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language."""
    return mine_collocations(table(spark, folder, "documents"))
