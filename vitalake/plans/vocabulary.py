"""Vocabulary jobs: parsing, loading, lookups, hierarchy and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import vocabulary_ops as VO
from vitalake.operators.records import RecordSet
from vitalake.runtime import scratch_path
from vitalake.sources import vocabulary as SV
from vitalake.sources.landing import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def vocabulary_of(spark: SparkSession, root: str) -> SV.Vocabulary:
    return SV.Vocabulary.from_lines(_lines(spark, root))


def read_concepts(spark: SparkSession, root: str) -> DataFrame:
    return SV.read_vocabulary(_lines(spark, root), "concept")


def read_concept_synonyms(spark: SparkSession, root: str) -> DataFrame:
    return SV.read_vocabulary(_lines(spark, root), "concept_synonym")


def read_drug_strength(spark: SparkSession, root: str) -> DataFrame:
    return SV.read_vocabulary(_lines(spark, root), "drug_strength")


def load_vocabulary(spark: SparkSession, root: str, target: str | None = None, force: bool = False) -> DataFrame:
    """Load into ``target`` (a fresh folder of the shared directory when not given)."""
    return SV.load_vocabulary(_lines(spark, root), target or scratch_path(spark, "vocabulary"), force)


def lookup_concepts(spark: SparkSession, root: str) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    return VO.lookup_concepts(rs.elements, rs.current, vocabulary_of(spark, root)["concept"])


def map_to_standard(spark: SparkSession, root: str) -> DataFrame:
    rs = RecordSet.from_root(spark, root)
    v = vocabulary_of(spark, root)
    sources = VO.lookup_concepts(rs.elements, rs.current, v["concept"]).select(F.col("concept_id").alias("source_concept_id"))
    return VO.map_to_standard(sources, v["concept_relationship"], v["concept"])


def expand_descendants(spark: SparkSession, root: str, seeds: list[int] | None = None) -> DataFrame:
    v = vocabulary_of(spark, root)
    if seeds is None:
        s = VO.default_condition_seeds(v["concept"])
    else:
        s = spark.createDataFrame([(int(x),) for x in seeds], "seed_concept_id bigint")
    return VO.expand_descendants(s, v["concept_ancestor"])


def synonym_index(spark: SparkSession, root: str) -> DataFrame:
    v = vocabulary_of(spark, root)
    return VO.synonym_index(v["concept_synonym"], v["concept"])


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    return VO.find_orphans(vocabulary_of(spark, root))


def find_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return VO.find_duplicate_keys(vocabulary_of(spark, root))


def rebuild_concept_ancestor(spark: SparkSession, root: str) -> DataFrame:
    return VO.rebuild_concept_ancestor(vocabulary_of(spark, root))
