"""Operational templates: registration, and constraint, term and binding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import template_walk as TW
from vitalake.runtime import path_has_data, ship_module

ship_module(TW)


def register_templates(template_docs: DataFrame) -> DataFrame:
    """One row per upload: the first upload of an id is created, every later one a conflict.

    The window is keyed on template_id; a catalogue holds one small group per id.
    """
    heads = template_docs.select("template_id", "uploaded_at", "opt_xml").mapInPandas(
        TW.headers_of_batches, TW.schema(TW.HEADER_COLUMNS)
    )
    w = Window.partitionBy("template_id").orderBy("uploaded_at")
    return heads.withColumn(
        "outcome", F.when(F.row_number().over(w) == 1, "created").otherwise("conflict")
    ).select("template_id", "uploaded_at", "outcome", "concept", "root_archetype_id")


def catalogue(template_docs: DataFrame) -> DataFrame:
    """The created upload per template_id (template_id, uploaded_at, opt_xml)."""
    first = F.min_by(F.struct("uploaded_at", "opt_xml"), F.col("uploaded_at"))
    return template_docs.groupBy("template_id").agg(first.alias("t")).select("template_id", "t.uploaded_at", "t.opt_xml")


def write_catalogue(template_docs: DataFrame, target: str) -> DataFrame:
    """Store created templates; ids already stored are never replaced. Returns the upload report."""
    spark = template_docs.sparkSession
    path = f"{target}/templates"
    new = catalogue(template_docs)
    if path_has_data(spark, path):
        new = new.join(spark.read.parquet(path).select("template_id"), "template_id", "left_anti")
    new.write.mode("append").parquet(path)
    return register_templates(template_docs)


def _rows(template_docs: DataFrame, kind: str) -> DataFrame:
    cols = dict(constraints=TW.CONSTRAINT_COLUMNS, quantities=TW.QUANTITY_COLUMNS, terms=TW.TERM_COLUMNS, bindings=TW.BINDING_COLUMNS, cardinalities=TW.CARDINALITY_COLUMNS)[kind]
    return catalogue(template_docs).select("template_id", "opt_xml").mapInPandas(TW.rows_of_batches(kind), TW.schema(cols))


def template_constraints(template_docs: DataFrame) -> DataFrame:
    return _rows(template_docs, "constraints")


def template_quantity_ranges(template_docs: DataFrame) -> DataFrame:
    return _rows(template_docs, "quantities")


def template_terms(template_docs: DataFrame) -> DataFrame:
    return _rows(template_docs, "terms")


def template_bindings(template_docs: DataFrame) -> DataFrame:
    return _rows(template_docs, "bindings")


def template_cardinalities(template_docs: DataFrame) -> DataFrame:
    """Size, order and uniqueness that templates demand of list attributes, with the node ids that they list there."""
    return _rows(template_docs, "cardinalities")


def template_archetypes(constraints: DataFrame) -> DataFrame:
    """(template_id, archetype_id) of every archetype a template defines (its archetype roots)."""
    last = F.regexp_extract(F.col("path"), r"\[([^\[\]]+)\]$", 1)
    return constraints.where(last.startswith("openEHR-")).select("template_id", last.alias("archetype_id")).distinct()


class TemplateSet:
    """Derived tables of one template upload table, each built once per job."""

    def __init__(self, template_docs: DataFrame):
        self.docs = template_docs

    def _cached(self, name, build):
        key = "_" + name
        if key not in self.__dict__:
            self.__dict__[key] = build()
        return self.__dict__[key]

    @property
    def constraints(self) -> DataFrame:
        return self._cached("constraints", lambda: template_constraints(self.docs))

    @property
    def quantities(self) -> DataFrame:
        return self._cached("quantities", lambda: template_quantity_ranges(self.docs))

    @property
    def terms(self) -> DataFrame:
        return self._cached("terms", lambda: template_terms(self.docs))

    @property
    def bindings(self) -> DataFrame:
        return self._cached("bindings", lambda: template_bindings(self.docs))

    @property
    def cardinalities(self) -> DataFrame:
        return self._cached("cardinalities", lambda: template_cardinalities(self.docs))

    @property
    def archetypes(self) -> DataFrame:
        """Archetypes each template defines: its archetype roots and the definition's own."""
        def build():
            roots = register_templates(self.docs).where("outcome = 'created' AND root_archetype_id IS NOT NULL")
            return template_archetypes(self.constraints).unionByName(
                roots.select("template_id", F.col("root_archetype_id").alias("archetype_id"))
            ).distinct()
        return self._cached("archetypes", build)

