"""Records of any template from tables whose columns are mapped to paths."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import document_fold
from vitalake.functions.document_fold import Fold, Template
from vitalake.runtime import ship_module
from vitalake.sources.templates import TemplateSet, register_templates

ship_module(document_fold)


def read_template(templates: TemplateSet, template_id: str) -> Template:
    """What the registered template says about its nodes; a template is small."""

    def rows(df: DataFrame) -> list:
        return df.where(F.col("template_id") == template_id).collect()

    registered = rows(register_templates(templates.docs).where("outcome = 'created'"))
    if not registered:
        raise ValueError(f"the template {template_id} is not registered")
    constraints = {r["path"]: (r["rm_type"], r["value_type"], r["terminology"], r["codes"]) for r in rows(templates.constraints)}
    terms = {(r["archetype_id"], r["code"]): r["label"] for r in rows(templates.terms)}
    lists = {r["path"]: r["listed"] for r in rows(templates.cardinalities)}
    return Template(template_id, registered[0]["root_archetype_id"], constraints, terms, lists)


def build_documents(lines: DataFrame, fold: Fold, report: str, order: Column) -> DataFrame:
    """(report, body, refused): one document for each value of ``report``, its lines taken in ``order``.

    ``refused`` lists the cells that could not be written. A document is one row, so its lines meet in one task.
    """
    names = list(dict.fromkeys(name for name, _ in fold.columns))
    cells = F.struct(order.alias("_order"), *[F.col(c).cast("string").alias(c) for c in names])
    grouped = lines.groupBy(F.col(report).alias("report")).agg(F.sort_array(F.collect_list(cells)).alias("lines"))
    grouped = grouped.select("report", F.transform("lines", lambda x: F.array(*[x[c] for c in names])).alias("lines"))

    def run(batches):
        for pdf in batches:
            made = [fold.write([dict(zip(names, line)) for line in lines]) for lines in pdf["lines"]]
            yield pd.DataFrame({"report": pdf["report"], "body": [json.dumps(d, ensure_ascii=False) for d, _ in made], "refused": [r for _, r in made]})

    return grouped.mapInPandas(run, "report string, body string, refused array<string>")


def read_documents(documents: DataFrame, fold: Fold, *keys: str) -> DataFrame:
    """The mapped cells of each repeated node of ``documents`` as text, with its ``position`` and the columns ``keys``."""
    names = list(dict.fromkeys(name for name, _ in fold.columns))
    fields = [documents.schema[k] for k in keys]

    def run(batches):
        for pdf in batches:
            rows = [(*key, k, *(cells[n] for n in names)) for *key, body in pdf.itertuples(index=False) for k, cells in enumerate(fold.read(json.loads(body)))]
            yield pd.DataFrame(rows, columns=[*keys, "position", *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "position int", *(f"`{n}` string" for n in names)])
    return documents.select(*keys, "body").mapInPandas(run, schema)
