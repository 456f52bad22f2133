"""Vocabulary operators: concept lookup, standard mapping, hierarchy and audits.

A full vocabulary is large (tens of millions of ancestor rows), so it is never
broadcast or collected whole: record-side codes are reduced to their distinct
values first, and only that reduced side is broadcast after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.times import utc_date
from vitalake.functions.text import fold_case
from vitalake.runtime import shared_dir
from vitalake.sources.vocabulary import VOCABULARY_TABLES, Vocabulary

LOCAL_TERMINOLOGIES = ("local", "openehr")


def used_codes(elements: DataFrame, current: DataFrame) -> DataFrame:
    """Coded uses with the date that decides validity: event time, else value date, else start time."""
    e = elements.where(
        F.col("terminology").isNotNull() & F.col("code").isNotNull() & ~F.col("terminology").isin(*LOCAL_TERMINOLOGIES)
    )
    e = e.join(current.select("uid", "start_time"), "uid", "left")
    when = F.coalesce(F.col("event_time"), F.col("datetime"), F.col("start_time"))
    return e.select("terminology", "code", utc_date(when).alias("use_date"))


def concepts_for(concept: DataFrame, keys: DataFrame, vocab_col: str = "terminology", code_col: str = "code") -> DataFrame:
    """Concept rows whose (vocabulary_id, concept_code) occur in ``keys`` (vocabulary reduced first)."""
    k = keys.select(F.col(vocab_col).alias("vocabulary_id"), F.col(code_col).alias("concept_code")).distinct()
    return concept.join(k, ["vocabulary_id", "concept_code"], "left_semi")


def lookup_concepts(elements: DataFrame, current: DataFrame, concept: DataFrame) -> DataFrame:
    """Each used (terminology, code) with its concept and how many uses fall in its validity.

    Uses are first reduced to counts per (terminology, code, date) and stored
    once in the shared folder: the size check of the key side and the final
    join both read that small table instead of walking the records twice.
    """
    shared_dir(elements.sparkSession)
    uses = used_codes(elements, current).groupBy("terminology", "code", "use_date").agg(F.count("*").alias("n")).checkpoint()
    c = concepts_for(concept, uses).groupBy("vocabulary_id", "concept_code").agg(
        F.min_by(F.struct("concept_id", "standard_concept", "valid_start_date", "valid_end_date"), F.col("concept_id")).alias("c")
    )
    j = uses.join(c, (uses["terminology"] == c["vocabulary_id"]) & (uses["code"] == c["concept_code"]), "left")
    valid = F.col("c").isNotNull() & F.col("use_date").between(F.col("c.valid_start_date"), F.col("c.valid_end_date"))
    return j.groupBy("terminology", "code").agg(
        F.sum("n").alias("elements"),
        F.first("c.concept_id", ignorenulls=True).alias("concept_id"),
        F.first(F.when(F.col("c").isNotNull(), F.coalesce(F.col("c.standard_concept") == "S", F.lit(False))), ignorenulls=True).alias("standard"),
        F.sum(F.when(valid, F.col("n")).otherwise(0)).alias("valid_uses"),
    ).select("terminology", "code", F.col("elements").cast("bigint"), F.col("concept_id").cast("bigint"), "standard",
             F.col("valid_uses").cast("bigint"))


def maps_to_edges(concept_relationship: DataFrame) -> DataFrame:
    return concept_relationship.where((F.col("relationship_id") == "Maps to") & F.col("invalid_reason").isNull()).select(
        F.col("concept_id_1").alias("source_concept_id"), F.col("concept_id_2").alias("standard_concept_id")
    ).distinct()


def map_to_standard(sources: DataFrame, concept_relationship: DataFrame, concept: DataFrame) -> DataFrame:
    """(source, standard target) per valid 'Maps to' edge; no edge gives the source if standard, else 0.

    ``sources`` has ``source_concept_id``. Several targets fan out to several rows.
    """
    src = sources.select("source_concept_id").where(F.col("source_concept_id").isNotNull()).distinct()
    small_src = src
    edges = maps_to_edges(concept_relationship).join(small_src, "source_concept_id", "left_semi")
    mapped = src.join(edges, "source_concept_id", "left")
    std = concept.join(small_src.withColumnRenamed("source_concept_id", "concept_id"), "concept_id", "left_semi").select(
        F.col("concept_id").alias("source_concept_id"), (F.col("standard_concept") == "S").alias("_is_std")
    ).groupBy("source_concept_id").agg(F.max("_is_std").alias("_is_std"))
    j = mapped.join(std, "source_concept_id", "left")
    target = F.coalesce(
        F.col("standard_concept_id"),
        F.when(F.coalesce(F.col("_is_std"), F.lit(False)), F.col("source_concept_id")).otherwise(F.lit(0).cast("bigint")),
    )
    return j.select("source_concept_id", target.cast("bigint").alias("standard_concept_id")).distinct()


def default_condition_seeds(concept: DataFrame) -> DataFrame:
    return concept.where((F.col("vocabulary_id") == "STDCOND") & F.col("concept_code").endswith("00000")).select(
        F.col("concept_id").alias("seed_concept_id")
    ).distinct()


def expand_descendants(seeds: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """All (seed, descendant) pairs of the precomputed ancestor table, seeds joined as the small side."""
    s = seeds.select("seed_concept_id").distinct()
    a = concept_ancestor.select(
        F.col("ancestor_concept_id").alias("seed_concept_id"), "descendant_concept_id", "min_levels_of_separation"
    )
    return a.join(s, "seed_concept_id").groupBy("seed_concept_id", "descendant_concept_id").agg(
        F.min("min_levels_of_separation").cast("int").alias("min_levels")
    )


def name_key(c: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, case-folded name."""
    return fold_case(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def synonym_index(concept_synonym: DataFrame, concept: DataFrame) -> DataFrame:
    names = concept_synonym.select("concept_id", F.col("concept_synonym_name").alias("name"), "language_concept_id").unionByName(
        concept.select("concept_id", F.col("concept_name").alias("name"), F.lit(None).cast("bigint").alias("language_concept_id"))
    )
    keyed = names.where(F.col("concept_id").isNotNull() & F.col("name").isNotNull()).select(
        name_key(F.col("name")).alias("name_key"), "language_concept_id", "concept_id"
    ).distinct()
    per = keyed.groupBy("name_key", "language_concept_id").agg(F.count_distinct("concept_id").alias("concepts_for_name")).select(
        F.col("name_key").alias("_k"), F.col("language_concept_id").alias("_l"), "concepts_for_name"
    )
    j = keyed.join(per, (F.col("name_key") == F.col("_k")) & F.col("language_concept_id").eqNullSafe(F.col("_l")))
    return j.select("name_key", "language_concept_id", "concept_id", "concepts_for_name", (F.col("concepts_for_name") > 1).alias("ambiguous"))


def quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` to twelve places, however small; null if the denominator is null or 0.

    Spark's own quotient of wide decimals keeps six places. Here both become whole numbers first, and the remainder is
    divided again for the places behind the point.
    """
    n, d = ((c.try_cast("decimal(26,12)") * F.lit(10**12).cast("decimal(13,0)")).cast("decimal(26,0)") for c in (numerator, F.nullif(denominator, F.lit(0))))
    rest = F.try_multiply(n % d, F.lit(2 * 10**12).cast("decimal(13,0)"))
    places = F.floor(F.try_divide(rest + d, d * 2)).cast("decimal(14,0)") * F.lit("0.000000000001").cast("decimal(12,12)")
    return ((n - n % d) / d).cast("decimal(37,12)") + places.cast("decimal(37,12)")


def drug_ingredients(exposures: DataFrame, drug_strength: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each exposure expanded to the ingredient strengths valid on its start date.

    ``carry`` names exposure columns kept on every output row, so callers need
    no second pass over the exposures to join them back.
    """
    e = exposures.where(F.col("drug_concept_id") != 0).select(
        "drug_exposure_id", "drug_concept_id", utc_date(F.col("drug_exposure_start_datetime")).alias("start_date"), *carry
    )
    ds = drug_strength.select(
        F.col("drug_concept_id"), "ingredient_concept_id", "amount_value", "amount_unit_concept_id", "numerator_value",
        "numerator_unit_concept_id", "denominator_value", "valid_start_date", "valid_end_date",
    )
    j = e.join(ds, "drug_concept_id").where(F.col("start_date").between(F.col("valid_start_date"), F.col("valid_end_date")))
    ratio = quotient(F.col("numerator_value"), F.col("denominator_value"))
    strength = F.coalesce(F.col("amount_value"), ratio).cast("decimal(38,12)")
    unit = F.coalesce(F.col("amount_unit_concept_id"), F.col("numerator_unit_concept_id"))
    out = j.select(
        "drug_exposure_id", "drug_concept_id", "ingredient_concept_id", strength.alias("strength"), unit.alias("unit_concept_id"), *carry
    )
    return out.dropDuplicates(["drug_exposure_id", "ingredient_concept_id"])


# --- audits -----------------------------------------------------------------

FOREIGN_KEYS = [
    ("concept", "vocabulary_id", "vocabulary", "vocabulary_id"),
    ("concept", "domain_id", "domain", "domain_id"),
    ("concept", "concept_class_id", "concept_class", "concept_class_id"),
    ("concept_relationship", "concept_id_1", "concept", "concept_id"),
    ("concept_relationship", "concept_id_2", "concept", "concept_id"),
    ("concept_relationship", "relationship_id", "relationship", "relationship_id"),
    ("concept_ancestor", "ancestor_concept_id", "concept", "concept_id"),
    ("concept_ancestor", "descendant_concept_id", "concept", "concept_id"),
    ("concept_synonym", "concept_id", "concept", "concept_id"),
    ("concept_synonym", "language_concept_id", "concept", "concept_id"),
    ("drug_strength", "drug_concept_id", "concept", "concept_id"),
    ("drug_strength", "ingredient_concept_id", "concept", "concept_id"),
    ("drug_strength", "amount_unit_concept_id", "concept", "concept_id"),
    ("drug_strength", "numerator_unit_concept_id", "concept", "concept_id"),
    ("drug_strength", "denominator_unit_concept_id", "concept", "concept_id"),
]

PRIMARY_KEYS = {
    "concept": ["concept_id"],
    "vocabulary": ["vocabulary_id"],
    "domain": ["domain_id"],
    "concept_class": ["concept_class_id"],
    "relationship": ["relationship_id"],
    "concept_relationship": ["concept_id_1", "concept_id_2", "relationship_id"],
    "concept_ancestor": ["ancestor_concept_id", "descendant_concept_id"],
    "concept_synonym": ["concept_id", "concept_synonym_name", "language_concept_id"],
    "drug_strength": ["drug_concept_id", "ingredient_concept_id"],
}


def find_orphans(vocab: Vocabulary, foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """(table, column, value) of references that match no key; values are pre-aggregated before the anti-join."""
    parts = []
    for table, column, ref_table, ref_col in foreign_keys:
        vals = vocab[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count("*").alias("rows"))
        keys = vocab[ref_table].select(F.col(ref_col).alias("v")).distinct()
        orphans = vals.join(keys, "v", "left_anti")
        parts.append(orphans.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.col("v").cast("string").alias("value"), F.col("rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def find_duplicate_keys(vocab: Vocabulary, keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    parts = []
    for table, cols in keys.items():
        g = vocab[table].groupBy(*cols).agg(F.count("*").alias("occurrences"))
        has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        parts.append(g.where((F.col("occurrences") > 1) | has_null).select(
            F.lit(table).alias("table_name"), key_text.alias("key_text"), F.col("occurrences").cast("bigint"), has_null.alias("has_null")
        ))
    out = reduce(DataFrame.unionByName, parts)
    # Distinct key tuples can render to one text (a NULL and an empty string); add them up.
    return out.groupBy("table_name", "key_text").agg(F.sum("occurrences").cast("bigint").alias("occurrences"), F.max("has_null").alias("has_null"))


def rebuild_concept_ancestor(vocab: Vocabulary) -> DataFrame:
    """Ancestor closure of valid 'Is a' edges between standard concepts, compared with the shipped table.

    Paths are extended one edge per iteration (a frontier of (ancestor,
    descendant, length) triples joined to the edge list on the descendant), so
    min and max levels are exact for any acyclic graph. Each iteration's
    frontier is checkpointed to the shared folder, which keeps the lineage
    short and lets a lost executor recompute from the last checkpoint.
    """
    spark = vocab["concept"].sparkSession
    shared_dir(spark)
    std = vocab["concept"].where(F.col("standard_concept") == "S").select("concept_id").distinct()
    rel = vocab["concept_relationship"].where((F.col("relationship_id") == "Is a") & F.col("invalid_reason").isNull())
    edges = (
        rel.select(F.col("concept_id_1").alias("child"), F.col("concept_id_2").alias("parent"))
        .join(std.withColumnRenamed("concept_id", "child"), "child", "left_semi")
        .join(std.withColumnRenamed("concept_id", "parent"), "parent", "left_semi")
        .distinct()
        .checkpoint()
    )
    # frontier: pairs joined by a path of exactly `length` edges
    frontier = edges.select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant"), F.lit(1).alias("length"))
    frontier = frontier.checkpoint()
    levels = [frontier]
    while True:
        nxt = (
            frontier.join(edges.withColumnRenamed("parent", "descendant"), "descendant")
            .select("ancestor", F.col("child").alias("descendant"), (F.col("length") + 1).alias("length"))
            .distinct()
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        if not nxt.where("ancestor = descendant").isEmpty():
            raise ValueError("the 'Is a' relationships have a cycle, so levels of separation are not defined")
        levels.append(nxt)
        frontier = nxt
    paths = reduce(DataFrame.unionByName, levels)
    closure = paths.groupBy("ancestor", "descendant").agg(F.min("length").alias("min_levels"), F.max("length").alias("max_levels"))
    selfs = std.select(F.col("concept_id").alias("ancestor"), F.col("concept_id").alias("descendant"), F.lit(0).alias("min_levels"), F.lit(0).alias("max_levels"))
    closure = closure.unionByName(selfs).select(
        F.col("ancestor").cast("bigint").alias("ancestor_concept_id"), F.col("descendant").cast("bigint").alias("descendant_concept_id"),
        F.col("min_levels").cast("int"), F.col("max_levels").cast("int"),
    )
    shipped = vocab["concept_ancestor"].groupBy("ancestor_concept_id", "descendant_concept_id").agg(
        F.min("min_levels_of_separation").cast("int").alias("s_min"), F.max("max_levels_of_separation").cast("int").alias("s_max")
    )
    j = closure.join(shipped, ["ancestor_concept_id", "descendant_concept_id"], "full")
    in_closure = F.col("min_levels").isNotNull()
    return j.select(
        "ancestor_concept_id", "descendant_concept_id",
        F.coalesce("min_levels", "s_min").alias("min_levels"), F.coalesce("max_levels", "s_max").alias("max_levels"),
        in_closure.alias("in_closure"),
        F.coalesce((F.col("s_min") == F.col("min_levels")) & (F.col("s_max") == F.col("max_levels")), F.col("s_min").isNotNull() & ~in_closure).alias("in_shipped"),
    )


def format_thousands(c: Column) -> Column:
    """An integer written with a comma every three digits ('1,234,567', '0')."""
    return F.regexp_replace(F.format_number(c, 0), r"\.0*$", "")
