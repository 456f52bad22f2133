"""Vocabulary hierarchy operators on a small hand-built graph, against brute force."""

from vitalake.operators.vocabulary_ops import expand_descendants, rebuild_concept_ancestor
from vitalake.sources.vocabulary import Vocabulary

# A diamond with a long and a short path (1 -> 2 -> 3 -> 5 and 1 -> 4 -> 5),
# an invalid edge (6 -> 1), a non-standard concept (7) and an isolated one (8).
CONCEPTS = [(1, "S"), (2, "S"), (3, "S"), (4, "S"), (5, "S"), (6, "S"), (7, None), (8, "S")]
IS_A = [  # (child, parent, invalid_reason)
    (2, 1, None), (3, 2, None), (5, 3, None), (4, 1, None), (5, 4, None),
    (1, 6, "D"), (7, 5, None), (5, 4, None),
]


def _vocab(spark, shipped):
    concept = spark.createDataFrame(CONCEPTS, "concept_id long, standard_concept string")
    rel = spark.createDataFrame(
        [(c, p, "Is a", r) for c, p, r in IS_A], "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"
    )
    ancestor = spark.createDataFrame(
        shipped, "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int, max_levels_of_separation int"
    )
    return Vocabulary({"concept": concept, "concept_relationship": rel, "concept_ancestor": ancestor})


def _brute_closure():
    std = {c for c, s in CONCEPTS if s == "S"}
    parents = {}
    for c, p, r in set(IS_A):
        if r is None and c in std and p in std:
            parents.setdefault(c, set()).add(p)
    out = {}

    def walk(start, node, depth):
        for p in parents.get(node, ()):
            lo, hi = out.get((p, start), (depth + 1, depth + 1))
            out[(p, start)] = (min(lo, depth + 1), max(hi, depth + 1))
            walk(start, p, depth + 1)

    for c in std:
        out[(c, c)] = (0, 0)
        walk(c, c, 0)
    return out


def test_rebuild_concept_ancestor_matches_brute_force(spark):
    expected = _brute_closure()
    # Ship a table that agrees on one pair, disagrees on another and has one extra pair.
    shipped = [(1, 5, 2, 3), (1, 3, 1, 1), (8, 1, 1, 1)]
    rows = rebuild_concept_ancestor(_vocab(spark, shipped)).collect()
    got = {(r.ancestor_concept_id, r.descendant_concept_id): r for r in rows}
    closure = {k: (r.min_levels, r.max_levels) for k, r in got.items() if r.in_closure}
    assert closure == expected
    assert got[(1, 5)].in_shipped is True
    assert got[(1, 3)].in_shipped is False
    assert got[(8, 1)].in_closure is False and got[(8, 1)].in_shipped is True
    assert got[(2, 2)].in_shipped is False


def test_expand_descendants_takes_min_levels(spark):
    shipped = [(1, 1, 0, 0), (1, 5, 2, 3), (1, 5, 4, 4), (4, 5, 1, 1), (2, 3, 1, 1)]
    seeds = spark.createDataFrame([(1,), (1,), (4,), (9,)], "seed_concept_id long")
    got = {(r.seed_concept_id, r.descendant_concept_id): r.min_levels
           for r in expand_descendants(seeds, _vocab(spark, shipped)["concept_ancestor"]).collect()}
    assert got == {(1, 1): 0, (1, 5): 2, (4, 5): 1}
