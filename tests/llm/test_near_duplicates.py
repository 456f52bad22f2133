import random
from collections import Counter, defaultdict
from math import log

import numpy as np

from vitalake.llm.near_duplicates import components, near_duplicate_classes, probability_jaccard, signatures

random.seed(5)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(3000)]  # made-up words for these tests


def text(n):
    return random.choices(WORDS, k=n)


def edited(words, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return words


def weights(words):
    n = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))
    return {s: 1 + log(c) / 4 for s, c in n.items()}


def similarity(x, y):
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys())


def test_signature_estimates_the_exact_similarity():
    rng = np.random.default_rng(1)
    code = np.sort(rng.integers(0, 2**63, 300).astype(np.uint64))
    x, y = rng.uniform(0.5, 3, 200), rng.uniform(0.5, 3, 200)
    exact = probability_jaccard(code[:200], x, code[100:], y)
    assert abs(exact - similarity(dict(zip(code[:200].tolist(), x)), dict(zip(code[100:].tolist(), y)))) < 1e-9
    found = signatures(np.repeat([0, 1], 200), np.concatenate([code[:200], code[100:]]), np.concatenate([x, y]), 2, 20000)
    assert abs((found[0] == found[1]).mean() - exact) < 0.02


def test_classes_agree_with_all_pairs(spark):
    docs = []
    for _ in range(25):
        base = text(random.randrange(60, 200))
        docs += [base, *(edited(base, random.randrange(0, 5)) for _ in range(4)), text(80)]
    docs += [["one", "two"], ["one", "two"], ["one", "three"]]
    sets = [weights(d) for d in docs]
    root = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            common = len(sets[a].keys() & sets[b].keys())
            if common and max(similarity(sets[a], sets[b]), common / len(sets[a].keys() | sets[b].keys())) >= 0.8:
                x, y = sorted((root[a], root[b]))
                root = [x if r == y else r for r in root]
    df = spark.createDataFrame([(k, " ".join(d), 7) for k, d in enumerate(docs)], "doc_id long, text string, class_id int")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
    assert found == dict(enumerate(root))


def test_true_pairs_in_a_crowd_on_one_template(spark):
    """Texts that share 87 of 100 shingles with all others, and 91 with one."""
    template = text(87 + 4)
    docs = []
    for k in range(1500):
        both = [f"pair{k}", *text(3)]
        docs += [template + both + text(9), template + both + text(9)]
    shingle_sets = [set(weights(d)) for d in docs[:4]]
    assert len(shingle_sets[0] & shingle_sets[1]) / len(shingle_sets[0] | shingle_sets[1]) >= 0.8
    assert len(shingle_sets[0] & shingle_sets[2]) / len(shingle_sets[0] | shingle_sets[2]) < 0.8
    df = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(df).collect()}
    assert found == {k: k - k % 2 for k in range(len(docs))}


def test_odd_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "***"), (6, "***"), (7, "Hello, world"), (7, "Hello, world"), (8, "hello world!"), (9, "x " * 200000)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = defaultdict(list)
    for r in found:
        classes[r["class_id"]].append(r["doc_id"])
    assert {k: sorted(v) for k, v in classes.items()} == {1: [1], 2: [2], 3: [3, 4], 5: [5, 6], 7: [7, 7, 8], 9: [9]}
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 50)]
    random.shuffle(chain)
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 1 for k in range(2, 50)}
