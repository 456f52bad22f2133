import random
from collections import Counter, defaultdict

from vitalake.llm.packing import best_fit, pack, split_sources


def plain_best_fit(sizes, sources, clusters, capacity):
    bins, chosen = [], {}
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fitting = [b for b in bins if b["room"] >= sizes[k] and sources[k] not in b["sources"] and clusters[k] not in b["clusters"]]
        if not fitting:
            fitting = [{"room": capacity, "sources": set(), "clusters": set(), "id": len(bins)}]
            bins += fitting
        b = min(fitting, key=lambda b: (b["room"], b["id"]))
        b["room"] -= sizes[k]
        b["sources"].add(sources[k])
        b["clusters"].add(clusters[k])
        chosen[k] = b["id"]
    return [chosen[k] for k in range(len(sizes))]


def test_same_bins_as_a_search_through_all_bins():
    random.seed(3)
    for capacity in (10, 100, 1000):
        n = 400
        sizes = [random.randint(1, capacity) if random.random() < 0.7 else random.randint(1, capacity // 5) for _ in range(n)]
        sources = [random.choice("aaaabcdefgh") for _ in range(n)]
        clusters = [random.randrange(100) for _ in range(n)]
        assert best_fit(sizes, sources, clusters, capacity) == plain_best_fit(sizes, sources, clusters, capacity)


def test_a_large_source_is_spread_evenly():
    sizes, sources = [10] * 200, ["large"] * 120 + [str(k % 40) for k in range(80)]
    parts = split_sources(sizes, sources, 100)  # needs 20 bins, so parts of at most 10 pieces
    bins = best_fit(sizes, parts, list(range(200)), 100)
    assert len({p for p in parts if p[0] == "large"}) == 12 and all(p == (s, 0) for p, s in zip(parts, sources) if s != "large")
    held = defaultdict(list)
    for k, b in enumerate(bins):
        held[b].append(parts[k])
    assert all(len(set(x)) == len(x) for x in held.values()) and len(held) <= 24


def test_texts_come_back_whole(spark):
    random.seed(4)
    texts = {k: " ".join(random.choices(["été", "b,", "\nc"], k=random.randrange(1, 90))) for k in range(300)}
    texts |= {300: "w" * 50000, 301: " !x y?  ", 302: "longer " * 5000}
    rows = [(k, t, f"s{min(k % 7, 3)}", "x") for k, t in texts.items()] + [(400, None, "s1", "x"), (401, "", "s1", "x"), (402, "...", None, "x"), (403, "no source", None, "x"), (403, "no source", None, "x")]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, source string, texts string"), 64).collect()
    back = defaultdict(list)
    for r in found:
        assert r["n_words"] == sum(r["lengths"]) <= 64
        for piece in zip(r["doc_ids"], r["starts"], r["texts"]):
            back[piece[0]].append(piece[1:])
    twice = Counter(t for _, t in back.pop(403))
    assert twice == {"no source": 2}
    assert {k: "".join(t for _, t in sorted(v)) for k, v in back.items()} == texts
    assert len({r["bin_id"] for r in found}) == len(found)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_same_sequences_whatever_the_order_of_rows(spark):
    df = spark.createDataFrame([(k, "word " * (k % 90 + 1), f"s{k % 7}") for k in range(400)], "doc_id long, text string, source string")
    one, other = (sorted(map(str, pack(d, 100).collect())) for d in (df.repartition(3), df.orderBy(df["doc_id"].desc())))
    assert one == other
