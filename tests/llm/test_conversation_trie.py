import random
from collections import defaultdict
from hashlib import sha256

import pytest

from vitalake.llm import conversation_trie
from vitalake.llm.conversation_trie import prefix_trie, turn_lists


def brute_force(conversations):
    """Every node of {conv_id: [(role, text), ...]} from its full list of members."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    inner = {node[:-1] for node in members if node}
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
            sum(1 for n in below[node] if len(n) == len(node) + 1), sum(1 for n in below[node] if n not in inner),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
            sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def result(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("shard_turns", [100, 1 << 20])
def test_same_as_listing_all_members(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    random.seed(shard_turns)
    # Made-up turns of a few short texts, so that conversations share beginnings.
    conversations = {c: [(random.choice(["user", ""]), random.choice(["", "hi", "né"])) for _ in range(random.randrange(6))] for c in range(-20, 150)}
    conversations |= {c: conversations[1] + [("user", "the same")] * 3 for c in range(150, 250)}
    conversations[300] = [("user", str(k)) for k in range(700)]
    rows = [(c, k, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    with_turns = {c: turns for c, turns in conversations.items() if turns}
    assert result(prefix_trie(turn_lists(df))) == brute_force(with_turns)
    without = spark.createDataFrame([(c, None) for c in conversations.keys() - with_turns.keys()], "conv_id long, turns array<struct<digest:string,bytes:int>>")
    assert result(prefix_trie(turn_lists(df).unionByName(without))) == brute_force(conversations)


def test_null_turns_come_first_and_rows_without_conversation_are_left_out(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "a"), (2, 0, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = brute_force({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "a")]})
    assert result(prefix_trie(turn_lists(df))) == expected
    assert prefix_trie(turn_lists(df.limit(0))).collect() == []
