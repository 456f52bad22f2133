"""The prefix trie of conversations: which beginnings they share, and how much text that saves.

Splitter-skeleton:

1. Each conversation becomes a path of turn digests. Sorted by (path, conversation), the paths are cut into shards of
   about equally many turns at splitters drawn from a sample.
2. Only a node on the path of a splitter can have members on both sides of it. These nodes are the skeleton, a small
   trie that is broadcast; every other node lies in one shard.
3. Each shard builds its own part of the trie in sorted order and finishes all nodes but those of the skeleton, for
   which it gives partial aggregates. Reducing these and adding them up the skeleton completes it.

Equal conversations are split between shards by their ids, so any number of copies may exist.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored

SHARD_TURNS = 1 << 20  # turns of one shard: a task holds some 80 bytes for each
SAMPLE = 8  # sampled conversations for each splitter; they only decide where shards are cut
DIGEST = 16  # bytes of one turn in a path
FIRST_ID = -(1 << 63)

NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SHARD_COLUMNS = NODE_COLUMNS + ", parent_number long, number long, ends binary"
NO_ENDS = sha256(b"").hexdigest()


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation in order, each as a digest of role and text and the text's bytes.

    Turns are ordered by ``turn``, null first, and equal ones by digest. A null role or text counts as empty. Rows
    without a conv_id belong to no conversation and are left out; other columns are ignored. Texts are not shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("bytes")).alias("t"))
    in_order = F.sort_array(F.collect_list("t"))
    return turns.groupBy("conv_id").agg(in_order.alias("t")).select("conv_id", F.transform("t", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("turns"))


class Skeleton:
    """The trie of the splitters' paths, its nodes numbered from the root, which is 0."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.cuts = [(path, conv) for path, conv, _ in splitters]
        self.step: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.bytes = [-1], [0], [0]
        for path, _, sizes in splitters:
            at = 0
            for k, size in enumerate(sizes):
                key = (at, path[k * DIGEST : (k + 1) * DIGEST])
                if key not in self.step:
                    self.step[key] = len(self.parent)
                    self.parent.append(at)
                    self.depth.append(k + 1)
                    self.bytes.append(size)
                at = self.step[key]

    def deepest(self, path: bytes) -> int:
        """The last skeleton node on ``path``."""
        at, k = 0, 0
        while (below := self.step.get((at, path[k : k + DIGEST]))) is not None:
            at, k = below, k + DIGEST
        return at


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the beginning."""
    k = 0
    while a[k : k + DIGEST] == b[k : k + DIGEST] and k < min(len(a), len(b)):
        k += DIGEST
    return k // DIGEST


def choose_splitters(sample: list[tuple[bytes, int, list[int]]], shards: int) -> list[tuple[bytes, int, list[int]]]:
    """Up to ``shards - 1`` splitters (path, conv_id, bytes of each turn) from sampled conversations.

    A path is cut after the turn that tells it from the one before it; only between equal conversations does it stay
    whole and the id decide.
    """
    sample, out = sorted(sample), []
    for at in sorted({len(sample) * k // shards for k in range(1, shards)} - {0}):
        (before, *_), (path, conv, sizes) = sample[at - 1], sample[at]
        turns = len(sizes) if path == before else common_turns(before, path) + 1
        out.append((path[: turns * DIGEST], conv if path == before else FIRST_ID, sizes[:turns]))
    return [(*cut, sizes) for cut, sizes in sorted({(path, conv): sizes for path, conv, sizes in out}.items())]


class ShardTrie:
    """The nodes of one shard; conversations are added in order of path and id.

    ``add`` opens the nodes of a new conversation and closes those that the last one leaves behind; a closed node adds
    its numbers to its parent, which is another node of the shard or one of the skeleton.
    """

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        names = ("low", "depth", "parent", "convs", "children", "leaves", "saved", "bytes")
        self.node = {name: array("q") for name in names}
        self.ends_of: dict[int, str] = {}
        self.open: list[int] = []  # nodes of the current path below the skeleton
        self.path, self.at, self.ends = None, 0, []
        self.partial: dict[int, list] = {}  # skeleton node: smallest member, members, children, leaves, saved, ids that end there

    def add(self, conv: int, path: bytes, sizes: list[int]) -> None:
        if path != self.path:
            at = self.skeleton.deepest(path)
            top = self.skeleton.depth[at]
            shared = max(common_turns(self.path, path) - top, 0) if self.path is not None and at == self.at else 0
            self.close(shared)
            self.path, self.at = path, at
            part = self.partial.setdefault(at, [conv, 0, 0, 0, 0, []])
            for depth in range(top + shared + 1, len(sizes) + 1):
                parent = self.open[-1] if self.open else -1 - at
                if parent < 0:
                    part[2] += 1
                else:
                    self.node["children"][parent] += 1
                self.open.append(len(self.node["low"]))
                for column, value in zip(self.node.values(), (conv, depth, parent, 0, 0, 0, 0, sizes[depth - 1])):
                    column.append(value)
        self.ends.append(conv)
        part = self.partial[self.at]
        part[0], part[1] = min(part[0], conv), part[1] + 1
        if self.open:
            last, node = self.open[-1], self.node
            node["convs"][last] += 1
            node["low"][last] = min(node["low"][last], conv)

    def close(self, keep: int = 0) -> None:
        """End the current conversation's path, and close its open nodes but the first ``keep``."""
        ids, self.ends = ",".join(map(str, self.ends)).encode(), []
        if ids and self.open:
            self.ends_of[self.open[-1]] = sha256(ids).hexdigest()
        elif ids:
            self.partial[self.at][5].append(ids)
        node = self.node
        while len(self.open) > keep:
            k = self.open.pop()
            node["leaves"][k] = node["leaves"][k] or 1
            node["saved"][k] += (node["convs"][k] - 1) * node["bytes"][k]
            above = node["parent"][k]
            if above < 0:
                part = self.partial[-1 - above]
                part[3] += node["leaves"][k]
                part[4] += node["saved"][k]
            else:
                for name in ("convs", "leaves", "saved"):
                    node[name][above] += node[name][k]
                node["low"][above] = min(node["low"][above], node["low"][k])

    def rows(self):
        """Batches of the finished nodes, then of the skeleton's partial aggregates."""
        schema, node = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in SHARD_COLUMNS.split(", ")]), self.node
        for a in range(0, len(node["low"]), 10_000):
            span = range(a, min(a + 10_000, len(node["low"])))
            parents = node["parent"][a : span.stop]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((
                node["low"][a : span.stop], node["depth"][a : span.stop], [node["low"][p] if p >= 0 else None for p in parents], node["convs"][a : span.stop],
                node["children"][a : span.stop], node["leaves"][a : span.stop], node["saved"][a : span.stop], [self.ends_of.get(k, NO_ENDS) for k in span],
                [None if p >= 0 else -1 - p for p in parents], [None] * len(span), [None] * len(span),
            ), schema.types)], schema=schema)
        for number, (low, convs, children, leaves, saved, ends) in self.partial.items():
            values = (low, None, None, convs, children, leaves, saved, None, None, number, b",".join(ends) if ends else None)
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, schema.types)], schema=schema)


def hash_ends(pieces: DataFrame) -> DataFrame:
    """(number, ends_sha256) of skeleton nodes from pieces (number, conv_id, ends), joined in order of the ids.

    A digest can only be computed from beginning to end, so one task reads all pieces of a node, one at a time.
    """

    def run(batches):
        number, digest = None, None
        for batch in batches:
            for n, ends in zip(batch.column("number").to_pylist(), batch.column("ends")):
                if n != number:
                    if number is not None:
                        yield pa.RecordBatch.from_pydict({"number": [number], "ends_sha256": [digest.hexdigest()]})
                    number, digest = n, sha256()
                else:
                    digest.update(b",")
                digest.update(ends.as_py())
        if number is not None:
            yield pa.RecordBatch.from_pydict({"number": [number], "ends_sha256": [digest.hexdigest()]})

    return pieces.repartition("number").sortWithinPartitions("number", "first").select("number", "ends").mapInArrow(run, "number long, ends_sha256 string")


def complete(skeleton: Skeleton, partial: dict[int, tuple], ends: dict[int, str]) -> list[tuple]:
    """Rows (number and node columns) of the skeleton from the reduced aggregates of its nodes."""
    size = len(skeleton.parent)
    low, convs, children, leaves, saved = ([partial.get(k, (None, 0, 0, 0, 0))[i] for k in range(size)] for i in range(5))
    for k in reversed(range(size)):
        leaves[k] = leaves[k] or 1
        saved[k] += (convs[k] - 1) * skeleton.bytes[k]
        above = skeleton.parent[k]
        if above >= 0:
            low[above] = low[k] if low[above] is None else min(low[above], low[k])
            children[above] += 1
            for column in (convs, leaves, saved):
                column[above] += column[k]
    return [
        (k, low[k], skeleton.depth[k], low[skeleton.parent[k]] if k else None, convs[k], children[k], leaves[k], saved[k], ends.get(k, NO_ENDS))
        for k in range(size)
    ]


def prefix_trie(lists: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations (conv_id, turns), which ``turn_lists`` gives.

    A node is known by its smallest member ``conv_id`` and its ``depth`` in turns; the root has depth 0 and no parent.
    ``n_convs`` counts its members, ``n_children`` and ``n_leaves`` the nodes right below it and the childless ones of
    its subtree, ``saved_tokens`` the bytes that need not be stored again in its subtree, and ``ends_sha256`` hashes the
    ids, in numeric order, of members that end there. Conversations without turns, or with null for them, end at the
    root. An empty table has no nodes.

    A conversation must fit one task with about 100 bytes a turn; texts never reach the trie.
    """
    spark = lists.sparkSession
    turns = F.coalesce("turns", F.array().cast(lists.schema["turns"].dataType))
    paths = stored(lists.select("conv_id", F.unhex(F.array_join(turns["digest"], "")).alias("path"), turns["bytes"].alias("sizes")), "conversation-paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0]
    if total is None:
        return spark.createDataFrame([], NODE_COLUMNS)
    shards = max(spark.sparkContext.defaultParallelism, ceil(total / SHARD_TURNS))
    chance = F.pmod(F.xxhash64(F.lit("splitter"), "conv_id"), F.lit(1 << 40)) / (1 << 40)
    sample = paths.where(chance * (total / (SAMPLE * shards)) < F.size("sizes") + 1)
    skeleton = Skeleton(choose_splitters([(bytes(r["path"]), r["conv_id"], r["sizes"]) for r in sample.toLocalIterator()], shards))
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batches):
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(shared.value.cuts, row) for row in rows], pa.int32()))

    def build(batches):
        trie = ShardTrie(shared.value)
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                trie.add(*row)
        trie.close()
        yield from trie.rows()

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<int>, shard int").repartitionById(shards, "shard")
    nodes = stored(dealt.sortWithinPartitions("path", "conv_id").mapInArrow(build, SHARD_COLUMNS), "conversation-nodes")

    parts = nodes.where("number is not null")
    reduced = parts.groupBy("number").agg(F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    ends = hash_ends(parts.where("ends is not null").select("number", F.substring_index(F.decode("ends", "UTF-8"), ",", 1).cast("long").alias("first"), "ends"))
    rows = complete(skeleton, {r[0]: tuple(r)[1:] for r in reduced.collect()}, dict(map(tuple, ends.collect())))
    top = spark.createDataFrame(rows, "number long, " + NODE_COLUMNS)

    names = [c.split()[0] for c in NODE_COLUMNS.split(", ")]
    # A few skeleton nodes stand for each million turns.
    parents = F.broadcast(top.select(F.col("number").alias("parent_number"), F.col("conv_id").alias("_parent")))
    inner = nodes.where("number is null").join(parents, "parent_number", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return inner.select(*names).unionByName(top.select(*names))
