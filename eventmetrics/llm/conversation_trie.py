"""Shared beginnings of conversations, found with Z-fast tries.

A conversation is a sequence of turns, and each of its beginnings is named by a running hash. Every task
inserts its conversations, batch by batch, into a trie whose nodes are compacted: one node stands for a
stretch without branches. A node is filed under the hash of one of its beginnings, the one whose length
is divisible by the highest power of two (its handle). The place where a conversation leaves the trie
is then found by a binary search over lengths with a few look-ups. Expanded batches are added up by
Spark, so a beginning that very many conversations share is one row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmetrics.runtime import write_table

SECTION = 512  # turns of a conversation inserted at a time, so that very long ones are no single row
_BATCH = 200_000  # turns held by one trie


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


class _Node:
    __slots__ = ("parent", "extent", "path", "count", "least")

    def __init__(self, parent: _Node | None, extent: int, path: list[bytes]) -> None:
        self.parent, self.extent, self.path = parent, extent, path
        self.count, self.least = 0, None


class ZFastTrie:
    """Compacted trie of sequences, each given as the hashes of all its beginnings, shortest first."""

    def __init__(self) -> None:
        self.root = _Node(None, 0, [])
        self.handles: dict[bytes, _Node] = {}
        self.edges: dict[bytes, _Node] = {}  # by the hash of the first beginning on the way to a node

    def _file(self, node: _Node, parent: _Node) -> None:
        node.parent = parent
        self.edges[node.path[parent.extent]] = node
        self.handles[node.path[two_fattest(parent.extent, node.extent) - 1]] = node

    def locate(self, path: list[bytes]) -> tuple[_Node, _Node | None]:
        """The deepest node that is a beginning of ``path`` as a whole, and the one below it that ``path`` enters."""
        at, low, high = self.root, 0, len(path)
        while low < high:
            middle = two_fattest(low, high)
            node = self.handles.get(path[middle - 1])
            if node is None:
                high = middle - 1
            elif node.extent <= len(path) and node.path[node.extent - 1] == path[node.extent - 1]:
                at, low = node, node.extent
            else:
                return node.parent, node
        return at, self.edges.get(path[at.extent]) if at.extent < len(path) else None

    def insert(self, path: list[bytes], member: int) -> None:
        at, below = self.locate(path)
        if below is not None:  # split it where the path leaves
            low, high = at.extent + 1, min(len(path), below.extent)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if path[middle - 1] == below.path[middle - 1] else (low, middle - 1)
            del self.handles[below.path[two_fattest(at.extent, below.extent) - 1]]
            upper = _Node(at, low, path)
            self._file(upper, at)
            self._file(below, upper)
            at = upper
        if at.extent < len(path):
            leaf = _Node(at, len(path), path)
            self._file(leaf, at)
            at = leaf
        at.count += 1
        at.least = member if at.least is None else min(at.least, member)

    def expand(self) -> Iterator[tuple[list[bytes], int, int, int]]:
        """For each node (path, length, members, smallest member) of all beginnings on its stretch."""
        for node in sorted(self.edges.values(), key=lambda n: -n.extent):
            for length in range(node.parent.extent + 1, node.extent + 1):
                yield node.path, length, node.count, node.least
            if node.parent is not self.root:
                node.parent.count += node.count
                node.parent.least = node.least if node.parent.least is None else min(node.parent.least, node.least)


def _shared_beginnings(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, members, conv_id) of each batch of conversation sections."""
    def expanded(trie: ZFastTrie) -> pd.DataFrame:
        rows = [(path[length - 1], members, least) for path, length, members, least in trie.expand()]
        return pd.DataFrame(rows, columns=["node", "members", "conv_id"])

    trie, held = ZFastTrie(), 0
    for frame in frames:
        for member, path in zip(frame["conv_id"].tolist(), frame["path"]):
            trie.insert(list(path), member)
            held += len(path)
            if held >= _BATCH:
                yield expanded(trie)
                trie, held = ZFastTrie(), 0
    yield expanded(trie)


def _beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, depth, node, bytes, last): every beginning of every conversation, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = [F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)]
    own = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("kind"), "turn", *content, F.octet_length(text).cast("long").alias("bytes"))
    start = ids.select("conv_id", *[F.lit(v).cast(own.schema[c].dataType).alias(c) for c, v in (("kind", 0), ("turn", None), ("h1", 0), ("h2", 0), ("bytes", 0))])
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "h1", "h2")
    rows = own.unionByName(start).withColumns({"depth": F.row_number().over(order) - 1, "last": F.lead("kind").over(order).isNull()})
    # The hash of a beginning combines those of its turns with their places.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.lpad(F.hex(F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", *c)).otherwise(F.lit(0).cast("long"))).over(so_far)), 16, "0") for c in (("h1", "h2"), ("h2", "h1"))]
    return rows.select("conv_id", "depth", F.unhex(F.concat(*running)).alias("node"), "bytes", "last")


def _ends(rows: DataFrame) -> DataFrame:
    """(node, ends_sha256): the hash of the comma-joined ids of the conversations that end at a node.

    Ids are joined in many tasks, in groups of neighbouring ones. A node's groups then pass through one
    task, as its hash needs them in order, but one after another.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for frame in frames:
            done = []
            for key, ids in zip(frame["node"], frame["ids"]):
                if key == node:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    near = F.shiftright(F.col("conv_id"), 12).alias("near")
    groups = rows.where("last").groupBy("node", near).agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return groups.repartition("node").sortWithinPartitions("node", "near").select("node", "ids").mapInPandas(digest, "node binary, ends_sha256 string")


def shared_prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id long, turn, role, text).

    * ``conv_id``: the smallest conversation that begins so; with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: that of the beginning with one turn less; null for the empty one
    * ``n_convs``, ``n_children``: conversations that begin so, and different turns that follow
    * ``n_leaves``: beginnings below (or this one) that nothing follows
    * ``saved_tokens``: bytes of text that need not be processed again if the beginnings below (and this
      one) are computed once each
    * ``ends_sha256``: hash of the ids of the conversations that end here, ascending and comma-joined

    Turns go by ``turn``, null first, and by a hash of their content where that is equal. Null roles and
    texts are empty; rows without a conversation are left out. ``ids`` may name conversations
    (``conv_id``) that have no turns. Without conversations there are no rows. Other columns play no part.
    """
    known = turns.select(F.col("conv_id").cast("long"))
    known = (known if ids is None else known.union(ids.select(F.col("conv_id").cast("long")))).where("conv_id is not null").distinct()
    rows = write_table(_beginnings(turns.withColumn("conv_id", F.col("conv_id").cast("long")), known), "beginnings")

    section = F.floor(F.col("depth") / SECTION).alias("section")
    paths = rows.groupBy("conv_id", section).agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("rows")).select("conv_id", F.col("rows.node").alias("path"))
    found = paths.mapInPandas(_shared_beginnings, "node binary, members long, conv_id long")
    found = found.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs"))
    # A node's depth, text and parent stand in the rows of its smallest conversation, which no other node shares.
    above = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    own = rows.select("conv_id", "depth", "node", "bytes").join(above, ["conv_id", "depth"], "left")
    nodes = write_table(found.join(own, ["conv_id", "node"]), "trie-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = write_table(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    # What a node adds to all above it is handed up along its smallest conversation, which passes them all.
    adds = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed = rows.select("conv_id", "depth", "node").join(adds, ["conv_id", "depth"], "left").select(
        "node", *[F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c) for c in ("saved", "leaf")])
    sums = handed.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(parents, "parent", "left").join(sums, "node").join(_ends(rows), "node", "left")
    return out.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                      F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
