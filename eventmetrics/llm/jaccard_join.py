"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

Two texts link when their sets of distinct shingles have a Jaccard similarity of at least a
given percentage. The steps, none of which lists the pairs within a group of copies:

1. Equal sets become one node. Shingles found in one node only can't link anything, so
   shingles are dealt out by hash, and only those of two or more nodes come back.
2. With rare shingles first, linked sets share one of their first few (the prefix). Nodes
   with fewer repeated shingles than a link needs are dropped here.
3. Nodes with the same prefix and size form a group. Groups that share a prefix shingle and
   have compatible sizes are candidates; chains of candidates form a neighbourhood.
4. Groups are expanded again. Every member is compared with its neighbourhood's most central
   set; members that don't match it are compared with all others, block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmetrics.llm.components import connected_components
from eventmetrics.llm.words import shingle_sets
from eventmetrics.runtime import write_table

#: Shingles of this many nodes or more count as equally frequent.
COMMON = 256
_POSTINGS, _COMMON_POSTINGS, _COMMON_SHINGLES = 0, 1, 2


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _set_sizes(width: int) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [(len(s), _node(s) if len(s) else None) for s in shingle_sets(frame["text"], width)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": [n for n, _ in sets],
                                "node": pd.array([x for _, x in sets], dtype="Int64")})
    return run


def _pack(key: np.ndarray, kind: int, nodes: np.ndarray, shingles: np.ndarray, name: str,
          ranks: np.ndarray | None = None) -> pd.DataFrame:
    """One row per key: its nodes, how many shingles each has, and the shingles, as bytes.

    Equal nodes stand together in ``nodes``.
    """
    order = np.argsort(key, kind="stable")
    key, nodes, shingles = key[order], nodes[order], shingles[order]
    cuts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1)).tolist()
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(key)]):
        new = np.flatnonzero(np.diff(nodes[a:b], prepend=nodes[a] - 1))
        rows.append((int(key[a]), kind, nodes[a:b][new].tobytes(),
                     np.diff(new, append=b - a).astype(np.uint32).tobytes(), shingles[a:b].tobytes(),
                     ranks[order[a:b]].astype(np.uint16).tobytes() if ranks is not None else None))
    return pd.DataFrame(rows, columns=[name, "kind", "nodes", "counts", "shingles", "ranks"])


def _unpack(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The node and the shingle of every posting."""
    nodes, counts = np.frombuffer(b"".join(frame["nodes"]), np.int64), np.frombuffer(b"".join(frame["counts"]), np.uint32)
    return np.repeat(nodes, counts), np.frombuffer(b"".join(frame["shingles"]), np.uint64)


def _deal(width: int, buckets: int, held_shingles: int) -> Callable:
    """Postings of all shingles by hash bucket.

    A shingle that is common among the texts at hand goes to its bucket once, without its nodes;
    its postings are spread by node, so no bucket fills up with one shingle.
    """
    def flush(nodes: list[int], sets: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        shingles = np.concatenate(sets)
        node = np.repeat(np.array(nodes, np.int64), [len(s) for s in sets])
        ordered = np.sort(shingles)
        starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        common = ordered[starts[np.diff(starts, append=len(ordered)) >= COMMON]]
        if len(common):
            is_common = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
            yield _pack((node[is_common] % buckets).astype(np.int64), _COMMON_POSTINGS, node[is_common], shingles[is_common], "bucket")
            yield _pack((common % np.uint64(buckets)).astype(np.int64), _COMMON_SHINGLES, np.zeros(len(common), np.int64), common, "bucket")
            node, shingles = node[~is_common], shingles[~is_common]
        if len(shingles):
            yield _pack((shingles % np.uint64(buckets)).astype(np.int64), _POSTINGS, node, shingles, "bucket")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for frame in frames:
            for shingles in shingle_sets(frame["text"], width):
                if len(shingles) and (node := _node(shingles)) not in held:
                    held[node] = shingles
                    size += len(shingles)
                    if size >= held_shingles:
                        yield from flush(list(held), list(held.values()))
                        held, size = {}, 0
        if held:
            yield from flush(list(held), list(held.values()))
    return run


def _repeated(buckets: int) -> Callable:
    """Of one bucket, the postings of shingles that two or more nodes have, with their frequency."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        node, shingle = _unpack(frame[frame["kind"] == _POSTINGS])
        common = np.unique(_unpack(frame[frame["kind"] == _COMMON_SHINGLES])[1])
        order = np.argsort(shingle, kind="stable")
        node, shingle = node[order], shingle[order]
        known = np.isin(shingle, common)
        keep = known.copy()
        same = shingle[1:] == shingle[:-1]
        keep[1:] |= same
        keep[:-1] |= same
        node, shingle, known = node[keep], shingle[keep], known[keep]
        order = np.lexsort((node, shingle))
        node, shingle, known = node[order], shingle[order], known[order]
        fresh = np.ones(len(node), bool)  # copies of a text in other partitions repeat its postings
        fresh[1:] = (node[1:] != node[:-1]) | (shingle[1:] != shingle[:-1])
        node, shingle, known = node[fresh], shingle[fresh], known[fresh]
        starts = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]))
        lengths = np.diff(starts, append=len(shingle))
        rank = np.where(known, COMMON, np.minimum(np.repeat(lengths, lengths), COMMON))
        node, shingle, rank = node[rank > 1], shingle[rank > 1], rank[rank > 1]
        spread = _unpack(frame[frame["kind"] == _COMMON_POSTINGS])
        node, shingle = np.concatenate([node, spread[0]]), np.concatenate([shingle, spread[1]])
        rank = np.concatenate([rank, np.full(len(spread[0]), COMMON)])
        order = np.argsort(node, kind="stable")
        node = node[order]
        return _pack(node % buckets, _POSTINGS, node, shingle[order], "part", rank[order])
    return run


def _prefixes(percent: int) -> Callable:
    """Nodes with enough repeated shingles for a link: prefix, repeated shingles, share of others."""
    def run(sizes: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        node, shingle = _unpack(postings)
        rank = np.frombuffer(b"".join(postings["ranks"]), np.uint16)
        order = np.lexsort((shingle, rank, node))
        node, shingle = node[order], shingle[order]
        fresh = np.ones(len(node), bool)
        fresh[1:] = (node[1:] != node[:-1]) | (shingle[1:] != shingle[:-1])
        node, shingle = node[fresh], shingle[fresh]
        starts = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
        size_of = dict(zip(sizes["node"], sizes["n_shingles"]))
        rows = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
            n = size_of[int(node[a])]
            needed = -(-percent * n // 100)
            if b - a >= needed:
                mine = shingle[a:b].view(np.int64)
                first = n - needed + 1 - (n - (b - a))
                rows.append((int(node[a]), n, (n - (b - a)) / n, np.sort(mine[:first]), np.sort(mine)))
        return pd.DataFrame(rows, columns=["node", "n", "alone", "prefix", "shingles"])
    return run


def _compare_blocks(percent: int) -> Callable:
    """Links between the unmatched sets of one block and the sets of another."""
    def run(unmatched: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if unmatched.empty or members.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        values, dense = np.unique(np.concatenate(members["shingles"].to_numpy()), return_inverse=True)
        n, own = members["n"].to_numpy(), members["node"].to_numpy()
        starts = np.concatenate([[0], np.cumsum([len(s) for s in members["shingles"]])[:-1]])
        # Members that match the centre are one component already: one link to any of them will do.
        matched, links = members["matched"].to_numpy(), []
        for node, size, shingles in zip(unmatched["node"], unmatched["n"], unmatched["shingles"]):
            has = np.isin(values, shingles, assume_unique=True)
            both = np.add.reduceat(has[dense], starts, dtype=np.int64)
            near = (100 * both >= percent * (n + size - both)) & (own != node)
            links += [(node, x) for x in own[near & matched][:1]] + [(node, x) for x in own[near & ~matched & (own < node)]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _links(sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Enough links between the nodes of ``sets`` to join whatever a chain of links joins."""
    groups = sets.groupBy("prefix", "n").agg(F.min("node").alias("gid"))
    # Sizes of linked sets differ by at most 100 / percent, so their bands are equal or adjacent.
    band = F.floor(F.log("n") / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("n")
    keys = groups.select("gid", F.explode("prefix").alias("shingle"), band.alias("band")).select(
        "gid", "shingle", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    heads = keys.groupBy("shingle", "band").agg(F.min("gid").alias("head"), F.max("gid").alias("last")).where("head < last")
    near = connected_components(keys.join(heads, ["shingle", "band"]).select("gid", "head").where("gid != head").distinct())
    grouped = sets.join(groups, ["prefix", "n"]).drop("prefix")
    placed = grouped.join(near.withColumnRenamed("node", "gid"), "gid", "left").select(
        F.coalesce("component", "gid").alias("hood"), "node", "n", "alone", "shingles")
    placed = write_table(placed, "neighbourhoods")
    centres = placed.groupBy("hood").agg(F.min(F.struct("alone", "node")).alias("c"), F.count("*").alias("members")).where("members > 1")
    centres = centres.select("hood", "members", F.col("c.node").alias("centre"))
    centres = centres.join(placed.select(F.col("node").alias("centre"), F.col("n").alias("cn"), F.col("shingles").alias("cs")), "centre")
    both = F.size(F.array_intersect("shingles", "cs"))
    matched = write_table(placed.join(centres, "hood").withColumn(
        "matched", 100 * both >= percent * (F.col("n") + F.col("cn") - both)).drop("cn", "cs", "alone"), "matched")
    links = matched.where("matched and node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))

    rest = matched.where("not matched")
    open_hoods = rest.groupBy("hood").agg(F.count("*").alias("u"), F.first("members").alias("m")).where("m > 2").select(
        "hood", F.ceil(F.col("u") / block).cast("int").alias("us"), F.ceil(F.col("m") / block).cast("int").alias("ms"))
    salt = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rest.join(open_hoods, "hood").select("hood", salt("us").alias("i"), every("ms").alias("j"), "node", "n", "shingles")
    right = matched.join(open_hoods, "hood").select("hood", every("us").alias("i"), salt("ms").alias("j"), "node", "n", "shingles", "matched")
    right = right.toDF(*right.columns)  # columns apart from those of left, which comes from the same table
    more = left.groupBy("hood", "i", "j").cogroup(right.groupBy("hood", "i", "j")).applyInPandas(_compare_blocks(percent), "a long, b long")
    return links.union(more)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                          width: int = 5, bucket_shingles: int = 2_000_000, held_shingles: int = 1_000_000,
                          block: int = 256) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    A text's set holds its distinct shingles of ``width`` words (A-Z in lower case, split at ASCII
    white space); a text with fewer words is one shingle. Texts link when the Jaccard similarity
    of their sets is at least ``percent``; ``component_id`` is the smallest id reached by links.
    Null texts and texts without words have no shingles, link with nothing and keep their own id.
    Rows that repeat an id are kept, each with its own text's component. Null ids are ignored in
    the minimum. Other columns of ``docs`` are not read.

    ``bucket_shingles`` and ``held_shingles`` bound the shingles handled in one task at a time,
    ``block`` the sets compared with each other at a time; none of them changes the result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    sizes = write_table(docs.mapInPandas(_set_sizes(width), f"doc_id {ids}, n_shingles long, node long"), "shingle-sets")
    nodes = sizes.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("least"))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total // bucket_shingles
    packed = "kind int, nodes binary, counts binary, shingles binary, ranks binary"
    postings = docs.select("text").mapInPandas(_deal(width, buckets, held_shingles), f"bucket long, {packed}")
    postings = postings.groupBy("bucket").applyInPandas(_repeated(buckets), f"part long, {packed}")
    sets = nodes.withColumn("part", F.pmod("node", F.lit(buckets)))
    sets = sets.select("part", "node", "n_shingles").groupBy("part").cogroup(postings.groupBy("part")).applyInPandas(
        _prefixes(percent), "node long, n long, alone double, prefix array<long>, shingles array<long>")
    sets = write_table(sets, "candidate-sets")
    reached = connected_components(_links(sets, percent, block))
    least = nodes.join(reached, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "least")
    heads = least.groupBy("component").agg(F.min("least").alias("component_id"))
    found = least.join(heads, "component").select("node", "component_id")
    return sizes.join(found, "node", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
