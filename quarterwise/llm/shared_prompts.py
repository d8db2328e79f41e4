"""Prefixes that conversations share, as one tree over all conversations.

A node is a sequence of first turns; the conversations that start with it are its
members.  Sorted by their turns, the members of every node are neighbours, so the
conversations are range-partitioned and each shard writes its part of the tree as
balanced parentheses: the end of a subtree, its leaves and its savings are read off
them.  Only the nodes on the way to a shard's first and last conversation can go on
in other shards; their parts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.llm.mixing import word_count
from quarterwise.llm.parentheses import Parentheses
from quarterwise.llm.shared import stored

SHARD_CONVERSATIONS = 20_000
#: Numbers that stand for one turn in a conversation's path.
TURN_NUMBERS = 2
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "node string, shard long, depth long, conv_id long, parent string, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string"
)
NODE_COLUMNS = [field.split()[0] for field in NODE.split(", ")]
NODE_RESULT = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, its ``path`` (a 128-bit hash of each turn, as two numbers) and the ``words`` of each turn."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), word_count(F.col("text")).alias("words")).alias("said")
    )
    told = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    every = conversations.select("conv_id").where("conv_id is not null").unionByName(told.select("conv_id")).distinct()
    none = F.array().cast("array<long>")
    return every.join(told, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.flatten(F.transform("said", lambda t: F.array(t["a"], t["b"]))), none).alias("path"),
        F.coalesce(F.transform("said", lambda t: t["words"]), none).alias("words"),
    )


def _in_common(a: np.ndarray | None, b: np.ndarray | None) -> int:
    """How many first turns two paths share; -1 if there is no path to compare with."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0] if len(differ) else size) // TURN_NUMBERS


def _name(path: np.ndarray, depth: int) -> str:
    return xxhash.xxh3_128_hexdigest(np.ascontiguousarray(path[: TURN_NUMBERS * depth], np.int64).tobytes())


def _shard_nodes(key: tuple, rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard: whole ones with their hash of ends, shared ones named by ``node`` with the ids themselves."""
    rows = rows.sort_values("place", ignore_index=True)
    ids, paths, words = rows["conv_id"].tolist(), rows["path"].tolist(), rows["words"].tolist()
    before, after = _in_common(edge["before"].iloc[0], paths[0]), _in_common(paths[-1], edge["after"].iloc[0])
    lengths = np.array([len(p) for p in paths]) // TURN_NUMBERS
    common = np.array([-1] + [_in_common(a, b) for a, b in zip(paths, paths[1:])])
    opened, closed = lengths - common, np.append(0, lengths[:-1] - common[1:])

    runs = np.append(np.column_stack([closed, opened]).ravel(), lengths[-1] + 1)
    tree = Parentheses(np.repeat(np.arange(len(runs)) % 2 == 1, runs))
    opens = np.flatnonzero(tree.opens)
    closes = tree.close(opens)

    # Nodes in order of opening: the conversation that opens each, its depth, parent and words.
    first = np.repeat(np.arange(len(ids)), opened)
    depth, parent, own_words, way, ends = [], [], [], [], []
    for path_words, shared in zip(words, common.tolist()):
        del way[shared + 1 :]
        for d in range(shared + 1, len(path_words) + 1):
            parent.append(way[-1] if way else -1)
            way.append(len(depth))
            own_words.append(path_words[d - 1] if d else 0)
            depth.append(d)
        ends.append(way[-1])
    count = len(depth)
    parent, depth = np.array(parent), np.array(depth)
    new = np.arange(count) > before
    marks = np.cumsum(closed + opened)
    n_convs = np.searchsorted(marks, closes, side="right") - first
    n_leaves = tree.leaves(opens, closes)
    if after == lengths[-1]:
        # The last conversation's end isn't a leaf yet: the next shard goes on from it.
        n_leaves[way] -= 1
    saved = np.concatenate([[0], np.cumsum(np.array(own_words) * (n_convs - new))])
    size = (closes - opens + 1) // 2
    low = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(low, ends, ids)
    for node in range(count - 1, 0, -1):
        if low[node] < low[parent[node]]:
            low[parent[node]] = low[node]
    told = [""] * count
    starts = np.flatnonzero(np.append(True, np.diff(ends) != 0))
    for at, to in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
        told[ends[at]] = ",".join(map(str, ids[at:to]))

    shared = np.zeros(count, bool)
    shared[: before + 1] = True
    shared[way[: after + 1]] = True
    names = [_name(paths[f], d) if s else None for f, d, s in zip(first.tolist(), depth.tolist(), shared.tolist())]
    above = [names[p] if p >= 0 else None for p in parent.tolist()]
    return pd.DataFrame({
        "node": names, "shard": key[0], "depth": depth, "conv_id": low, "parent": above,
        "parent_conv_id": pd.array([low[p] if p >= 0 and not shared[p] else None for p in parent], "Int64"),
        "n_convs": n_convs, "n_children": np.bincount(parent[new & (parent >= 0)], minlength=count), "n_leaves": n_leaves,
        "saved_tokens": saved[np.arange(count) + size] - saved[:-1],
        "ends": [t if s else sha256(t.encode()).hexdigest() for t, s in zip(told, shared.tolist())],
    })[NODE_COLUMNS]


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per node from its parts, which follow each other in order of their shards.

    Ids are hashed as they come, so a node where very many conversations end is never held whole.
    """
    node, ends, empty = None, None, True
    for batch in batches:
        done = []
        for row in batch.to_dict("records"):
            if node is None or row["node"] != node["node"]:
                if node is not None:
                    done.append(node | {"ends": ends.hexdigest()})
                node, ends, empty = row, sha256(), True
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in SUMS:
                    node[name] += row[name]
            if row["ends"]:
                ends.update((("" if empty else ",") + row["ends"]).encode())
                empty = False
        yield pd.DataFrame(done, columns=NODE_COLUMNS)
    if node is not None:
        yield pd.DataFrame([node | {"ends": ends.hexdigest()}], columns=NODE_COLUMNS)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of first turns, from the empty one on.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists every
    ``conv_id``, as one may have no turn.  Returns ``conv_id`` (a node's smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` of the subtree, ``saved_tokens`` (words of the
    subtree that need not be read again for every further member) and
    ``ends_sha256`` (a hash of the members that end there).

    A null role or text is an empty one; turns are in order of ``turn``, null
    first, and equal turns in a fixed order of their contents.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  Without conversations
    there is no node.  Other columns are ignored.  A conversation's hashes (24
    bytes a turn) are held together, its texts never are.
    """
    paths = stored(conversation_paths(turns, conversations))
    shards = ceil(paths.count() / SHARD_CONVERSATIONS) or 1
    order = ["path", "conv_id"]
    placed = stored(paths.repartitionByRange(shards, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    dealt = placed.withColumn("shard", F.shiftright("place", 33))
    edges = dealt.groupBy("shard").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last"))
    # One row per shard.
    by_shard = Window.orderBy("shard")
    edges = edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    nodes = stored(dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInPandas(_shard_nodes, NODE))
    parts = nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
    merged = stored(parts.mapInPandas(_merged, NODE))
    every = nodes.where("node is null").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    return every.withColumnRenamed("ends", "ends_sha256").join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id")
    ).select(*NODE_RESULT)
