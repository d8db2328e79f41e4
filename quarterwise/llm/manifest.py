"""A Merkle manifest of a dataset: one hash for all documents, and what proves that each belongs to it.

Every document is a leaf.  Per language, eight neighbours at a time become their
parent's hash until one is left, and the languages' hashes become the root in the
same way.  A parent keeps a copy of its hash state from before each child, so a
child can be replaced by resuming there with the children to its right alone.

The tree is built and read in blocks of three levels, 512 nodes to a task; only
a block's topmost hash goes on to the next block above it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.llm.shared import stored
from quarterwise.operators.analytics import numbered

CHILDREN = 8
BLOCK_LEVELS = 3
BLOCK_NODES = CHILDREN**BLOCK_LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings to the left and right of a node and of each node above it.
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over ``values``, each as its length in bytes, a colon and its text, or ``-`` where null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _grown(digests: list[bytes], nodes: int) -> tuple[bytes, list[list[tuple]]]:
    """The top of a block, and per level each node's kept state, left siblings and right siblings.

    ``nodes`` counts the whole level the block belongs to: the levels of a block
    end after three or where one node is left of all.
    """
    levels: list[list[tuple]] = []
    while nodes > 1 and len(levels) < BLOCK_LEVELS:
        level, parents = [], []
        for at in range(0, len(digests), CHILDREN):
            run, state = digests[at : at + CHILDREN], sha256()
            for slot, child in enumerate(run):
                level.append((state.copy(), b"".join(run[:slot]), b"".join(run[slot + 1 :])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        levels.append(level)
        digests, nodes = parents, -(-nodes // CHILDREN)
    return digests[0], levels


def _in_order(rows: pd.DataFrame) -> tuple[pd.DataFrame, bytes, list[list[tuple]]]:
    rows = rows.sort_values("place", ignore_index=True)
    return rows, *_grown([d.encode() for d in rows["digest"]], int(rows["nodes"].iloc[0]))


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK_NODES).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The level above the blocks of ``nodes`` (tree, place from 0, nodes in the level, digest)."""
    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, digest, _ = _in_order(rows)
        above = -(-int(rows["nodes"].iloc[0]) // BLOCK_NODES)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "nodes": [above], "digest": [digest.decode()]})

    return nodes.groupBy("tree", _block()).applyInPandas(top, "tree string, place long, nodes long, digest string")


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``path`` up to the tree's ``root``, for every one of ``nodes``."""
    if nodes.where("nodes > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))

    def extended(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, _, levels = _in_order(rows)
        rest, paths = list(above["path"].iloc[0]), []
        for at in range(len(rows)):
            siblings = [level[at // CHILDREN**up][1:] for up, level in enumerate(levels)]
            paths.append([{"left": left.decode(), "right": right.decode()} for left, right in siblings] + rest)
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": paths, "root": above["root"].iloc[0]})

    above = _paths(stored(_tops(nodes))).withColumnRenamed("place", "block")
    return stored(
        nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block")).applyInPandas(
            extended, f"tree string, place long, path {PATH}, root string"
        )
    )


def _proved(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Each leaf's proof, and the root that results when the received leaf takes its place."""
    if not len(rows):
        return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])
    rows, _, levels = _in_order(rows)
    upper = [(sha256(p["left"].encode()), p["left"].encode(), p["right"].encode()) for p in above["path"].iloc[0]]
    proofs, roots = [], []
    for at, received in enumerate(rows["received"]):
        digest, siblings = received.encode(), sha256()
        for state, left, right in [level[at // CHILDREN**up] for up, level in enumerate(levels)] + upper:
            siblings.update(left + right)
            resumed = state.copy()
            resumed.update(digest + right)
            digest = resumed.hexdigest().encode()
        proofs.append(siblings.hexdigest())
        roots.append(digest.decode())
    return pd.DataFrame({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0],
        "proof_sha256": proofs, "folded_root": roots,
    })


def document_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """Check every document as ``received`` against the manifest of ``docs``.

    The column ``received`` holds the texts to check.  Returns ``doc_id``, its
    ``leaf``, its language's ``subroot``, the ``root`` of all, ``proof_sha256``
    (a hash of the siblings from the leaf to the root), ``folded_root`` (what the
    received text and the siblings give) and ``verified``, whether that is the root.

    A null counts as a value of its own, in the order of documents before all
    others; rows that share a ``doc_id`` follow each other by their leaves.  An
    empty table has no rows.  Other columns are ignored.
    """
    values = [F.col(c) for c in LEAF_COLUMNS]
    # A prefix keeps a missing language apart from every other, and before them.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    hashed = docs.select(
        tree.alias("tree"), "doc_id", leaf_digest(*values).alias("digest"), leaf_digest(*values[:-1], F.col(received)).alias("received")
    )
    placed = numbered(hashed, "position", ["doc_id", "digest", "received"], ("tree",)).select(
        "tree", (F.col("position") - 1).alias("place"), F.col("doc_id").cast("string").alias("doc_id"), "digest", "received"
    )
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes"))
    leaves = stored(placed.join(sizes, "tree"))
    above = _paths(stored(_tops(leaves.select("tree", "place", "nodes", "digest")))).withColumnRenamed("root", "subroot")
    # One row per language.
    everything = Window.partitionBy()
    languages = stored(above.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(everything).alias("nodes"), F.col("subroot").alias("digest"),
    ))
    upper = languages.select("of", "place").join(
        _paths(languages.select("tree", "place", "nodes", "digest")).select("place", F.col("path").alias("rest"), "root"), "place"
    )
    above = above.join(upper.drop("place"), F.col("tree") == F.col("of")).select(
        "tree", F.col("place").alias("block"), F.concat("path", "rest").alias("path"), "subroot", "root"
    )
    proved = leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block")).applyInPandas(
        _proved, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proved.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
