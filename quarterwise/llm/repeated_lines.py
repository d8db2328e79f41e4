"""Removal of lines that many documents share.

Every long line's key is hashed to 128 bits.  The keys found in enough
documents go into shards, each a minimal perfect hash over one half of the
hashes, with arrays of the other half (the fingerprint), of document counts and
of the document that keeps the line.  Documents send the hashes of their lines
to the shards and probe the arrays; no line text is ever joined or shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwise.llm.line_index import PerfectHash
from quarterwise.llm.shared import stored

MIN_CHARS = 40
MIN_DOCS = 5
#: Aimed-at entries of one shard, and probes of one task.
SHARD_KEYS = 500_000
TASK_PROBES = 1_000_000
BLANK_BYTES = b" \t\n\v\f\r"


def line_hashes(text: str, min_chars: int) -> list[tuple[int, bytes]]:
    """Number and 128-bit key hash of each line of ``text`` whose key has ``min_chars`` characters or more.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    found = []
    for number, line in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(BLANK_BYTES)
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                found.append((number, xxhash.xxh3_128_digest(key)))
    return found


def _distinct_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``key`` and ``mark``: the two halves of the hash of each different long line per document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                own = {digest for _, digest in line_hashes(text, min_chars)}
                digests += own
                ids += [doc_id] * len(own)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": np.array(ids, np.int64), "key": halves[:, 0], "mark": halves[:, 1]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    return rows.mapInPandas(hashed, "doc_id long, key long, mark long")


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy().view(np.uint64)
    index = PerfectHash.build(np.unique(keys))
    # Two different lines may agree in one half of the hash; the rare second one is kept beside the arrays.
    first = ~rows["key"].duplicated().to_numpy()
    slots = index.slots(keys[first])
    arrays = {}
    for name, kind in (("mark", np.int64), ("n_docs", np.int64), ("keeper", np.int64)):
        arrays[name] = np.zeros(len(slots), kind)
        arrays[name][slots] = rows[name].to_numpy()[first]
    beside = rows.loc[~first, ["key", "mark", "n_docs", "keeper"]]
    packed = pickle.dumps((index, arrays, beside.to_dict("list")))
    return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "arrays": [packed]})


def _probe(probes: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
    """The lines that a document other than their keeper holds, among those of ``probes``."""
    found = probes.iloc[:0]
    if len(probes) and len(shards):
        index, arrays, beside = pickle.loads(shards["arrays"].iloc[0])
        slots = index.slots(probes["key"].to_numpy().view(np.uint64))
        hit = (slots >= 0) & (arrays["mark"][slots] == probes["mark"].to_numpy())
        found = probes[hit & (arrays["keeper"][slots] != probes["doc_id"].to_numpy())]
        if beside["key"]:
            more = probes.merge(pd.DataFrame(beside), on=["key", "mark"])
            found = pd.concat([found, more[more["keeper"] != more["doc_id"]]])
    digests = [pair.tobytes() for pair in found[["key", "mark"]].to_numpy(np.int64)]
    return pd.DataFrame({"doc_id": found["doc_id"].to_numpy(np.int64), "digest": digests})


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id`` and ``digests``, the hashes of the lines it loses, for the documents that lose some.

    A line that most documents share sends all of them to one shard, so each shard
    is copied to as many tasks as its own probes need and the documents spread
    over the copies.
    """
    keys = stored(_distinct_keys(docs, min_chars))
    shared = stored(
        keys.groupBy("key", "mark")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    n_shards = ceil(shared.count() / SHARD_KEYS) or 1
    shard = F.pmod(F.xxhash64("key"), F.lit(n_shards)).alias("shard")
    # One row per shard, so one for every SHARD_KEYS shared lines.
    sizes = stored(keys.groupBy(shard).agg(F.ceil(F.count("*") / TASK_PROBES).alias("n_copies")))
    shards = shared.select(shard, "*").groupBy("shard").applyInPandas(_build_shard, "shard long, arrays binary")
    copies = shards.join(F.broadcast(sizes), "shard").select(
        "shard", "arrays", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_copies") - 1)).alias("copy")
    )
    copy = F.pmod(F.xxhash64("doc_id"), F.col("n_copies")).alias("copy")
    probes = keys.select(shard, "*").join(F.broadcast(sizes), "shard").select("shard", copy, "doc_id", "key", "mark")
    found = (
        probes.groupBy("shard", "copy")
        .cogroup(copies.groupBy("shard", "copy"))
        .applyInPandas(_probe, "doc_id long, digest binary")
    )
    return found.groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))


def _without(min_chars: int):
    @F.pandas_udf("kept string, n_lines long, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digests in zip(texts, dropped):
            text = text or ""
            n_lines, gone = text.count("\n") + 1, set()
            if digests is not None:
                digests = {bytes(d) for d in digests}
                gone = {number for number, digest in line_hashes(text, min_chars) if digest in digests}
                text = "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
            rows.append((text, n_lines, len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

    return without


def line_report(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``kept`` (the text left), ``n_lines`` and ``n_dropped`` of every document.

    Lines of at least ``min_chars`` characters found in at least ``min_docs``
    documents go from all but the largest ``doc_id`` that holds them.  A null or
    empty text is one empty line.  Rows without a ``doc_id`` neither count nor
    lose lines; rows that share a ``doc_id`` count one by one.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    drops = repeated_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "of")
    joined = docs.select("doc_id", "text").join(drops, F.col("doc_id") == F.col("of"), "left")
    return joined.select("doc_id", _without(min_chars)("text", "digests").alias("found")).select("doc_id", "found.*")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text`` and ``n_chars``, if there, counted anew."""
    drops = repeated_lines(docs, min_chars, min_docs).toDF("_lines_of", "_lines_dropped")
    joined = docs.join(drops, docs["doc_id"] == drops["_lines_of"], "left")
    kept = _without(min_chars)("text", "_lines_dropped")["kept"]
    left = joined.withColumn("text", F.when(F.col("_lines_dropped").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
