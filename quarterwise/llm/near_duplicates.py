"""Near-duplicate documents by SimHash, with candidates from pigeonring chains.

A 64-bit fingerprint is read as a ring of eight bytes.  If two fingerprints
differ in at most three bits, some byte starts a chain in which the first
``k`` bytes differ in at most ``3k/8`` bits, for every ``k``: none in two bytes
and at most one in five.  So the pair agrees on those two bytes and on one half
of the next three, which gives 16 lookup keys of 28 bits per fingerprint.
Fingerprints that share a key then pass the whole chain test and only after it
the full count of differing bits.  The other 36 bits of a pair also differ in at
most three, so it agrees on one quarter of them: by these quarters, a key with
very many fingerprints is split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarterwise.llm.components import connected_components
from quarterwise.llm.shared import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BYTES = 8
#: Differing bits a chain of 1 to 8 bytes may have.
CHAIN_BUDGETS = [k * MAX_BITS // BYTES for k in range(1, BYTES + 1)]
HASHES_AT_ONCE = 1 << 16
#: Fingerprints a lookup key may have before it is split.
KEY_ROWS = 100_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  Every shingle counts as often as it occurs; a text shorter than one
    shingle is a shingle of its own.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    count, ones = len(last), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, count, HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE].tolist(), last[i : i + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """:func:`simhash` of each text; null counts as empty."""
    return pd.Series([simhash(t) if t else 0 for t in texts], dtype="int64")


def chain_keys(value: Column) -> Column:
    """The 16 lookup keys of a fingerprint: chain start, which half, and the 28 bits themselves."""
    keys = []
    for start in range(BYTES):
        turned = value
        if start:
            turned = F.shiftleft(value, 8 * start).bitwiseOR(F.shiftrightunsigned(value, 64 - 8 * start))
        exact = F.shiftrightunsigned(turned, 48)
        for half, shift in enumerate((36, 24)):
            part = F.shiftrightunsigned(turned, shift).bitwiseAND(F.lit(0xFFF))
            keys.append(F.lit((2 * start + half) << 28) + F.shiftleft(exact, 12) + part)
    return F.array(*keys)


def split_keys(key: Column, value: Column) -> Column:
    """The four finer keys of a fingerprint under one of its lookup keys, apart from all keys of :func:`chain_keys`."""
    start, half = F.shiftright(key, 29), F.shiftright(key, 28).bitwiseAND(F.lit(1))
    turned = F.call_function("shiftleft", value, (8 * start).cast("int")).bitwiseOR(
        F.call_function("shiftrightunsigned", value, (64 - 8 * start).cast("int"))
    )
    other_half = F.call_function("shiftrightunsigned", turned, (24 + 12 * half).cast("int")).bitwiseAND(F.lit(0xFFF))
    rest = F.shiftleft(other_half, 24) + turned.bitwiseAND(F.lit(0xFFFFFF))
    quarters = [F.shiftright(rest, 9 * i).bitwiseAND(F.lit(0x1FF)) + F.lit(i << 9) for i in range(4)]
    return F.array(*(F.lit(1 << 44) + F.shiftleft(key, 11) + quarter for quarter in quarters))


def _spread(keyed: DataFrame) -> DataFrame:
    """``keyed`` with the finer keys in place of every key that more than ``KEY_ROWS`` fingerprints share."""
    crowded = stored(keyed.groupBy("key").count().where(F.col("count") > KEY_ROWS).select(F.col("key").alias("crowded")))
    finer = F.when(F.col("crowded").isNull(), F.array("key")).otherwise(split_keys(F.col("key"), F.col("fingerprint")))
    return keyed.join(crowded, F.col("key") == F.col("crowded"), "left").select(
        F.explode(finer).alias("key"), "fingerprint", "first_id"
    )


def within_reach(one: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` pass the chain test and then differ from ``one`` in at most three bits."""
    differing = np.bitwise_xor(others, one)
    by_byte = np.bitwise_count(differing.view(np.uint8).reshape(-1, BYTES))
    chain, alive = np.zeros_like(by_byte), np.ones(by_byte.shape, bool)
    for k, budget in enumerate(CHAIN_BUDGETS):
        chain += np.roll(by_byte, -k, axis=1)
        alive &= chain <= budget
    found = alive.any(axis=1)
    found[found] = np.bitwise_count(differing[found]) <= MAX_BITS
    return found


def _link(values: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links from the smallest id of everything reachable within one key's fingerprints to the others.

    Whatever is linked leaves the rest at once, so a dense group of near copies
    costs a few passes and never all of its pairs.
    """
    rest = np.arange(len(values))
    while len(rest) > 1:
        group, rest = [rest[0]], rest[1:]
        for at in group:
            found = within_reach(values[at], values[rest])
            group.extend(rest[found].tolist())
            rest = rest[~found]
            if not len(rest):
                break
        members = ids[group]
        smallest = int(members.min())
        yield from ((smallest, other) for other in members.tolist() if other != smallest)


def _links_of_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of equal keys in rows sorted by key."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        keys = rows["key"].to_numpy()
        kept = rows[int(np.searchsorted(keys, keys[-1])) :] if len(keys) else None
        yield from _links_of_runs(rows[: len(rows) - len(kept)] if kept is not None else rows)
    if kept is not None:
        yield from _links_of_runs(kept)


def _links_of_runs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    keys = rows["key"].to_numpy()
    values, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["first_id"].to_numpy()
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
    links = [
        link for s, e in zip(starts.tolist(), ends.tolist()) if e - s > 1 for link in _link(values[s:e], ids[s:e])
    ]
    if links:
        yield pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    three differing bits.  Equal fingerprints are one node from the start, so
    exact copies, however many, cost one row.  Null and wordless texts share
    fingerprint zero.  Rows without a ``doc_id`` stay and join the group of
    their text.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    marked = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    keyed = nodes.where("first_id is not null").select(
        F.explode(chain_keys(F.col("fingerprint"))).alias("key"), "fingerprint", "first_id"
    )
    links = _spread(keyed).repartition("key").sortWithinPartitions("key").mapInPandas(_links_of_keys, "a long, b long")
    groups = connected_components(links)
    grouped = nodes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("value"), F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(grouped, F.col("fingerprint") == F.col("value"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller ``doc_id``."""
    repeats = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
