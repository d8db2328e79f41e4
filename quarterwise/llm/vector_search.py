"""Exact nearest vectors by inner product, from a bit-sliced index.

Vectors are quantised to integers and dealt into blocks.  A block keeps, for each
component, one bitmap per binary digit, with one bit per vector.  For a query, the
bitmaps are added up by carry-save adders, weighted by the query's components,
which gives the digits of all scores at once.  The best scores are found from the
highest digit down.  The lowest digits of the components are left out of the
bitmaps, so vectors near the boundary are scored again from their full integers.
"""

from __future__ import annotations

import pickle
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.llm.shared import stored

SCALE = 256
#: Binary digits of a component that the bitmaps hold, from the highest.
SLICES = 7
BLOCK_VECTORS = 16_384
#: Queries that meet a block in one task.
TASK_QUERIES = 65_536
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null for a null vector or one with a component that is no number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and the vectors as a matrix; shorter vectors end in zeros."""
    vectors = rows["vector"].tolist()
    values = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(values, vectors):
        row[: len(vector)] = vector
    return rows["vec_id"].to_numpy(np.int64), values


def _bitmap(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as 64-bit words."""
    bits = np.packbits(flags, axis=-1, bitorder="little")
    pad = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(bits, pad)).view(np.uint64)


class SlicedBlock:
    """The bitmaps of one block of vectors, with the vectors themselves."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, slices: int = SLICES):
        self.ids, self.values = ids, values
        above_least = values - values.min(axis=0, initial=0)
        self.dropped = max(int(above_least.max(initial=0)).bit_length() - slices, 0)
        digits = (above_least >> self.dropped).T[:, None, :] >> np.arange(slices)[None, :, None] & 1
        #: By component, digit and word.
        self.slices = _bitmap(digits.astype(bool))

    def _score_digits(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the digits of all scores, lowest first, less a constant and what the left-out digits add.

        A negative weight counts how far a component is below the highest, whose
        digits are those of the component inverted.
        """
        weights = np.abs(query)
        inverted = np.where(query < 0, ALL_BITS, np.uint64(0))[:, None]
        n_slices, n_words = self.slices.shape[1:]
        columns: list[list[np.ndarray]] = [[] for _ in range(int(weights.max(initial=0)).bit_length() + n_slices)]
        for bit in range(int(weights.max(initial=0)).bit_length()):
            has = np.flatnonzero(weights >> bit & 1)
            for digit in range(n_slices):
                columns[bit + digit].append(self.slices[has, digit] ^ inverted[has])
        found = []
        while len(found) < len(columns):
            terms = np.concatenate([np.zeros((1, n_words), np.uint64), *columns[len(found)]])
            carries = []
            while len(terms) > 1:
                third = len(terms) // 3
                a, b = (terms[:third], terms[third : 2 * third]) if third else (terms[:1], terms[1:])
                either, both = a ^ b, a & b
                if third:
                    c = terms[2 * third : 3 * third]
                    both |= either & c
                    either ^= c
                carries.append(both)
                terms = np.concatenate([either, terms[3 * third :]]) if third else either
            if carries and any(c.any() for c in carries):
                if len(found) + 1 == len(columns):
                    columns.append([])
                columns[len(found) + 1] += carries
            found.append(terms[0])
        return found

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, those of ``query_id`` left out; of equal scores the smaller ids."""
        size = max(len(query), self.values.shape[1])
        values = np.pad(self.values, ((0, 0), (0, size - self.values.shape[1]))) if size > self.values.shape[1] else self.values
        query = np.pad(query, (0, size - len(query)))
        digits = self._score_digits(query[: len(self.slices)])
        others = _bitmap(self.ids != query_id)
        # The k-th best score, digit by digit from the highest.
        sure, open_, bound = np.zeros_like(others), others, 0
        for place in range(len(digits) - 1, -1, -1):
            higher = open_ & digits[place]
            if int(np.bitwise_count(sure | higher).sum()) >= k:
                open_, bound = higher, bound | 1 << place
            else:
                sure, open_ = sure | higher, open_ & ~digits[place]
        # With the digits left out, a vector may score this much more than its bitmaps say.
        weight = int(np.abs(query).sum())
        bound = max(bound - (weight * ((1 << self.dropped) - 1) >> self.dropped), 0)
        above, equal = np.zeros_like(others), others
        for place in range(len(digits) - 1, -1, -1):
            if bound >> place & 1:
                equal = equal & digits[place]
            else:
                above, equal = above | equal & digits[place], equal & ~digits[place]
        near = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), count=len(self.ids), bitorder="little"))
        scores, ids = values[near] @ query, self.ids[near]
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]


def build_index(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The stored index of ``vectors`` (vec_id, vector of integers): one row per ``block``."""
    blocks = ceil(vectors.count() / block_vectors) or 1

    def sliced(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "sliced": [pickle.dumps(SlicedBlock(*_packed(rows)))]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    return stored(vectors.groupBy(block).applyInPandas(sliced, "block long, sliced binary"))


def _each_up_to(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(last)).cast("array<long>"))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors of ``index`` for each of ``queries``.

    Every block meets every query: queries go to the blocks in packs, and from
    each block only ``k`` vectors per query go on.
    """
    parts = ceil(queries.count() / TASK_QUERIES) or 1

    def found(blocks: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(blocks) and len(asked):
            block = pickle.loads(blocks["sliced"].iloc[0])
            for query_id, query in zip(*_packed(asked)):
                ids, scores = block.best(int(query_id), query, k)
                rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(rows, ignore_index=True)

    last = index.agg(F.max("block")).first()[0] or 0
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("block", _each_up_to(last))
    copies = index.withColumn("part", _each_up_to(parts - 1))
    best = copies.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(found, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """The ``k`` best other vectors for each row where ``is_query`` holds, against all rows of ``embeddings``.

    The score is the inner product of the quantised vectors, which must fit 64
    bits.  Vectors that are null or hold a null, NaN or infinite component, and
    rows without a ``vec_id``, take no part.  A shorter vector counts as ending in
    zeros.  Rows that share a ``vec_id`` don't find each other; as a query, the
    smallest of their vectors stands for them.  With fewer than ``k`` others, all are returned.
    Columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    vectors = stored(
        embeddings.select("vec_id", quantised(F.col("embedding"), scale).alias("vector"), is_query.alias("asked")).where(
            "vec_id is not null and vector is not null"
        )
    )
    queries = vectors.where("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search(build_index(vectors.select("vec_id", "vector"), block_vectors), queries, k)
