"""Benchmark passages in training documents, found by word windows.

The hashes of all windows of the benchmark go to every executor, a bounded
number in each pass over the documents.  Every window of every document is
looked up among them, and each hit is verified by comparing the words.
Everything is built-in column functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwise.llm.shared import ascii_lower, covered, stored

WINDOW_WORDS = 13
#: What separates words: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows looked up in one pass over the documents: about 60 bytes each on every executor.
PASS_WINDOWS = 1_000_000


def spaced_words(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case, each followed by one blank; empty for null."""
    words = F.trim(F.regexp_replace(F.coalesce(ascii_lower(text), F.lit("")), BETWEEN_WORDS, " "))
    return F.when(words == "", words).otherwise(F.concat(words, F.lit(" ")))


def _count(words: Column) -> Column:
    return F.char_length(words) - F.char_length(F.replace(words, F.lit(" "), F.lit("")))


def _windows(words: Column, size: int) -> Column:
    """The ``size`` words from each word on, in order; none where fewer are left."""
    return F.regexp_extract_all(words, F.lit(f"(?=((?:[^ ]++ ){{{size}}}))[^ ]++ "), F.lit(1))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each different window of the items once: its words, their number and the ``items`` it occurs in.

    An item of fewer words than a window is one window; one without words has none.
    """
    items = benchmark.select("item_id", spaced_words(F.col("text")).alias("words")).where("words != ''")
    windows = F.when(_count(F.col("words")) < window_words, F.array("words")).otherwise(
        _windows(F.col("words"), window_words)
    )
    return (
        items.select("item_id", F.explode(windows).alias("known"))
        .groupBy("known")
        .agg(F.collect_set("item_id").alias("items"))
        .select(F.xxhash64("known").alias("known_key"), "known", _count(F.col("known")).alias("size"), "items")
    )


def _possible_hits(docs: DataFrame, known: DataFrame, sizes: list[int], passes: int) -> DataFrame:
    """The windows of ``docs`` whose hash is that of a known one, and one row marked ``first`` for every document.

    ``print`` is a checksum of the document's words; ``window`` is null where only ``first`` matters.
    """
    words = docs.select("doc_id", spaced_words(F.col("text")).alias("words"))
    every = F.concat(*[_windows(F.col("words"), size) for size in sizes])
    document = ["doc_id", _count(F.col("words")).alias("n_words"), F.md5("words").alias("print")]
    windows = words.select(*document, F.posexplode_outer(every).alias("at", "window"))
    found = None
    for number in range(passes):
        keys = known.where(F.pmod("known_key", F.lit(passes)) == number).select("known_key").distinct()
        met = windows.join(F.broadcast(keys), F.xxhash64("window") == F.col("known_key"), "inner" if number else "left")
        first = F.lit(False) if number else F.coalesce(F.col("at") == 0, F.lit(True))
        window = F.when(F.col("known_key").isNotNull(), F.col("window"))
        hits = met.select("doc_id", "n_words", "print", "at", window.alias("window"), first.alias("first"))
        # Storing each pass lets go of its hashes before the next.
        hits = stored(hits.where("first or window is not null"))
        found = hits if found is None else found.unionByName(hits)
    return found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and the ``items`` found, for every document.

    A word is hit if any window of the benchmark covers it.  Null texts have no
    words.  Every row of ``docs`` gives one row, whether its ``doc_id`` is null or
    repeated.  Without a benchmark nothing is hit.  Other columns are ignored.
    """
    known = stored(benchmark_windows(benchmark, window_words))
    counts = {row["size"]: row["count"] for row in known.groupBy("size").count().collect()}
    sizes = sorted(counts) or [window_words]
    possible = _possible_hits(docs, known, sizes, ceil(sum(counts.values()) / PASS_WINDOWS) or 1)
    document = ["doc_id", "n_words", "print"]
    # Windows of one size follow those of the smaller sizes.
    smaller = [F.when(F.col("size") > n, F.greatest(F.col("n_words") - n + 1, F.lit(0))).otherwise(0) for n in sizes]
    span = F.struct((F.col("at") - sum(smaller, F.lit(0))).alias("start"), "size")
    hits = (
        possible.where("window is not null")
        .join(known, (F.xxhash64("window") == F.col("known_key")) & (F.col("window") == F.col("known")))
        .select(*document, span.alias("span"), "items")
    )
    found = (
        possible.where("first")
        .select(*document, F.lit(1).alias("rows"))
        .unionByName(hits, allowMissingColumns=True)
        .groupBy(*document)
        .agg(
            F.collect_set("span").alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.sum("rows").cast("int").alias("rows"),
        )
    )
    overlap = found.select("doc_id", F.col("n_words").cast("long"), covered(F.col("spans")).alias("n_hit"), "items", "rows")
    # Rows with the same id and words were counted as one.
    return overlap.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("row", "rows")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """True where benchmark passages make up a twentieth of the words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others unchanged.

    Documents are told apart by a checksum of their text, so missing and
    repeated ids do no harm.
    """
    overlap = benchmark_overlap(docs.select(F.md5("text").alias("doc_id"), "text"), benchmark)
    bad = overlap.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("doc_id").alias("_bad_text"))
    return docs.join(bad, F.md5(docs["text"]) == F.col("_bad_text"), "left_anti")
