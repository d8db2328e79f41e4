"""Mixing sources to target weights.

Each document gets a hash-random key.  Range-sorting by source and key, with one
sum of words per partition, gives every source's running total without a task
that sees a whole source.  The mix takes whole passes over a source and then its
documents in key order up to the budget.  The document that holds the budget's
last word comes whole or not at all, whichever is nearer.  Where that cut lies is
one row per source, so documents are only compared with it, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterwise.llm.shared import BLANKS, stored

WEIGHTS = (5, 2, 1)
#: Words of the mix per word of all sources, and passes over one source at most.
SHARE, MAX_PASSES = 1.5, 2
#: Sources up to which the table of cuts goes to every executor: about 100 bytes each.
BROADCAST_SOURCES = 500_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored: the texts are read once, however often the sizes are."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def _draw() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, passes: float = MAX_PASSES) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size), one row per source.

    Weights repeat over the sources by code point, null last.  No target exceeds
    ``passes`` times its source; what is over goes to the others by weight.  With
    the sources in the order in which they fill up, each is full if an even
    split of what the ones before it leave would fill it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("most", passes * F.col("source_size"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum(share * F.col("source_size")).over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / shares)
    full = F.col("level") * F.col("weight") >= F.col("most")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.when(full, F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def source_cuts(sizes: DataFrame, **goals) -> DataFrame:
    """Per source of the :func:`document_sizes`: ``source_size``, ``target``, whole ``passes``, and the document where the last pass ends.

    ``cut_draw`` and ``cut_id`` name that document and ``cut_words`` how many of
    its words count; they are null where the budget is whole passes.
    """
    sized = sizes.select("source", _draw().alias("draw"), "doc_id", "size")
    order = ["source", "draw", "doc_id"]
    dealt = stored(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("size"))
    totals = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, **goals))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.withColumn("ahead", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    p, a = plan.alias("p"), ahead.alias("a")
    holds = (F.col("rest") > F.col("ahead")) & (F.col("rest") <= F.col("ahead") + F.col("size"))
    last_part = a.join(p, F.col("a.source").eqNullSafe(F.col("p.source")) & holds).select(
        F.col("a.source").alias("of"), F.col("part").alias("in_part"), (F.col("rest") - F.col("ahead")).alias("words")
    )
    running = Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    within = dealt.join(last_part, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
    reached = within.withColumn("up_to", F.sum("size").over(running)).where("up_to >= words")
    cuts = reached.groupBy(F.col("source").alias("of")).agg(
        F.min(F.struct("draw", "doc_id", (F.col("words") - F.col("up_to") + F.col("size")).alias("words"))).alias("cut")
    )
    return stored(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("cut_source"), "source_size", "target", "passes",
            F.col("cut.draw").alias("cut_draw"), F.col("cut.doc_id").alias("cut_id"), F.col("cut.words").alias("cut_words"),
        )
    )


def _taken(size: Column) -> Column:
    """Words the mix takes of a document, its repeats counted."""
    here, cut = F.struct(_draw().alias("draw"), "doc_id"), F.struct(F.col("cut_draw").alias("draw"), F.col("cut_id").alias("doc_id"))
    nearer_whole = (here == cut) & (2 * F.col("cut_words") >= size)
    last = F.when(F.col("cut_draw").isNotNull() & ((here < cut) | nearer_whole), size).otherwise(0)
    return (F.col("passes") * size + last).cast("long")


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    small = F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts
    return rows.join(small, F.col("source").eqNullSafe(F.col("cut_source")))


def mix_plan(docs: DataFrame, **goals) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    Documents are taken whole, so ``taken`` adds up to each source's target but
    for half a document at most.  Documents
    without words take none.  Rows that repeat a ``doc_id`` are separate
    documents, except that the cut treats them alike.  Reruns agree, as the keys
    depend on ``doc_id`` alone.  Other columns are ignored.
    """
    sizes = document_sizes(docs)
    return _with_cuts(sizes, source_cuts(sizes, **goals)).select(
        "doc_id", "size", "source_size", "target", _taken(F.col("size")).alias("taken")
    )


def mixed(docs: DataFrame, **goals) -> DataFrame:
    """The mix itself: each of ``docs``, unchanged, once per pass that takes it, numbered by ``mix_pass``."""
    # The documents travel as one column, so none of their names can clash with those of the plan.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = _with_cuts(rows, source_cuts(document_sizes(docs), **goals)).withColumn("taken", _taken(F.col("size"))).where("taken > 0")
    passes = F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))).alias("mix_pass")
    return planned.select("doc", passes).select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "mix_pass"), "mix_pass")
