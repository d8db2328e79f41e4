"""Connected components of a link table, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwise.llm.shared import stored


def _once(links: DataFrame) -> DataFrame:
    """Each link once; ``moved`` if any of its copies was."""
    return links.where("a > b").groupBy("a", "b").agg(F.max("moved").alias("moved"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b: long).

    Links point from the larger node ``a`` to the smaller ``b``; the smallest
    ``b`` of a node is its parent.  Each round links a node's other smaller
    neighbours to its parent, and the node itself to its parent's parent.  What
    was connected stays so, and the links shrink to one star per component in a
    number of rounds that grows with the logarithm of the longest chain.  Links
    with a null end or from a node to itself are ignored.

    Joining on structs keeps Spark from reusing the partitions of the
    aggregation, which adaptive execution couldn't split where one node has most
    of the links.
    """
    edges = stored(
        _once(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.lit(True).alias("moved")))
    )
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("a").agg(F.min("b").alias("parent"))
        above = parents.select(F.struct("a").alias("of"), F.col("parent").alias("to"))
        others = edges.select(F.struct("a").alias("from"), "b").join(above, F.col("from") == F.col("of")).where("b > to")
        raised = parents.select("a", "parent", F.struct(F.col("parent").alias("a")).alias("from")).join(
            above, F.col("from") == F.col("of"), "left"
        )
        edges = stored(
            _once(
                others.select(F.col("b").alias("a"), F.col("to").alias("b"), F.lit(True).alias("moved")).unionByName(
                    raised.select("a", F.coalesce("to", "parent").alias("b"), F.col("to").isNotNull().alias("moved"))
                )
            )
        )
    smallest = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
