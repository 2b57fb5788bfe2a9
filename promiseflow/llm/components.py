"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiseflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach: one row (node, root) per node.

    Every round points the neighbours of a node at the smallest of them, first
    the larger ones, then the smaller, until only stars are left; the number of
    rounds grows with the logarithm of the longest path. Each round is written to
    the shared work folder. Null ends and loops are ignored.
    """
    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Larger neighbours of each node meet at the smallest node around it.
        both = now.union(now.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Then each node and its smaller neighbours meet at the smallest of these.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = materialize(small.where("a <> b").distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
