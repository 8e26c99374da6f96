"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import Workspace


def _to_smallest(edges: DataFrame, outward: bool, work: Workspace) -> DataFrame:
    """Link neighbours of each node to the smallest id around it.

    ``outward`` moves the larger neighbours only (over all neighbours);
    otherwise the smaller neighbours and the node itself move.  The minimum
    is combined before its shuffle and written, so that adaptive execution
    can split the join back to the edges: a node with very many neighbours
    never gathers in one task.
    """
    if outward:
        around = edges.select("node", "peer").union(edges.select(F.col("peer"), F.col("node"))).toDF("node", "peer")
    else:
        around = edges
    least = work.keep(around.groupBy("node").agg(F.least(F.min("peer"), F.col("node")).alias("least")))
    moved = around.join(least, "node")
    if outward:
        moved = moved.where(F.col("peer") > F.col("node")).select(F.col("peer").alias("node"), F.col("least").alias("peer"))
    else:
        moved = moved.select("peer", "least").toDF("node", "peer").union(least.toDF("node", "peer"))
    return moved.where(F.col("node") != F.col("peer")).distinct()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node id reachable from every node that has an edge.

    ``edges`` has two id columns in either order; nulls and self-links are
    ignored.  Returns (node, component), one row per node, without the
    components' smallest nodes themselves.  Alternating the two star steps
    ends after a number of rounds that grows with the logarithm of the
    longest path.
    """
    a, b = edges.columns
    now = work.keep(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("peer")).distinct())
    sums = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if state == sums or not state[0]:
            return now.withColumnRenamed("peer", "component")
        sums = state
        after = work.keep(_to_smallest(work.keep(_to_smallest(now, True, work)), False, work))
        work.drop(now)
        now = after
