"""Connected components of a large link table, without gathering any group in one place.

Links are rewritten until every node points at the smallest node of its component.  Each
round has two steps: first the larger neighbours of a node, then its smaller ones, are
linked to the smallest neighbour instead of to the node.  The number of links never grows,
and the rounds grow with the logarithm of the longest chain.  The loop ends when a round
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugework.workspace import cut_lineage


def _relink_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return (both.join(least, "node").where("low > node")
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def _relink_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node of its component, for every node that isn't it."""
    now = cut_lineage(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("low")).distinct())
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if seen == mark:
            return now.select("node", F.col("low").alias("component"))
        mark = seen
        now = cut_lineage(_relink_smaller(_relink_larger(now)))
