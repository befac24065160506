"""Connected components of links between rows, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component`` for every node but the smallest of each component. In each
    round every node keeps a link to its smallest neighbour, hands its other
    neighbours to that one, and looks one step further; rounds grow with the
    logarithm of the longest chain. Nothing is collected but two sums a round.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    edges = cut_lineage(edges)
    state = None
    while True:
        lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
        further = lowest.select(F.col("node").alias("to"), F.col("low").alias("beyond"))
        paired = edges.join(lowest, "node").join(further, "to", "left")
        pairs = F.array(
            F.struct(F.col("node").alias("node"), F.coalesce("beyond", "to").alias("to")),
            F.struct(F.greatest("to", "low").alias("node"), F.least("to", "low").alias("to")),
        )
        edges = cut_lineage(paired.select(F.inline(pairs)).filter("node <> to").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("to").alias("component"))
        state = now
