"""Consecutive numbering of a whole table in a given order, without one big task.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` alone leaves gaps. Instead the rows are
range-partitioned and sorted on the order, materialised in the checkpoint
folder (range bounds are sampled, so recomputing could move rows), and then
numbered as: start + rows in earlier partitions + position in the partition.
The per-partition counts are one row per partition, a size bounded by the
partition count rather than the data, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.session import cut_lineage


def number_in_order(
    df: DataFrame, order: list[Column], name: str, start: int = 1
) -> DataFrame:
    """Add ``name``: start, start + 1, ... following ``order`` (which must be a total order)."""
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    positioned = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        # Within one partition of a materialised frame this is (partition << 33) + position.
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = positioned.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (
            F.lit(start)
            + F.col("_offset")
            + F.col("_mono")
            - F.shiftleft(F.col("_part").cast("long"), 33)
        ).cast("long"),
    )
    return numbered.drop("_part", "_mono", "_offset")


# Rows that one window adds up; the sums of these blocks are added up afterwards.
_BLOCK_ROWS = 100_000


def total_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order`` (a total order)."""
    numbered = number_in_order(df, order, "_n", start=0).withColumn("_block", F.expr(f"_n div {_BLOCK_ROWS}"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("_block").agg(F.sum(value).alias("_sum"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    summed = numbered.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(blocks, "_block")
    return summed.withColumn(name, F.col("_offset") + F.col("_within")).drop("_n", "_block", "_offset", "_within")
