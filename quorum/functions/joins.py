"""Joins on keys that many rows lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_known(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """A left join in which rows without a key are spread over all tasks.

    They match nothing, and a shuffle on the key alone would send them all to one task.
    """
    others = [F.col(c) for c in left.columns if c != key]
    # A hash of the key on both sides; with a constant instead, only the key would decide the task.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(key))
    keyed = right.withColumn("_spread", F.xxhash64(key))
    return left.withColumn("_spread", spread).join(keyed, [key, "_spread"], "left").drop("_spread")
