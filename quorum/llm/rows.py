"""Choosing rows of a table whose other columns are not known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def choose_rows(
    docs: DataFrame, doc_id: str, key: Column, chosen: DataFrame, how: str = "left_semi", once: bool = False
) -> DataFrame:
    """The rows of ``docs`` whose id and ``key`` are in ``chosen`` (columns doc_id, key), or are not for a left_anti join.

    All columns stay, whatever they are called. With ``once``, one of the rows that share both stays.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{doc_id}`").alias("row_id"), key.alias("row_key")
    )
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("key"))
    found = rows.join(chosen.select("doc_id", "key"), same, how)
    if once:
        found = found.dropDuplicates(["row_id", "row_key"])
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
