"""Small column-level building blocks, all built-in Spark expressions."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType


def truncated_div(numerator: str, denominator: str) -> Column:
    """Integer quotient of two integer columns, truncated toward zero.

    This is the integer division of SQL engines (3 likes over 2 questions is
    1). A zero denominator gives null rather than an error.
    """
    return F.expr(
        f"CASE WHEN `{denominator}` <> 0 THEN `{numerator}` div `{denominator}` END"
    )


def edge_counts(edges: DataFrame, key: str, out_key: str, count_name: str) -> DataFrame:
    """One row per non-null ``key`` with the number of edge rows holding it.

    Every row counts, repeats included. Partial aggregation runs before the
    shuffle, so a hot key costs one row per map task, not one per edge.
    """
    return (
        edges.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def all_of(conditions: list[Column]) -> Column:
    """AND of the conditions; no conditions is true."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def bound_equals(column: str, dtype: DataType, value) -> Column:
    """``column = value`` with ``value`` bound as plain data, never as SQL text.

    ``None`` tests for null. A value of another kind than the column matches
    nothing: text against a number column, a number against a text column,
    and a fractional number against an integer column. Text compares byte for
    byte.
    """
    if value is None:
        return F.col(column).isNull()
    if isinstance(dtype, StringType):
        if isinstance(value, str):
            return F.col(column) == F.lit(value)
        return F.lit(False)
    if isinstance(dtype, IntegralType):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return F.lit(False)
        if isinstance(value, float):
            if not math.isfinite(value) or not value.is_integer():
                return F.lit(False)
            value = int(value)
        if not -(2**63) <= value < 2**63:
            return F.lit(False)
        return F.col(column) == F.lit(value).cast("long")
    return F.col(column) == F.lit(value)


def typed_key(column: str, source: DataType, target: DataType) -> Column:
    """A key column converted to the type of the column it is matched against.

    Conversions that could create a false match give null, which matches
    nothing: text against a number column, a number against a text column,
    and a fractional number against an integer column.
    """
    c = F.col(column)
    if source == target:
        return c
    if isinstance(target, IntegralType) and isinstance(source, IntegralType):
        return c.cast(target)
    if isinstance(target, IntegralType) and isinstance(source, NumericType):
        whole = c.isNotNull() & (c == F.floor(c))
        return F.when(whole, c.try_cast(target))
    return F.lit(None).cast(target)


# Largest n ranked in one task; beyond it ranking is distributed.
TOP_N_IN_ONE_TASK = 100_000


def rank_top(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``; negative ``n`` keeps all.

    ``order`` must be a total order (end it with a unique column). A small
    ``n`` plans as a per-partition top-n followed by one merge of at most n
    rows per partition (``TakeOrderedAndProject``), with no global sort; the
    rank is numbered over those n rows. A large or negative ``n`` uses a
    range-partitioned sort and ranks from per-partition offsets, so no task
    ever holds more than its share of the rows.
    """
    if n == 0:
        return df.limit(0).withColumn("rank", F.lit(None).cast("long"))
    if 0 < n <= TOP_N_IN_ONE_TASK:
        top = df.orderBy(*order).limit(n)
        # At most n rows: a single-partition window over them is bounded.
        return top.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order)).cast("long")
        )
    from quorum.functions.numbering import number_in_order

    ranked = number_in_order(df, order, "rank", start=1)
    return ranked if n < 0 else ranked.filter(F.col("rank") <= n)


def rank_top_within(df: DataFrame, group: str, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows of each ``group`` by ``order``, with a 1-based ``rank``; negative ``n`` keeps all.

    ``order`` must be a total order within a group. For a small ``n`` every task first cuts
    its rows of a group to n. Otherwise all rows are numbered by group and order
    together, and each group counts from its own first number.
    """
    if n == 0:
        return df.limit(0).withColumn("rank", F.lit(None).cast("long"))
    if 0 < n <= TOP_N_IN_ONE_TASK:
        number = F.row_number().over(Window.partitionBy(group).orderBy(*order))
        return df.withColumn("rank", number.cast("long")).filter(F.col("rank") <= n)
    from quorum.functions.numbering import number_in_order

    numbered = number_in_order(df, [F.col(group), *order], "rank")
    first = numbered.groupBy(group).agg(F.min("rank").alias("_first"))
    ranked = numbered.join(first, group).withColumn("rank", F.col("rank") - F.col("_first") + 1).drop("_first")
    return ranked if n < 0 else ranked.filter(F.col("rank") <= n)
