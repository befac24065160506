"""Loading replies that bring their own ids, in batches accepted whole or not at all."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.schema import REQUIRED_COLUMNS
from quorum.session import cut_lineage


@dataclass
class BatchLoad:
    accepted: DataFrame
    """The new replies, under the columns of the replies table."""
    rejected: DataFrame
    """All rows of rejected batches, with a ``reason`` where the row itself is at fault."""
    batches: DataFrame
    """One row per batch: batch_id, num_rows, num_nulls, num_taken, accepted."""


def sort_batches(replies: DataFrame, rows: DataFrame) -> BatchLoad:
    """Divide ``rows`` into batches that can be added to ``replies`` and those that cannot.

    Rows delivered twice (equal in every column) are one row. A row is at fault if a required
    value is null, or if its id is held by a reply or by another row of any batch, accepted
    or not. One such row rejects its batch.
    """
    rows = rows.distinct()
    ids = rows.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    # The ids of a load are few beside the replies, whose ids are read but not shuffled then.
    held = replies.select("id").join(ids.select("id"), "id", "left_semi").distinct().withColumn("_held", F.lit(True))
    ids = ids.join(held, "id", "left").select("id", (F.col("_repeated") | F.col("_held").isNotNull()).alias("_taken"))
    nulls = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED_COLUMNS["replies"]]
    checked = cut_lineage(
        rows.join(ids, "id")
        .withColumn("_null", F.nullif(F.concat_ws(", ", *nulls), F.lit("")))
        .withColumn("reason", F.nullif(F.concat_ws(", ", "_null", F.when(F.col("_taken"), F.lit("taken id"))), F.lit("")))
    )
    batches = cut_lineage(
        checked.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(F.col("_null").isNotNull()).alias("num_nulls"),
            F.count_if("_taken").alias("num_taken"),
            (F.count("reason") == 0).alias("accepted"),
        )
    )
    sorted_rows = checked.join(batches.select("batch_id", "accepted"), "batch_id")
    return BatchLoad(
        sorted_rows.filter("accepted").select(*replies.columns),
        sorted_rows.filter("not accepted").select(*rows.columns, "reason"),
        batches,
    )
