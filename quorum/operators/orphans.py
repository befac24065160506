"""Removing rows that refer to nothing, and whatever referred to those rows.

Users refer to nothing, so they all stay. Questions go with their missing authors, and take
their follows and likes along. Replies refer to replies: one that goes takes all replies below
it along, however deep the thread is.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions.joins import left_join_known
from quorum.operators.checks import missing_ids
from quorum.schema import FOREIGN_KEYS
from quorum.session import cut_lineage


def flag_missing(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Add ``reason``: which references of a row of table ``name`` are missing, or null."""
    flagged, reasons = tables[name], []
    for child, column, parent in FOREIGN_KEYS:
        if child == name:
            missing = missing_ids(tables, child, column, parent).withColumn(f"_no_{column}", F.lit(f"missing {column}"))
            flagged = left_join_known(flagged, missing, column)
            reasons.append(F.col(f"_no_{column}"))
    reason = F.nullif(F.concat_ws(", ", *reasons), F.lit(""))
    return flagged.select(*tables[name].columns, reason.alias("reason"))


def replies_below(replies: DataFrame, removed: DataFrame) -> DataFrame:
    """Ids of all replies under those in ``removed`` (column ``id``), to any depth.

    Every reply keeps a pointer to one it lies below. In each step it takes over what its
    pointer's reply knows: that it goes too, or where to look next, which doubles the
    distance. A reply whose pointer ends at the top of a thread is done and stays. Parents
    that form a loop never end; once a step removes nothing, none further up can go either,
    so the replies in the loop stay.
    """
    marked = removed.select("id", F.lit(True).alias("gone"))
    looking = cut_lineage(replies.select("id", F.col("parent_id").alias("up")).filter("up is not null").join(marked, "id", "left_anti"))
    gone = [cut_lineage(marked)]
    while True:
        known = reduce(DataFrame.union, gone).select(F.col("id").alias("up"), F.lit(None).cast("long").alias("next"), "gone")
        further = looking.select(F.col("id").alias("up"), F.col("up").alias("next"), F.lit(False).alias("gone"))
        stepped = cut_lineage(looking.join(known.union(further), "up").select("id", F.col("next").alias("up"), "gone"))
        found = stepped.filter("gone").select("id", "gone")
        if found.isEmpty():
            return reduce(DataFrame.union, gone[1:], gone[0].limit(0)).select("id")
        gone.append(found)
        looking = stepped.filter("not gone").drop("gone")


def mark_orphans(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every forum table with a ``reason`` for each row that has to go, null for the others.

    Without those rows, every declared reference that is not null names an existing row.
    Ids must be unique within their tables.
    """
    marked = {"users": tables["users"].withColumn("reason", F.lit(None).cast("string"))}
    marked["questions"] = cut_lineage(flag_missing(tables, "questions"))
    # Follows and likes are checked against the questions that stay.
    kept = dict(tables) | {"questions": marked["questions"].filter("reason is null")}
    for name in ("question_follows", "question_likes"):
        marked[name] = flag_missing(kept, name)

    replies = cut_lineage(flag_missing(tables, "replies"))
    below = replies_below(replies, replies.filter("reason is not null"))
    lost = below.withColumn("_lost", F.lit("removed parent_id"))
    marked["replies"] = replies.join(lost, "id", "left").select(
        *tables["replies"].columns, F.coalesce("reason", "_lost").alias("reason")
    )
    return marked
