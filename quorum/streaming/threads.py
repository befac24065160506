"""Incremental thread roots for replies arriving in any order.

The roots table holds, per reply: parent_id, root_id, depth and
root_parent (the parent id its chain stops at: null at a true root, a
missing id when the thread is broken). A batch of new replies changes
only two things:

* each new reply needs its root: through a parent already in the table it
  reaches that parent's root in depth + 1 links; through a parent in the
  same batch it takes one link; otherwise it is a root itself;
* an existing thread whose root was waiting for a missing parent that has
  now arrived hangs below the new reply, so all its replies move to the new
  root and get deeper by the new distance of their old root.

Both are solved on a small graph — the new replies plus the existing roots
they touch — with the same pointer doubling as the batch operator, and the
table is then updated with one join on root_id against the re-rooted roots.
The work per batch is one pass over the table plus a walk over the batch,
not a walk over all replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.operators.threads import resolve_pointers

STATE_SCHEMA = "reply_id bigint, parent_id bigint, root_id bigint, depth bigint, root_parent bigint"


def add_replies(roots: DataFrame, replies: DataFrame) -> DataFrame:
    """The roots table after adding ``replies`` (id, parent_id, ...); replies already present are ignored."""
    known = roots.select(F.col("reply_id").alias("id"))
    new = replies.select("id", "parent_id").dropDuplicates(["id"]).join(known, "id", "left_anti")
    new_ids = new.select(F.col("id").alias("parent_id"), F.lit(True).alias("_in_batch"))
    via_old = roots.select(
        F.col("reply_id").alias("parent_id"),
        F.col("root_id").alias("_p_root"),
        F.col("depth").alias("_p_depth"),
    )
    linked = new.join(via_old, "parent_id", "left").join(new_ids, "parent_id", "left")
    new_state = linked.select(
        "id",
        F.when(F.col("_p_root").isNotNull(), F.col("_p_root"))
        .when(F.col("_in_batch"), F.col("parent_id"))
        .otherwise(F.col("id"))
        .alias("ptr"),
        F.when(F.col("_p_root").isNotNull(), F.col("_p_depth") + 1)
        .when(F.col("_in_batch"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("dist"),
        (F.col("_p_root").isNull() & F.col("_in_batch").isNull()).alias("done"),
        F.when(F.col("_p_root").isNull() & F.col("_in_batch").isNull(), F.col("parent_id"))
        .cast("long")
        .alias("root_parent"),
    )
    old_roots = roots.filter(F.col("depth") == 0).select(
        F.col("reply_id").alias("id"), "root_parent"
    )
    # Existing roots whose missing parent just arrived: they now link to it.
    attached = old_roots.join(
        new.select(F.col("id").alias("root_parent")), "root_parent", "left_semi"
    ).select(
        "id",
        F.col("root_parent").alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
        F.lit(False).alias("done"),
        F.lit(None).cast("long").alias("root_parent"),
    )
    # Existing roots that new replies hang below, and that stay roots.
    targets = new_state.filter(~F.col("done")).select(F.col("ptr").alias("id")).join(
        known, "id", "left_semi"
    ).distinct()
    staying = (
        old_roots.join(targets, "id", "left_semi")
        .join(attached.select("id"), "id", "left_anti")
        .select(
            "id",
            F.col("id").alias("ptr"),
            F.lit(0).cast("long").alias("dist"),
            F.lit(True).alias("done"),
            "root_parent",
        )
    )
    solved = resolve_pointers(new_state.unionByName(attached).unionByName(staying))
    moved = solved.join(attached.select("id"), "id", "left_semi").select(
        F.col("id").alias("root_id"),
        F.col("ptr").alias("_new_root"),
        F.col("dist").alias("_shift"),
        F.col("root_parent").alias("_new_root_parent"),
    )
    updated = roots.join(moved, "root_id", "left").select(
        "reply_id",
        "parent_id",
        F.coalesce("_new_root", "root_id").alias("root_id"),
        (F.col("depth") + F.coalesce("_shift", F.lit(0))).alias("depth"),
        F.when(F.col("_new_root").isNotNull(), F.col("_new_root_parent"))
        .otherwise(F.col("root_parent"))
        .alias("root_parent"),
    )
    added = solved.join(new.select("id", "parent_id"), "id").select(
        F.col("id").alias("reply_id"),
        "parent_id",
        F.col("ptr").alias("root_id"),
        F.col("dist").alias("depth"),
        "root_parent",
    )
    return updated.unionByName(added)


def public_roots(state: DataFrame) -> DataFrame:
    return state.select(
        "reply_id", "root_id", "depth", F.col("root_parent").isNotNull().alias("broken")
    )
