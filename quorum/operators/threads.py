"""Reply threads followed to any depth.

Replies form a forest stored as parent links. Walking links one level per
step would take as many Spark jobs as the deepest thread. Instead both
operators use pointer doubling: every step, each unfinished reply jumps to
its pointer's pointer, so the reach doubles and the number of steps is the
logarithm of the depth. Each step is one equi-join on the pointer and its
result is checkpointed in the shared checkpoint folder, which keeps the plan
small and lets a lost executor recompute only the current step.

A link counts only when the parent exists; a chain ends at a null parent or
at a parent id that names no reply (a broken thread).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions.joins import left_join_known
from quorum.functions.numbering import total_before
from quorum.session import cut_lineage, write_step

# 2**64 exceeds any possible depth; more steps than this means a cycle.
_MAX_STEPS = 64


def _links(replies: DataFrame) -> DataFrame:
    """(id, parent_id, has_parent): has_parent is true when the parent reply exists."""
    nodes = replies.select("id", "parent_id")
    existing = replies.select(F.col("id").alias("parent_id")).withColumn(
        "has_parent", F.lit(True)
    )
    return left_join_known(nodes, existing, "parent_id").select(
        "id", "parent_id", F.coalesce("has_parent", F.lit(False)).alias("has_parent")
    )


def resolve_pointers(state: DataFrame) -> DataFrame:
    """Follow pointers to the end by doubling.

    ``state`` has one row per node: id, ptr (the next node, or itself when
    done), dist (links from id to ptr), done (ptr is the last node of the
    chain) and root_parent (for a finished row, the parent id the chain
    stopped at, null at a true root). Each step joins the unfinished rows
    with their pointer's row and jumps over it, so reach doubles per step.
    Returns the same columns with every row done.
    """
    state = cut_lineage(state.select("id", "ptr", "dist", "done", "root_parent"))
    for _ in range(_MAX_STEPS):
        active = state.filter(~F.col("done"))
        if active.isEmpty():
            return state
        target = state.select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
            F.col("root_parent").alias("t_root_parent"),
        )
        stepped = active.join(target, "ptr", "inner").select(
            "id",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
            F.col("t_root_parent").alias("root_parent"),
        )
        state = cut_lineage(state.filter(F.col("done")).unionByName(stepped))
    raise ValueError("reply parent links contain a cycle")


def initial_pointers(links: DataFrame) -> DataFrame:
    """Pointer state from (id, parent_id, has_parent): one link up, or done at a root."""
    return links.select(
        "id",
        F.when(F.col("has_parent"), F.col("parent_id")).otherwise(F.col("id")).alias("ptr"),
        F.when(F.col("has_parent"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        (~F.col("has_parent")).alias("done"),
        F.when(F.col("has_parent"), F.lit(None)).otherwise(F.col("parent_id")).cast("long").alias("root_parent"),
    )


def reply_thread_roots(replies: DataFrame) -> DataFrame:
    """reply_id, root_id, depth and broken for every reply.

    The root is reached by following existing parents to the top; depth is
    the number of links followed; broken says the root's own parent_id is
    set but names no reply.
    """
    state = resolve_pointers(initial_pointers(_links(replies)))
    return state.select(
        F.col("id").alias("reply_id"),
        F.col("ptr").alias("root_id"),
        F.col("dist").alias("depth"),
        F.col("root_parent").isNotNull().alias("broken"),
    )


def thread_sizes(replies: DataFrame) -> DataFrame:
    """Per thread root: its question, the replies in the thread and its deepest level."""
    roots = reply_thread_roots(replies)
    sizes = roots.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("num_replies"), F.max("depth").alias("max_depth")
    )
    heads = replies.select(
        F.col("id").alias("root_id"), "question_id"
    ).join(roots.filter(F.col("depth") == 0).select(F.col("reply_id").alias("root_id"), "broken"), "root_id")
    return heads.join(sizes, "root_id").select(
        "root_id", "question_id", "num_replies", "max_depth", "broken"
    )


def reply_ancestors(replies: DataFrame) -> DataFrame:
    """Every (reply, ancestor, distance) reached through existing parents.

    Doubling: ``pairs`` holds all ancestors at distances 1..s and ``jump``
    the ancestor at exactly s. Joining ``jump`` with ``pairs`` adds
    distances s+1..2s, and joining ``jump`` with itself gives the ancestor
    at 2s. It stops when no reply has an ancestor at distance s.
    """
    links = _links(replies).filter(F.col("has_parent"))
    jump = cut_lineage(links.select("id", F.col("parent_id").alias("anc")))
    pairs = cut_lineage(jump.select("id", "anc", F.lit(1).cast("long").alias("dist")))
    span = 1
    for _ in range(_MAX_STEPS):
        if jump.isEmpty():
            break
        via = jump.select("id", F.col("anc").alias("mid"))
        farther = via.join(
            pairs.select(F.col("id").alias("mid"), "anc", "dist"), "mid"
        ).select("id", "anc", (F.col("dist") + F.lit(span)).alias("dist"))
        next_jump = via.join(jump.select(F.col("id").alias("mid"), "anc"), "mid").select(
            "id", "anc"
        )
        pairs = cut_lineage(pairs.unionByName(farther))
        jump = cut_lineage(next_jump)
        span *= 2
    else:
        raise ValueError("reply parent links contain a cycle")
    return pairs.select(
        F.col("id").alias("reply_id"), F.col("anc").alias("ancestor_id"), F.col("dist").alias("distance")
    )


def _replies_from_each(links: DataFrame) -> DataFrame:
    """(id, size): the replies at and below each reply; none for replies that hang on a loop.

    In each step every reply passes what it has counted to the reply ``up`` above it, and
    then looks twice as far up. One that has nothing further above it has no more to pass.
    """
    one = F.lit(1).cast("long").alias("size")
    parts = [links.filter(~F.col("has_parent")).select("id", one)]
    active = write_step(links.filter("has_parent").select("id", F.col("parent_id").alias("up"), one))
    left = active.count()
    while left:
        passed = write_step(active.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more")))
        further = active.select(F.col("id").alias("up"), F.col("up").alias("next"))
        stepped = write_step(
            active.join(further, "up", "left")
            .join(passed, "id", "left")
            .select("id", F.col("next").alias("up"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"))
        )
        parts.append(stepped.filter("up is null").select("id", "size"))
        parts.append(passed.join(active.select("id"), "id", "left_anti").select("id", F.col("more").alias("size")))
        active = stepped.filter("up is not null")
        before, left = left, active.count()
        if left == before:  # below a top, some reply ends in every step: only loops are left
            break
    return reduce(DataFrame.union, parts).groupBy("id").agg(F.sum("size").alias("size"))


def _sum_to_top(state: DataFrame) -> DataFrame:
    """Add up ``value`` from each row to the top of its thread, by doubling.

    ``state`` has id, ptr (the parent, or the row itself at the top), dist (links to ptr),
    value and done (true at the top). Returns it with ptr at the top for every row.
    """
    state = write_step(state)
    while True:
        active = state.filter("not done")
        if active.isEmpty():
            return state
        target = state.select(F.col("id").alias("ptr"), *[F.col(c).alias(f"t_{c}") for c in ("ptr", "dist", "value", "done")])
        stepped = active.join(target, "ptr").select(
            "id",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            (F.col("value") + F.col("t_value")).alias("value"),
            F.col("t_done").alias("done"),
        )
        state = write_step(state.filter("done").unionByName(stepped))


def thread_reading_order(replies: DataFrame) -> DataFrame:
    """Where each reply stands when its thread is read from top to bottom.

    Every reply is followed by the answers to it in order of their ids, each with all that
    is below it. A reply whose parent is null or missing starts a thread. Returns reply_id,
    root_id, position (from 1), depth and num_below; replies whose parents form a loop,
    and all below those, are left out. Ids must be unique.

    A reply stands behind its parent and the parent's earlier answers with all below them.
    How many those are follows from one running total over all replies, sorted by parent;
    positions are then sums along the way to the top. No task needs a whole thread or all
    answers to one reply.
    """
    links = write_step(_links(replies))
    sized = links.join(_replies_from_each(links), "id")
    answers = write_step(
        total_before(sized.filter("has_parent"), [F.col("parent_id").asc(), F.col("id").asc()], "size", "before")
    )
    # Of the running total, each reply's own answers start at ``start``.
    starts = answers.groupBy(F.col("parent_id").alias("id")).agg(F.min("before").alias("start"))
    tops = sized.filter(~F.col("has_parent")).select("id", F.col("id").alias("ptr"), "size", F.lit(0).cast("long").alias("before"))
    rows = tops.unionByName(answers.select("id", F.col("parent_id").alias("ptr"), "size", "before"))
    rows = write_step(rows.join(starts, "id", "left").withColumn("start", F.coalesce("start", F.lit(0))))
    top = F.col("id") == F.col("ptr")
    placed = _sum_to_top(
        rows.select(
            "id",
            "ptr",
            F.when(top, 0).otherwise(1).cast("long").alias("dist"),
            (F.col("before") + 1 - F.col("start")).alias("value"),
            top.alias("done"),
        )
    )
    return placed.join(rows.select("id", "size", "start"), "id").select(
        F.col("id").alias("reply_id"),
        F.col("ptr").alias("root_id"),
        (F.col("value") + F.col("start")).alias("position"),
        F.col("dist").alias("depth"),
        (F.col("size") - 1).alias("num_below"),
    )
