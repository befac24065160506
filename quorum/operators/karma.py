"""Bringing stored karma up to date from what changed, without counting everything again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions.exprs import truncated_div
from quorum.operators.engagement import like_counts
from quorum.session import cut_lineage


def karma_deltas(before: DataFrame, after: DataFrame, likes: DataFrame, new_likes: DataFrame) -> DataFrame:
    """(user_id, d_questions, d_likes) for every author whose sums change.

    ``before`` and ``after`` are the questions, ``new_likes`` the likes recorded since, of which
    rows with one ``seq`` are one like. Only questions that are new, changed their author or
    were liked count: each is taken from its old author and given to its new one, with all
    its likes.
    """
    was = before.select("id", F.col("user_id").alias("was"), F.lit(1).alias("existed"))
    fresh = like_counts(new_likes.select("seq", "question_id").dropDuplicates(["seq"])).select(
        F.col("question_id").alias("id"), F.col("num_likes").alias("added")
    )
    both = after.select("id", F.col("user_id").alias("now")).join(was, "id", "left").join(fresh, "id", "left")
    moved = F.col("existed").isNull() | ~F.col("was").eqNullSafe(F.col("now"))
    touched = cut_lineage(both.filter(moved | F.col("added").isNotNull()))
    # Counted before the join, so that a task sends one row for a much-liked question.
    counted = touched.join(like_counts(likes).withColumnRenamed("question_id", "id"), "id", "left")
    likes_before = F.coalesce("num_likes", F.lit(0))
    signed = F.array(
        F.struct(F.col("was").alias("user_id"), (-F.coalesce("existed", F.lit(0))).cast("long").alias("q"), (-likes_before).alias("n")),
        F.struct(F.col("now").alias("user_id"), F.lit(1).cast("long").alias("q"), (likes_before + F.coalesce("added", F.lit(0))).alias("n")),
    )
    sums = counted.select(F.inline(signed)).filter("user_id is not null").groupBy("user_id")
    return sums.agg(F.sum("q").alias("d_questions"), F.sum("n").alias("d_likes")).filter("d_questions <> 0 or d_likes <> 0")


def changed_karma(users: DataFrame, karma: DataFrame, deltas: DataFrame) -> DataFrame:
    """Both states of every user whose karma changes; ``karma`` is the table before."""
    known = karma.select("user_id", *[F.col(c).alias(f"{c}_before") for c in ("num_questions", "num_likes", "average")])
    both = deltas.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(known, "user_id", "left")
    for c, delta in (("num_questions", "d_questions"), ("num_likes", "d_likes")):
        both = both.withColumn(f"{c}_before", F.coalesce(f"{c}_before", F.lit(0)).cast("long"))
        both = both.withColumn(c, (F.col(f"{c}_before") + F.col(delta)).cast("long"))
    both = both.withColumn("average", truncated_div("num_likes", "num_questions").cast("long"))
    return both.select(
        "user_id", "num_questions_before", "num_likes_before", "average_before", "num_questions", "num_likes", "average"
    )


def updated_karma(karma: DataFrame, changes: DataFrame) -> DataFrame:
    """The karma table with the changes written over it; users left without questions go."""
    kept = karma.join(changes.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(changes.filter("num_questions > 0").select(*karma.columns))
