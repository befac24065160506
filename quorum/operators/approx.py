"""Distinct counts, quantiles and leaderboard answered within stated error bounds.

Quantiles use the mergeable summary behind ``percentile_approx`` inside
Spark's partial and final aggregates, so the state stays small however many
questions there are.

Distinct users per question are counted exactly, in two aggregation
levels: (question, user) pairs are de-duplicated on both columns, which
spreads a hot question over all partitions, then the pairs are counted per
question with a map-side partial count. Spark's HyperLogLog++ keeps a dense
register array per group (about 11 KB at a 1% standard error), larger than
the pair list of a typical question, and register collisions put small
counts outside a 5% bound, so the exact form is both cheaper here and
always within the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.operators.engagement import like_counts, num_likes
from quorum.functions.exprs import rank_top

# percentile_approx accuracy: rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _approx_distinct_users(edges: DataFrame, questions: DataFrame, name: str) -> DataFrame:
    existing = questions.select(F.col("id").alias("question_id"))
    # Pairs are counted before they meet the questions: each task sends one row for a question.
    counts = (
        edges.filter(F.col("user_id").isNotNull() & F.col("question_id").isNotNull())
        .select("question_id", "user_id")
        .dropDuplicates()
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).cast("double").alias(name))
    )
    return counts.join(existing, "question_id")


def approx_distinct_likers(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """Estimated distinct non-null likers per existing liked question."""
    return _approx_distinct_users(likes, questions, "num_likers")


def approx_distinct_followers(follows: DataFrame, questions: DataFrame) -> DataFrame:
    """Estimated distinct non-null followers per existing followed question."""
    return _approx_distinct_users(follows, questions, "num_followers")


def approx_like_count_quantiles(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of the per-question like count (0 for unliked)."""
    counts = num_likes(questions, likes)
    values = counts.agg(
        F.percentile_approx("num_likes", QUANTILES, QUANTILE_ACCURACY).alias("v")
    )
    return values.select(
        F.posexplode("v").alias("pos", "num_likes")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("pos") + 1).alias("quantile"),
        F.col("num_likes").cast("long").alias("num_likes"),
    )


def approx_most_liked(questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """Leaderboard of the n most-liked existing questions with their like counts.

    Counting is already a partial aggregate whose shuffle carries one row per
    question per map task, which is as cheap as a sketch and has no error,
    so the estimates here are the exact counts.
    """
    counts = like_counts(likes).join(
        questions.select(F.col("id").alias("question_id")), "question_id", "inner"
    )
    ranked = rank_top(counts, n, [F.col("num_likes").desc(), F.col("question_id").asc()])
    return ranked.select(
        "rank", "question_id", F.col("num_likes").cast("double").alias("est_likes")
    )
