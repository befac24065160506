"""Approximate answers stay within their stated error of the exact ones."""

import os

from pyspark.sql import functions as F

from quorum.operators import approx, engagement
from quorum.sources.tables import read_table


def test_distinct_counts_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    likes = read_table(spark, tables, "question_likes")
    questions = read_table(spark, tables, "questions")
    exact = (
        likes.filter(F.col("user_id").isNotNull())
        .join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
        .groupBy("question_id")
        .agg(F.countDistinct("user_id").alias("exact"))
    )
    est = approx.approx_distinct_likers(likes, questions)
    joined = exact.join(est, "question_id", "full").collect()
    assert joined and all(r.exact is not None and r.num_likers is not None for r in joined)
    assert all(abs(r.num_likers - r.exact) <= 0.05 * r.exact for r in joined)


def test_quantiles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    likes = read_table(spark, tables, "question_likes")
    questions = read_table(spark, tables, "questions")
    counts = sorted(r.num_likes for r in engagement.num_likes(questions, likes).collect())
    q = len(counts)
    for row in approx.approx_like_count_quantiles(questions, likes).collect():
        below = sum(1 for c in counts if c < row.num_likes)
        at_most = sum(1 for c in counts if c <= row.num_likes)
        assert below <= (row.quantile + 0.01) * q
        assert at_most >= (row.quantile - 0.01) * q


def test_approx_board_ranks_by_count(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    likes = read_table(spark, tables, "question_likes")
    questions = read_table(spark, tables, "questions")
    board = [tuple(r) for r in approx.approx_most_liked(questions, likes, 10).orderBy("rank").collect()]
    exact = [(r.rank, r.id, float(r.num_likes)) for r in engagement.most_liked(questions, likes, 10).orderBy("rank").collect()]
    assert board == exact
