"""Plan shape: pushed filters, pruned scans, no Python in the hot path, no cross joins."""

import os

from quorum.operators import engagement, lookups, relations
from quorum.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, data_dir):
    questions = read_table(spark, os.path.join(data_dir, "sf0.01"), "questions")
    text = plan(lookups.where_equals(questions, {"user_id": 5}))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,5)]" in text


def test_counts_read_only_the_key_column(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    likes = read_table(spark, tables, "question_likes")
    questions = read_table(spark, tables, "questions")
    text = plan(engagement.num_likes(questions, likes))
    assert "ReadSchema: struct<question_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint>" in text
    # The count is partial before the shuffle.
    assert "partial_count" in text


def test_no_python_or_cartesian(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    t = {n: read_table(spark, tables, n) for n in ["users", "questions", "replies", "question_likes"]}
    frames = [
        relations.reply_thread_view(t["replies"], t["users"], t["questions"]),
        relations.liker_author_pairs(t["question_likes"], t["questions"]),
        engagement.top_karma_users(t["users"], t["questions"], t["question_likes"], 10),
    ]
    for df in frames:
        text = plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in text


def test_engagement_counts_shuffle_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    t = {n: read_table(spark, tables, n) for n in ["questions", "question_likes", "question_follows", "replies"]}
    text = plan(
        engagement.engagement_counts(
            t["questions"], t["question_likes"], t["question_follows"], t["replies"]
        )
    )
    # Likes, follows and replies are counted together: one partial aggregate,
    # one shuffle on question_id.
    assert text.count("Exchange hashpartitioning(question_id") == 1
    assert "partial_count" in text
    assert "Union" in text


def test_rows_without_a_key_are_spread(spark, data_dir):
    replies = read_table(spark, os.path.join(data_dir, "sf0.01"), "replies")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(relations.parent_reply(replies))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(parent_id" in line]
    assert len(exchanges) == 2 and all("_spread" in line for line in exchanges)
