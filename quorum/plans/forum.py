"""Read-only forum jobs: each takes a session and the folder holding the tables.

Every job reads whole tables under their declared schemas and returns a lazy
DataFrame. Jobs with keyed parameters default to keys derived from the
tables themselves, so they always run over all the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quorum.operators import approx, checks, engagement, influence, lookups, relations, search, suggestions, threads
from quorum.schema import FORUM_TABLES
from quorum.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def forum_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, tables_dir, name) for name in FORUM_TABLES}


# Lookups and filters.


def find_by_id(spark, tables_dir, ids=None):
    """Questions by id. By default the ids are every question_id the likes name,
    repeats, nulls and dangling ids included, so the lookup runs as one join."""
    questions = _t(spark, tables_dir, "questions")
    if ids is None:
        ids = _t(spark, tables_dir, "question_likes").select("question_id")
    return lookups.find_by_id(questions, ids)


# Default conditions: questions without an author.
DEFAULT_CONDITIONS: Mapping[str, object] = {"user_id": None}


def where_equals(spark, tables_dir, conditions=None):
    questions = _t(spark, tables_dir, "questions")
    return lookups.where_equals(
        questions, DEFAULT_CONDITIONS if conditions is None else conditions
    )


# Default predicate: questions whose body runs past the 1000 characters the
# forum once declared, or whose title holds an apostrophe.
DEFAULT_PREDICATE = "char_length(body) > 1000 OR title LIKE '%''%'"


def where_expr(spark, tables_dir, predicate=None):
    questions = _t(spark, tables_dir, "questions")
    return lookups.where_expr(questions, DEFAULT_PREDICATE if predicate is None else predicate)


def find_by_columns(spark, tables_dir, keys=None):
    """Replies matching key rows. By default the keys are the (user_id,
    question_id) pairs of the follow table: replies users wrote on questions
    they follow."""
    replies = _t(spark, tables_dir, "replies")
    if keys is None:
        keys = _t(spark, tables_dir, "question_follows").select("user_id", "question_id")
    return lookups.find_by_columns(replies, keys)


def user_by_name(spark, tables_dir):
    return lookups.user_by_name(_t(spark, tables_dir, "users"))


def shared_names(spark, tables_dir):
    return lookups.shared_names(_t(spark, tables_dir, "users"))


def _user_ids(spark, tables_dir, user_ids):
    return _t(spark, tables_dir, "users").select("id") if user_ids is None else user_ids


def questions_by_author(spark, tables_dir, user_ids=None):
    return lookups.questions_by_author(
        _t(spark, tables_dir, "questions"), _user_ids(spark, tables_dir, user_ids)
    )


def replies_by_author(spark, tables_dir, user_ids=None):
    return lookups.replies_by_author(
        _t(spark, tables_dir, "replies"), _user_ids(spark, tables_dir, user_ids)
    )


def replies_by_question(spark, tables_dir, question_ids=None):
    if question_ids is None:
        question_ids = _t(spark, tables_dir, "questions").select("id")
    return lookups.replies_by_question(_t(spark, tables_dir, "replies"), question_ids)


def child_replies(spark, tables_dir, reply_ids=None):
    replies = _t(spark, tables_dir, "replies")
    return lookups.child_replies(replies, replies.select("id") if reply_ids is None else reply_ids)


def posts_by_name(spark, tables_dir, fname=None, lname=None):
    """Posts of the user a name resolves to. Without a name, every name pair
    in users is resolved, listing the posts of each pair's lowest-id user."""
    users = _t(spark, tables_dir, "users")
    if fname is None and lname is None:
        names = users.select("fname", "lname")
    else:
        names = spark.createDataFrame([(fname, lname)], "fname string, lname string")
    return lookups.posts_by_name(
        users, _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "replies"), names
    )


# Relationship joins.


def question_author(spark, tables_dir):
    return relations.question_author(_t(spark, tables_dir, "questions"), _t(spark, tables_dir, "users"))


def reply_author(spark, tables_dir):
    return relations.reply_author(_t(spark, tables_dir, "replies"), _t(spark, tables_dir, "users"))


def reply_question(spark, tables_dir):
    return relations.reply_question(_t(spark, tables_dir, "replies"), _t(spark, tables_dir, "questions"))


def parent_reply(spark, tables_dir):
    return relations.parent_reply(_t(spark, tables_dir, "replies"))


def question_followers(spark, tables_dir):
    return relations.question_followers(
        _t(spark, tables_dir, "question_follows"), _t(spark, tables_dir, "users")
    )


def followed_questions(spark, tables_dir):
    return relations.followed_questions(
        _t(spark, tables_dir, "question_follows"), _t(spark, tables_dir, "questions")
    )


def question_likers(spark, tables_dir):
    return relations.question_likers(
        _t(spark, tables_dir, "question_likes"), _t(spark, tables_dir, "users")
    )


def liked_questions(spark, tables_dir):
    return relations.liked_questions(
        _t(spark, tables_dir, "question_likes"), _t(spark, tables_dir, "questions")
    )


def liker_author_pairs(spark, tables_dir):
    return relations.liker_author_pairs(
        _t(spark, tables_dir, "question_likes"), _t(spark, tables_dir, "questions")
    )


def reply_thread_view(spark, tables_dir):
    return relations.reply_thread_view(
        _t(spark, tables_dir, "replies"), _t(spark, tables_dir, "users"), _t(spark, tables_dir, "questions")
    )


def unanswered_questions(spark, tables_dir):
    return relations.unanswered_questions(
        _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "replies")
    )


# Counts, karma and leaderboards.


def num_likes(spark, tables_dir):
    return engagement.num_likes(_t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes"))


def average_karma(spark, tables_dir):
    return engagement.average_karma(
        _t(spark, tables_dir, "users"), _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes")
    )


def most_liked(spark, tables_dir, n=10):
    return engagement.most_liked(_t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes"), n)


def most_followed(spark, tables_dir, n=10):
    return engagement.most_followed(
        _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_follows"), n
    )


def most_liked_with_authors(spark, tables_dir, n=10):
    return engagement.most_liked_with_authors(
        _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes"), _t(spark, tables_dir, "users"), n
    )


def most_followed_with_authors(spark, tables_dir, n=10):
    return engagement.most_followed_with_authors(
        _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_follows"), _t(spark, tables_dir, "users"), n
    )


def top_karma_users(spark, tables_dir, n=10):
    return engagement.top_karma_users(
        _t(spark, tables_dir, "users"), _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes"), n
    )


def question_page(spark, tables_dir):
    t = forum_tables(spark, tables_dir)
    return engagement.question_page(
        t["questions"], t["users"], t["question_likes"], t["question_follows"], t["replies"]
    )


# Integrity checks.


def check_not_null(spark, tables_dir):
    return checks.check_not_null(forum_tables(spark, tables_dir))


def check_primary_key(spark, tables_dir):
    return checks.check_primary_key(forum_tables(spark, tables_dir))


def check_foreign_keys(spark, tables_dir):
    return checks.check_foreign_keys(forum_tables(spark, tables_dir))


# Threads.


def reply_thread_roots(spark, tables_dir):
    return threads.reply_thread_roots(_t(spark, tables_dir, "replies"))


def thread_sizes(spark, tables_dir):
    return threads.thread_sizes(_t(spark, tables_dir, "replies"))


def reply_ancestors(spark, tables_dir):
    return threads.reply_ancestors(_t(spark, tables_dir, "replies"))


def thread_reading_order(spark, tables_dir):
    return threads.thread_reading_order(_t(spark, tables_dir, "replies"))


# Approximate answers.


def approx_distinct_likers(spark, tables_dir):
    return approx.approx_distinct_likers(_t(spark, tables_dir, "question_likes"), _t(spark, tables_dir, "questions"))


def approx_distinct_followers(spark, tables_dir):
    return approx.approx_distinct_followers(
        _t(spark, tables_dir, "question_follows"), _t(spark, tables_dir, "questions")
    )


def approx_like_count_quantiles(spark, tables_dir):
    return approx.approx_like_count_quantiles(
        _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes")
    )


def approx_most_liked(spark, tables_dir, n=10):
    return approx.approx_most_liked(_t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes"), n)


def user_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and follows that each user made on each day (UTC)."""
    likes, follows = _t(spark, tables_dir, "new_likes"), _t(spark, tables_dir, "new_follows")
    return engagement.activity_by_day(likes, follows)


def follower_digest(spark, tables_dir):
    t = forum_tables(spark, tables_dir)
    return engagement.follower_digest(
        t["users"], t["questions"], t["question_follows"], _t(spark, tables_dir, "reply_saves")
    )


def question_search(spark, tables_dir, phrase="don't", index_dir=None):
    """Questions that contain a phrase. For repeated searches, ``index_dir`` names the
    folder that ``jobs.build_search_index`` wrote for the same tables."""
    index = spark.read.schema("gram long, id long").parquet(index_dir) if index_dir else None
    questions, likes = _t(spark, tables_dir, "questions"), _t(spark, tables_dir, "question_likes")
    return search.search_questions(questions, likes, phrase, index)


# Suggestions and influence.


def recommended_questions(spark, tables_dir, n=10):
    t = forum_tables(spark, tables_dir)
    return suggestions.recommended_questions(t["users"], t["questions"], t["question_follows"], t["question_likes"], n)


def suggest_existing_questions(spark, tables_dir, n=5):
    """Existing questions whose titles resemble those of the questions waiting to be added."""
    saved = _t(spark, tables_dir, "question_saves").filter("id is null and title is not null and body is not null")
    return suggestions.similar_titles(_t(spark, tables_dir, "questions"), saved.dropDuplicates(["seq"]), n)


def user_influence(spark, tables_dir):
    t = forum_tables(spark, tables_dir)
    return influence.user_influence(t["users"], t["questions"], t["question_likes"])
