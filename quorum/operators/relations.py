"""Relationship joins: authors, parents, followers, likers and their questions.

Lookups of one related row (an author, a question, a parent) are many-to-one
left joins that keep every row of the driving table, with nulls where the
reference is null or dangling. Edge traversals (followers, likers) are inner
joins, one output row per edge row. Popular questions make the edge tables
skewed on ``question_id``; where the edges are counted, they are
pre-aggregated before the join, and traversals that must keep every edge are
plain joins, in which adaptive execution splits an oversized partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions.joins import left_join_known


def _names(users: DataFrame, id_as: str, fname_as: str = "fname", lname_as: str = "lname"):
    return users.select(
        F.col("id").alias(id_as), F.col("fname").alias(fname_as), F.col("lname").alias(lname_as)
    )


def question_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Each question with its author's name; missing or null authors give null names."""
    return questions.select(F.col("id").alias("question_id"), "user_id").join(
        _names(users, "user_id"), "user_id", "left"
    ).select("question_id", "user_id", "fname", "lname")


def reply_author(replies: DataFrame, users: DataFrame) -> DataFrame:
    """Each reply with its author's name; a dangling author gives null names."""
    return replies.select(F.col("id").alias("reply_id"), "user_id").join(
        _names(users, "user_id"), "user_id", "left"
    ).select("reply_id", "user_id", "fname", "lname")


def reply_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """Each reply with the question it belongs to; a missing question gives nulls."""
    q = questions.select(
        F.col("id").alias("question_id"), "title", "body", F.col("user_id").alias("author_id")
    )
    return replies.select(F.col("id").alias("reply_id"), "question_id").join(
        q, "question_id", "left"
    ).select("reply_id", "question_id", "title", "body", "author_id")


def parent_reply(replies: DataFrame) -> DataFrame:
    """Each reply with its parent one level up; no parent or a missing one gives nulls."""
    parents = replies.select(
        F.col("id").alias("parent_id"),
        F.col("parent_id").alias("grandparent_id"),
        F.col("question_id").alias("parent_question_id"),
        F.col("user_id").alias("parent_user_id"),
        F.col("body").alias("parent_body"),
    )
    children = replies.select(F.col("id").alias("reply_id"), "parent_id")
    return left_join_known(children, parents, "parent_id").select(
        "reply_id",
        "parent_id",
        "grandparent_id",
        "parent_question_id",
        "parent_user_id",
        "parent_body",
    )


def _edge_users(edges: DataFrame, users: DataFrame) -> DataFrame:
    known = edges.filter(F.col("question_id").isNotNull()).select("question_id", "user_id")
    return known.join(_names(users, "user_id"), "user_id").select("question_id", "user_id", "fname", "lname")


def question_followers(follows: DataFrame, users: DataFrame) -> DataFrame:
    """The user behind every follow row; dangling or null followers drop out."""
    return _edge_users(follows, users)


def question_likers(likes: DataFrame, users: DataFrame) -> DataFrame:
    """The user behind every like row; dangling or null likers drop out."""
    return _edge_users(likes, users)


def _question_cols(questions: DataFrame) -> DataFrame:
    return questions.select(
        F.col("id").alias("question_id"), "title", "body", F.col("user_id").alias("author_id")
    )


def followed_questions(follows: DataFrame, questions: DataFrame) -> DataFrame:
    """The question behind every follow row, with the question's own author."""
    known = follows.filter(F.col("user_id").isNotNull()).select("user_id", "question_id")
    return known.join(_question_cols(questions), "question_id").select("user_id", "question_id", "title", "body", "author_id")


def liked_questions(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """Each question a user liked, once per (user, question) however often liked.

    Pairs are de-duplicated before the join, so repeated likes never reach it.
    """
    pairs = likes.filter(F.col("user_id").isNotNull() & F.col("question_id").isNotNull())
    pairs = pairs.select("user_id", "question_id").dropDuplicates()
    return pairs.join(_question_cols(questions), "question_id").select(
        "user_id", "question_id", "title", "body", "author_id"
    )


def liker_author_pairs(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """How many like rows each liker gave to each author's questions, self-likes included.

    Likes are first counted per (liker, question), so a hot question enters
    the join with one row per distinct liker rather than one per like.
    """
    per_question = (
        likes.filter(F.col("user_id").isNotNull() & F.col("question_id").isNotNull())
        .groupBy(F.col("user_id").alias("liker_id"), "question_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    authored = questions.filter(F.col("user_id").isNotNull()).select(
        F.col("id").alias("question_id"), F.col("user_id").alias("author_id")
    )
    return (
        per_question.join(authored, "question_id")
        .groupBy("liker_id", "author_id")
        .agg(F.sum("n").cast("long").alias("num_likes"))
    )


def reply_thread_view(replies: DataFrame, users: DataFrame, questions: DataFrame) -> DataFrame:
    """Each reply as a thread page lists it: author, question title and parent's author.

    The lookups run on narrow rows (ids only); the reply body, the widest
    column, joins back once at the end by reply id.
    """
    links = replies.select(F.col("id").alias("reply_id"), "question_id", "parent_id", "user_id")
    parent_author = replies.select(
        F.col("id").alias("parent_id"), F.col("user_id").alias("parent_user_id")
    ).join(
        _names(users, "parent_user_id", "parent_fname", "parent_lname"),
        "parent_user_id",
        "inner",
    ).select("parent_id", "parent_fname", "parent_lname")
    titles = questions.select(F.col("id").alias("question_id"), F.col("title").alias("question_title"))
    bodies = replies.select(F.col("id").alias("reply_id"), "body")
    named = links.join(_names(users, "user_id", "author_fname", "author_lname"), "user_id", "left")
    return (
        left_join_known(left_join_known(named, titles, "question_id"), parent_author, "parent_id")
        .join(bodies, "reply_id", "inner")
        .select(
            "reply_id",
            "question_id",
            "parent_id",
            "body",
            "author_fname",
            "author_lname",
            "question_title",
            "parent_fname",
            "parent_lname",
        )
    )


def unanswered_questions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions no reply names; replies with a null or dangling question answer nothing."""
    answered = replies.filter(F.col("question_id").isNotNull()).select(
        F.col("question_id").alias("id")
    ).distinct()
    return questions.join(answered, "id", "left_anti").select(*questions.columns)
