"""Like, follow and reply counts, author karma and the leaderboards.

Counting always happens before joining: each edge table is reduced to one
row per question with a partial (map-side) and a final aggregate, and only
those counts meet the questions table. A hot question, which may hold a
large share of all likes, therefore costs one row per map task in the
shuffle. Catalyst does not push an aggregate below a join by itself, so the
operators are written in this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions.exprs import edge_counts, rank_top, truncated_div


def like_counts(likes: DataFrame) -> DataFrame:
    """(question_id, num_likes) for every question_id named by a like row."""
    return edge_counts(likes, "question_id", "question_id", "num_likes")


def follow_counts(follows: DataFrame) -> DataFrame:
    return edge_counts(follows, "question_id", "question_id", "num_follows")


# Count columns of the engagement rows, in output order.
ENGAGEMENT_COUNTS = ("num_likes", "num_follows", "num_replies")


def all_counts(likes: DataFrame, follows: DataFrame, replies: DataFrame) -> DataFrame:
    """(question_id, num_likes, num_follows, num_replies) for every question_id named by any edge.

    The three edge tables are narrowed to their question_id, tagged and
    unioned, then counted in one aggregate: one shuffle of partial counts
    (one row per question per map task) instead of one per table, and one
    join to the questions afterwards instead of three.
    """
    tagged = None
    for tag, edges in enumerate((likes, follows, replies)):
        part = edges.filter(F.col("question_id").isNotNull()).select(
            "question_id", F.lit(tag).alias("_edge")
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("question_id").agg(
        *[
            F.count(F.when(F.col("_edge") == tag, F.lit(1))).alias(name)
            for tag, name in enumerate(ENGAGEMENT_COUNTS)
        ]
    )


def _with_all_counts(
    base: DataFrame, likes: DataFrame, follows: DataFrame, replies: DataFrame
) -> DataFrame:
    out = base.join(all_counts(likes, follows, replies), "question_id", "left")
    for name in ENGAGEMENT_COUNTS:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out


def _with_counts(base: DataFrame, *counts: DataFrame) -> DataFrame:
    out = base
    for c in counts:
        name = [x for x in c.columns if x != "question_id"][0]
        out = out.join(c, "question_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long")
        )
    return out


def num_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Like rows per question, repeats and null likers included; 0 when unliked."""
    base = questions.select(F.col("id").alias("question_id"))
    return _with_counts(base, like_counts(likes))


def engagement_counts(
    questions: DataFrame, likes: DataFrame, follows: DataFrame, replies: DataFrame
) -> DataFrame:
    """question_id, num_likes, num_follows, num_replies for every question (0 when none)."""
    base = questions.select(F.col("id").alias("question_id"))
    return _with_all_counts(base, likes, follows, replies).select(
        "question_id", *ENGAGEMENT_COUNTS
    )


def question_page(
    questions: DataFrame,
    users: DataFrame,
    likes: DataFrame,
    follows: DataFrame,
    replies: DataFrame,
) -> DataFrame:
    """One row per question with everything its page shows."""
    base = questions.select(
        F.col("id").alias("question_id"), "title", F.col("user_id").alias("author_id")
    ).join(
        users.select(F.col("id").alias("author_id"), "fname", "lname"), "author_id", "left"
    )
    return _with_all_counts(base, likes, follows, replies).select(
        "question_id",
        "title",
        "author_id",
        "fname",
        "lname",
        "num_likes",
        "num_follows",
        "num_replies",
    )


def follower_digest(users: DataFrame, questions: DataFrame, follows: DataFrame, saves: DataFrame) -> DataFrame:
    """New replies by others, for each user and question that the user follows.

    New replies are the valid inserts of a batch of reply saves. They are counted by question
    and by question and author; what others wrote is the difference, so no follower ever
    meets a single reply.
    """
    new = (
        saves.filter("id is null and user_id is not null and body is not null and question_id is not null")
        .select("seq", "question_id", "user_id")
        .dropDuplicates(["seq"])
    )
    own = new.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("_own"))
    total = own.groupBy("question_id").agg(F.sum("_own").alias("_all"))
    answered = questions.select(F.col("id").alias("question_id"), "title").join(total, "question_id")
    pairs = follows.filter("user_id is not null").select("user_id", "question_id").distinct()
    followed = pairs.join(answered, "question_id").join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    others = F.col("_all") - F.coalesce(F.col("_own"), F.lit(0))
    return (
        followed.join(own, ["question_id", "user_id"], "left")
        .select("user_id", "question_id", "title", others.cast("long").alias("num_new_replies"))
        .filter("num_new_replies > 0")
    )


def average_karma(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author: likes received, questions written and their truncated quotient.

    Authors are users with at least one question; null and dangling authors
    give no row. Unliked questions still count in the denominator.
    """
    authored = questions.filter(F.col("user_id").isNotNull()).join(
        users.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    per_question = authored.select(F.col("id").alias("question_id"), "user_id").join(
        like_counts(likes), "question_id", "left"
    )
    return (
        per_question.groupBy("user_id")
        .agg(
            F.coalesce(F.sum("num_likes"), F.lit(0)).cast("long").alias("num_likes"),
            F.count(F.lit(1)).alias("num_questions"),
        )
        .withColumn("average", truncated_div("num_likes", "num_questions").cast("long"))
        .select("user_id", "num_likes", "num_questions", "average")
    )


def _leaderboard(questions: DataFrame, counts: DataFrame, count_name: str, n: int) -> DataFrame:
    """Rank on narrow (id, count) rows, then fetch question text for the winners only.

    Dangling ids are dropped by joining the counts with the question ids
    alone, so the wide questions table is never shuffled. An inner join on
    the unique ids is used rather than a semi join, which Catalyst would push
    below the count and so shuffle every like row instead of the partial
    counts. With n >= 0 the ranked side has at most n rows and the final
    join broadcasts it.
    """
    candidates = counts.withColumnRenamed("question_id", "id").join(
        questions.select("id"), "id", "inner"
    )
    ranked = rank_top(candidates, n, [F.col(count_name).desc(), F.col("id").asc()])
    return ranked.join(questions, "id").select(
        "rank", "id", "title", "body", "user_id", count_name
    )


def most_liked(questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """The n existing questions with the most like rows; ties go to the lower id.

    Dangling question ids are removed by the join before the cut, so they
    never take a place. A negative n ranks every liked question.
    """
    return _leaderboard(questions, like_counts(likes), "num_likes", n)


def most_followed(questions: DataFrame, follows: DataFrame, n: int = 10) -> DataFrame:
    """The n existing questions with the most follow rows; ties go to the lower id."""
    return _leaderboard(questions, follow_counts(follows), "num_follows", n)


def with_author_names(board: DataFrame, users: DataFrame, count_name: str) -> DataFrame:
    named = board.join(
        users.select(F.col("id").alias("user_id"), "fname", "lname"), "user_id", "left"
    )
    return named.select("rank", "id", "title", "user_id", "fname", "lname", count_name)


def most_liked_with_authors(
    questions: DataFrame, likes: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    return with_author_names(most_liked(questions, likes, n), users, "num_likes")


def most_followed_with_authors(
    questions: DataFrame, follows: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    return with_author_names(most_followed(questions, follows, n), users, "num_follows")


def top_karma_users(
    users: DataFrame, questions: DataFrame, likes: DataFrame, n: int = 10
) -> DataFrame:
    """The n authors with the highest truncated karma, then most likes, then lowest id."""
    karma = average_karma(users, questions, likes)
    ranked = rank_top(
        karma,
        n,
        [F.col("average").desc(), F.col("num_likes").desc(), F.col("user_id").asc()],
    )
    return ranked.join(
        users.select(F.col("id").alias("user_id"), "fname", "lname"), "user_id", "left"
    ).select("rank", "user_id", "fname", "lname", "num_likes", "num_questions", "average")


def author_stats(
    users: DataFrame,
    questions: DataFrame,
    replies: DataFrame,
    follows: DataFrame,
    likes: DataFrame,
) -> DataFrame:
    """Each user's activity and karma, one row per user.

    num_follows counts follow rows on existing questions; num_liked counts
    distinct existing questions liked; likes_received counts every like row
    on the user's questions; average is null for a user without questions.
    Every part is pre-aggregated before it is shuffled further. Follow and
    like rows share one aggregate on (user, question), which counts follows
    and marks a liked question once, and one inner join on the unique
    question ids. Question counts and likes received come from one pass over
    the questions. The parts are unioned and summed per user in one
    aggregate, which meets the users once.
    """
    qids = questions.select(F.col("id").alias("question_id"))
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    edge_pairs = follows.select("user_id", "question_id", one.alias("_f"), zero.alias("_l")).unionByName(
        likes.select("user_id", "question_id", zero.alias("_f"), one.alias("_l"))
    )
    pairs = (
        edge_pairs.filter(F.col("user_id").isNotNull() & F.col("question_id").isNotNull())
        .groupBy("user_id", "question_id")
        .agg(F.sum("_f").alias("_f"), F.max("_l").alias("_l"))
        .join(qids, "question_id", "inner")
    )
    authored = (
        questions.filter(F.col("user_id").isNotNull())
        .select(F.col("id").alias("question_id"), "user_id")
        .join(like_counts(likes), "question_id", "left")
    )
    parts = [
        pairs.select("user_id", zero.alias("num_questions"), zero.alias("num_replies"),
                     F.col("_f").alias("num_follows"), F.col("_l").alias("num_liked"),
                     zero.alias("likes_received")),
        authored.select("user_id", one.alias("num_questions"), zero.alias("num_replies"),
                        zero.alias("num_follows"), zero.alias("num_liked"),
                        F.coalesce(F.col("num_likes"), zero).alias("likes_received")),
        replies.filter(F.col("user_id").isNotNull()).select(
            "user_id", zero.alias("num_questions"), one.alias("num_replies"),
            zero.alias("num_follows"), zero.alias("num_liked"), zero.alias("likes_received")),
    ]
    columns = ("num_questions", "num_replies", "num_follows", "num_liked", "likes_received")
    per_user = (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy("user_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in columns])
    )
    out = users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out.withColumn(
        "average", truncated_div("likes_received", "num_questions").cast("long")
    ).select(
        "user_id",
        "num_questions",
        "num_replies",
        "num_follows",
        "num_liked",
        "likes_received",
        "average",
    )


def activity_by_day(likes: DataFrame, follows: DataFrame) -> DataFrame:
    """How many newly recorded likes and follows each user made on each UTC day.

    A row delivered more than once (the same ``seq``) counts once.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int"))

    def made(rows: DataFrame, is_like: int) -> DataFrame:
        known = rows.filter(F.col("user_id").isNotNull()).select("seq", "user_id", day.alias("day")).dropDuplicates(["seq"])
        return known.select("user_id", "day", F.lit(is_like).alias("is_like"))

    return (
        made(likes, 1)
        .unionByName(made(follows, 0))
        .groupBy("user_id", "day")
        .agg(F.sum("is_like").cast("long").alias("num_likes"), F.sum(1 - F.col("is_like")).cast("long").alias("num_follows"))
    )
