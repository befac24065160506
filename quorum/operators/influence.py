"""How much each user's questions are valued, where likes of valued users weigh more.

Each user passes 85 % of their score on to the authors whose questions they liked, by
number of likes; the rest, and the scores of users who liked nothing, go to all users in
equal parts. The scores are the fixed point of that rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorum.session import write_step

PASSED_ON = 0.85
# Largest relative error of a score.
TOLERANCE = 2e-4


def like_shares(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(liker, author, share): how a user's likes of others' questions divide among the authors.

    Repeated likes count, likes of one's own questions do not; both ends must be users.
    The rows are partitioned and sorted by liker, in as many partitions as a join makes.
    """
    partitions = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = users.select("id")
    # Likes are counted before they meet the questions, so a hot question is one row for each liker.
    counted = likes.dropna(subset=["user_id", "question_id"]).groupBy("user_id", "question_id").agg(F.count(F.lit(1)).alias("n"))
    written = questions.join(known.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    # All that follows the shuffle by liker needs no other one.
    pairs = (
        counted.withColumnRenamed("user_id", "liker")
        .join(written.select(F.col("id").alias("question_id"), F.col("user_id").alias("author")), "question_id")
        .filter("liker <> author")
        .repartition(partitions, "liker")
        .groupBy("liker", "author")
        .agg(F.sum("n").alias("n"))
        .join(known.withColumnRenamed("id", "liker"), "liker", "left_semi")
    )
    given = F.sum("n").over(Window.partitionBy("liker"))
    return pairs.select("liker", "author", (F.col("n") / given).alias("share")).sortWithinPartitions("liker")


def user_influence(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """user_id and score of every user; the scores add up to 1. Ids must be unique.

    Scores are first sought on a scale on which every user starts with 1, as the equal
    parts are then the same for all and need no sum. Once a round changes no score
    by more than ``TOLERANCE``, none is further than that share from the fixed point: what is
    still to be passed on is at most that share of what all users started with.

    The shares are far more than the scores. They stay where they are, partitioned by liker,
    and each round only moves the scores to them and the sums of each partition to the authors.
    """
    shares = like_shares(users, questions, likes).persist()
    givers = shares.select(F.col("liker").alias("id")).distinct().withColumn("gives", F.lit(True))
    scores = users.select("id").join(givers, "id", "left").select("id", F.coalesce("gives", F.lit(False)).alias("gives"), F.lit(1.0).alias("score"))
    while True:
        received = (
            shares.join(scores.select(F.col("id").alias("liker"), "score"), "liker")
            .groupBy(F.col("author").alias("id"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        )
        new = 1 + PASSED_ON * F.coalesce("received", F.lit(0.0))
        scores = write_step(
            scores.join(received, "id", "left").select("id", "gives", new.alias("score"), F.abs(new - F.col("score")).alias("change"))
        )
        num_users, total, given, change = scores.agg(
            F.count(F.lit(1)), F.sum("score"), F.sum(F.when(F.col("gives"), F.col("score")).otherwise(0.0)), F.max("change")
        ).first()
        if not num_users or change <= TOLERANCE:
            shares.unpersist()
            return scores.select(F.col("id").alias("user_id"), (F.col("score") / F.lit(total)).alias("score"))
        # At the fixed point all scores add up to one for each user plus what is passed on.
        # Keeping to that total saves most rounds.
        scale = num_users / (total - PASSED_ON * given)
        scores = scores.select("id", "gives", (F.col("score") * scale).alias("score"))
