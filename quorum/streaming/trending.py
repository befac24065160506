"""Each day's most-liked questions, kept current while timed likes stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.functions.exprs import rank_top_within
from quorum.session import new_run_dir
from quorum.sources.tables import read_table, stream_table, table_path
from quorum.streaming.common import VersionWriter, latest_version, read_versions, run_to_end, start

_BOARD = "day date, rank bigint, question_id bigint, num_likes bigint"


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def trending_stream(
    spark: SparkSession,
    source: str,
    questions: DataFrame,
    out_dir: str,
    n: int = 10,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the ``n`` most-liked questions of each day; a like counts in its own day however late.

    Replayed likes are recognised by their ``seq``, which Spark keeps in its state store without
    expiry, as a like may arrive at any time. (For much state, set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.) Counts only
    grow, so a day's new board is made of its last one and the questions that changed.

    Each micro-batch writes a new version of the board. The version before it stays, as a
    repeated micro-batch starts from there; older ones that this run wrote are removed.
    A negative ``n`` keeps every liked question on the board.
    """
    likes = stream_table(spark, source, "new_likes", max_files_per_trigger)
    counts = (
        likes.dropDuplicates(["seq"])
        .filter("question_id is not null")
        .groupBy(utc_day(F.col("created_at")).alias("day"), "question_id")
        .agg(F.count(F.lit(1)).alias("num_likes"))
    )
    board_dir = f"{out_dir}/trending"
    existing = questions.select(F.col("id").alias("question_id"))
    boards = VersionWriter(spark, board_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pool = changed = batch.join(existing, "question_id", "left_semi").select("day", "question_id", "num_likes").persist()
        previous = latest_version(read_versions(spark, board_dir, _BOARD), before=batch_id)
        if previous is not None:
            pool = previous.drop("rank").join(changed, ["day", "question_id"], "left_anti").unionByName(changed)
        board = rank_top_within(pool, "day", n, [F.col("num_likes").desc(), F.col("question_id").asc()])
        boards.write(board.select("day", "rank", "question_id", "num_likes"), batch_id)
        changed.unpersist()

    return start(counts, handle, f"{out_dir}/_checkpoint/trending", "update", trigger)


def read_trending(spark: SparkSession, out_dir: str, questions: DataFrame) -> DataFrame:
    """The current board: day, rank, question_id, title, num_likes."""
    board = latest_version(read_versions(spark, f"{out_dir}/trending", _BOARD))
    if board is None:
        board = spark.createDataFrame([], _BOARD)
    titles = questions.select(F.col("id").alias("question_id"), "title")
    return board.join(titles, "question_id").select("day", "rank", "question_id", "title", "num_likes")


def stream_trending_questions(
    spark: SparkSession, tables_dir: str, n: int = 10, out_dir: str | None = None
) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "stream_trending_questions")
    questions = read_table(spark, tables_dir, "questions")
    run_to_end(trending_stream(spark, table_path(tables_dir, "new_likes"), questions, out_dir, n))
    return read_trending(spark, out_dir, questions)
