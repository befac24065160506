"""The streaming forum jobs.

Every job comes in two parts: a ``*_stream`` function that starts the
streaming query from a source folder and an output folder, and a reader
that returns the job's current result from that output folder. The
functions named after the jobs run a stream over a tables folder to the end
of its input and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.functions.exprs import rank_top, truncated_div
from quorum.operators import saves as save_ops
from quorum.operators.checks import publish_valid
from quorum.schema import ALL_TABLES
from quorum.session import new_run_dir
from quorum.sources.store import SnapshotStore
from quorum.sources.tables import read_table, stream_table, table_path
from quorum.streaming import threads as thread_state
from quorum.streaming.common import (
    BATCH,
    VersionWriter,
    latest_per_key,
    latest_version,
    read_versions,
    run_to_end,
    start,
    write_batch,
)


def _ckpt(out_dir: str, name: str) -> str:
    return f"{out_dir}/_checkpoint/{name}"


# Running counts per question.

# Micro-batches between two whole versions of the counts.
WHOLE_EVERY = 20


def edge_count_stream(
    spark: SparkSession,
    source: str,
    edge_table: str,
    questions: DataFrame,
    out_dir: str,
    count_name: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    board_n: int | None = None,
) -> StreamingQuery:
    """Keep a count of edge rows per existing question as edges stream in.

    The running count is Spark's streaming aggregation (partial counts per
    micro-batch, merged into the state store keyed by question), emitted in
    update mode: only questions whose count changed reach the batch handler,
    which keeps those naming an existing question and appends them to
    ``out_dir/counts``. With ``board_n`` it also publishes the leaderboard of
    the ``board_n`` most counted questions to ``out_dir/leaderboard``. Every
    ``WHOLE_EVERY`` micro-batches all counts are written anew, and what came before is removed.

    Counts only grow, so a question outside the previous top n that did not
    change cannot enter it: the new board is the top n of the previous board
    and the changed questions, a bounded amount of work per batch.
    """
    edges = stream_table(spark, source, edge_table, max_files_per_trigger)
    counts = (
        edges.filter(F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    qcols = questions.select(F.col("id").alias("question_id"), "title", "body", "user_id")
    counts_dir = f"{out_dir}/counts"
    board_dir = f"{out_dir}/leaderboard"
    counts_schema = f"question_id bigint, {count_name} bigint"
    written_counts, boards = VersionWriter(spark, counts_dir), VersionWriter(spark, board_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.join(qcols.select("question_id"), "question_id", "left_semi")
        whole = batch_id % WHOLE_EVERY == WHOLE_EVERY - 1
        earlier = read_versions(spark, counts_dir, counts_schema) if whole else None
        if earlier is not None:
            before = latest_per_key(earlier, ["question_id"], upto=batch_id - 1)
            everything = before.join(changed.select("question_id"), "question_id", "left_anti").unionByName(changed)
            written_counts.write(everything, batch_id)
        else:
            written_counts.write(changed, batch_id, whole=False)
        if board_n is None:
            return
        order = [F.col(count_name).desc(), F.col("id").asc()]
        if board_n < 0:
            everything = latest_per_key(
                read_versions(spark, counts_dir, counts_schema),
                ["question_id"],
                upto=batch_id,
            )
            pool = everything
        else:
            previous = latest_version(
                read_versions(
                    spark, board_dir, f"rank bigint, id bigint, {count_name} bigint"
                ),
                before=batch_id,
            )
            fresh = spark.read.parquet(f"{counts_dir}/{BATCH}={batch_id}")
            pool = fresh
            if previous is not None:
                pool = previous.select(
                    F.col("id").alias("question_id"), count_name
                ).join(fresh.select("question_id"), "question_id", "left_anti").unionByName(fresh)
        ranked = rank_top(pool.withColumnRenamed("question_id", "id"), board_n, order)
        boards.write(ranked.select("rank", "id", count_name), batch_id)

    return start(counts, handle, _ckpt(out_dir, "counts"), "update", trigger)


def read_counts(spark: SparkSession, out_dir: str, count_name: str) -> DataFrame:
    versions = read_versions(
        spark, f"{out_dir}/counts", f"question_id bigint, {count_name} bigint"
    )
    if versions is None:
        return spark.createDataFrame([], f"question_id bigint, {count_name} bigint")
    return latest_per_key(versions, ["question_id"])


def read_leaderboard(
    spark: SparkSession, out_dir: str, questions: DataFrame, count_name: str
) -> DataFrame:
    board = latest_version(
        read_versions(spark, f"{out_dir}/leaderboard", f"rank bigint, id bigint, {count_name} bigint")
    )
    schema = f"rank bigint, id bigint, title string, body string, user_id bigint, {count_name} bigint"
    if board is None:
        return spark.createDataFrame([], schema)
    return board.join(questions, "id").select(
        "rank", "id", "title", "body", "user_id", count_name
    )


def _run_counts(spark, tables_dir, out_dir, edge_table, count_name, job, board_n=None):
    out_dir = out_dir or new_run_dir(spark, job)
    questions = read_table(spark, tables_dir, "questions")
    query = edge_count_stream(
        spark,
        table_path(tables_dir, edge_table),
        edge_table,
        questions,
        out_dir,
        count_name,
        board_n=board_n,
    )
    run_to_end(query)
    if board_n is None:
        return read_counts(spark, out_dir, count_name)
    return read_leaderboard(spark, out_dir, questions, count_name)


def stream_like_counts(spark, tables_dir, out_dir=None):
    return _run_counts(spark, tables_dir, out_dir, "question_likes", "num_likes", "stream_like_counts")


def stream_follow_counts(spark, tables_dir, out_dir=None):
    return _run_counts(
        spark, tables_dir, out_dir, "question_follows", "num_follows", "stream_follow_counts"
    )


def stream_most_liked(spark, tables_dir, n=10, out_dir=None):
    return _run_counts(
        spark, tables_dir, out_dir, "question_likes", "num_likes", "stream_most_liked", board_n=n
    )


def stream_most_followed(spark, tables_dir, n=10, out_dir=None):
    return _run_counts(
        spark, tables_dir, out_dir, "question_follows", "num_follows", "stream_most_followed", board_n=n
    )


# Author karma.


def author_karma_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    questions: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each author's likes received and truncated karma current.

    Each micro-batch is handled as a batch query: its likes are counted per
    question (map-side partial counts, so a hot question is one row per
    task), those counts are joined to the questions' authors and summed per
    author, and the sums are added to the previous karma table, which is
    then published whole as the batch's version in ``out_dir/karma``. The
    previous table is the newest version before the batch, so a replayed
    batch rebuilds the same version. Authors start at zero likes (version
    -1, written before the stream starts).
    """
    authored = questions.filter(F.col("user_id").isNotNull()).join(
        users.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    authors = authored.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_questions"))
    owners = authored.select(F.col("id").alias("question_id"), "user_id")
    karma_dir = f"{out_dir}/karma"
    schema = "user_id bigint, num_likes bigint, num_questions bigint, average bigint"

    def with_average(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "average", truncated_div("num_likes", "num_questions").cast("long")
        ).select("user_id", "num_likes", "num_questions", "average")

    if read_versions(spark, karma_dir, schema) is None:
        write_batch(with_average(authors.withColumn("num_likes", F.lit(0).cast("long"))), karma_dir, -1)

    likes = stream_table(spark, source, "question_likes", max_files_per_trigger).select("question_id")
    tables = VersionWriter(spark, karma_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(read_versions(spark, karma_dir, schema), before=batch_id)
        received = (
            batch.filter(F.col("question_id").isNotNull())
            .groupBy("question_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .join(owners, "question_id")
            .groupBy("user_id")
            .agg(F.sum("n").cast("long").alias("_added"))
        )
        current = previous.join(received, "user_id", "left").withColumn(
            "num_likes", F.col("num_likes") + F.coalesce(F.col("_added"), F.lit(0))
        )
        tables.write(with_average(current), batch_id)

    return start(likes, handle, _ckpt(out_dir, "karma"), "append", trigger)


def read_karma(spark: SparkSession, out_dir: str) -> DataFrame:
    versions = read_versions(
        spark,
        f"{out_dir}/karma",
        "user_id bigint, num_likes bigint, num_questions bigint, average bigint",
    )
    return latest_version(versions)


def stream_author_karma(spark, tables_dir, out_dir=None):
    out_dir = out_dir or new_run_dir(spark, "stream_author_karma")
    query = author_karma_stream(
        spark,
        table_path(tables_dir, "question_likes"),
        read_table(spark, tables_dir, "users"),
        read_table(spark, tables_dir, "questions"),
        out_dir,
    )
    run_to_end(query)
    return read_karma(spark, out_dir)


# Validating likes.


def orphan_likes_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    questions: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Split streaming like rows into valid ones and those naming a missing question or user.

    Failing rows go to ``out_dir/quarantine`` with ``missing`` ('question',
    'user' or 'both'); passing rows go unchanged to ``out_dir/valid``.
    """
    qids = questions.select(F.col("id").alias("question_id"), F.lit(True).alias("_q"))
    uids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    likes = stream_table(spark, source, "question_likes", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = (
            batch.join(qids, "question_id", "left")
            .join(uids, "user_id", "left")
            .withColumn("_mq", F.col("question_id").isNotNull() & F.col("_q").isNull())
            .withColumn("_mu", F.col("user_id").isNotNull() & F.col("_u").isNull())
            .withColumn(
                "missing",
                F.when(F.col("_mq") & F.col("_mu"), "both")
                .when(F.col("_mq"), "question")
                .when(F.col("_mu"), "user"),
            )
            .select("id", "user_id", "question_id", "missing")
        )
        checked = checked.persist()
        try:
            write_batch(checked.filter(F.col("missing").isNotNull()), f"{out_dir}/quarantine", batch_id)
            write_batch(
                checked.filter(F.col("missing").isNull()).drop("missing"), f"{out_dir}/valid", batch_id
            )
        finally:
            checked.unpersist()

    return start(likes, handle, _ckpt(out_dir, "orphans"), "append", trigger)


def read_quarantined_likes(spark: SparkSession, out_dir: str) -> DataFrame:
    versions = read_versions(
        spark, f"{out_dir}/quarantine", "id bigint, user_id bigint, question_id bigint, missing string"
    )
    return versions.drop(BATCH)


def stream_orphan_likes(spark, tables_dir, out_dir=None):
    out_dir = out_dir or new_run_dir(spark, "stream_orphan_likes")
    query = orphan_likes_stream(
        spark,
        table_path(tables_dir, "question_likes"),
        read_table(spark, tables_dir, "users"),
        read_table(spark, tables_dir, "questions"),
        out_dir,
    )
    run_to_end(query)
    return read_quarantined_likes(spark, out_dir)


# Applying saves as they arrive.


def saves_stream(
    spark: SparkSession,
    source: str,
    saves_table: str,
    table_name: str,
    base: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply streaming saves to ``base``, publishing a new snapshot after each batch.

    Saves may arrive late, replayed or out of seq order, and a late insert
    moves the ids of inserts with larger seqs. The stream keeps a save state
    (winning update per id, numbered inserts, quarantine) whose size is
    bounded by the table, not by the saves received; each batch is folded
    into it with ``fold_saves`` and the new state and table snapshot are
    published together. A batch replayed after its state was published
    finds every save already folded in and changes nothing, so the final
    table is exactly the batch job's answer once all saves are in.
    """
    store = SnapshotStore(spark, out_dir)
    schema = ALL_TABLES[saves_table]
    state_schema = save_ops.empty_save_state(spark, schema, table_name)
    parts = {
        "updates": f"{saves_table}_updates",
        "inserts": f"{saves_table}_inserts",
        "quarantine": f"{saves_table}_quarantine",
    }
    start_id = save_ops.max_id(base) + 1
    saves = stream_table(spark, source, saves_table, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = {part: store.latest_path(name) for part, name in parts.items()}
        if paths["updates"] is None:
            state = state_schema
        else:
            state = save_ops.SaveState(
                **{
                    part: spark.read.schema(getattr(state_schema, part).schema).parquet(paths[part])
                    for part in parts
                }
            )
        new_state, table = save_ops.fold_saves(base, state, batch, table_name, start_id)
        versions = {table_name: store.write(table_name, table, publish=False)}
        for part, name in parts.items():
            df = getattr(new_state, part)
            if df is getattr(state, part) and paths[part] is not None:
                versions[name] = paths[part]
            else:
                versions[name] = store.write(name, df, publish=False)
        publish_valid(store, versions)

    return start(saves, handle, _ckpt(out_dir, saves_table), "append", trigger)


def _run_saves(spark, tables_dir, out_dir, saves_table, table_name, job):
    out_dir = out_dir or new_run_dir(spark, job)
    base = read_table(spark, tables_dir, table_name)
    query = saves_stream(
        spark, table_path(tables_dir, saves_table), saves_table, table_name, base, out_dir
    )
    run_to_end(query)
    store = SnapshotStore(spark, out_dir)
    if store.latest_path(table_name) is None:
        return base
    return store.read(table_name, ALL_TABLES[table_name])


def stream_apply_user_saves(spark, tables_dir, out_dir=None):
    return _run_saves(spark, tables_dir, out_dir, "user_saves", "users", "stream_apply_user_saves")


def stream_apply_question_saves(spark, tables_dir, out_dir=None):
    return _run_saves(
        spark, tables_dir, out_dir, "question_saves", "questions", "stream_apply_question_saves"
    )


# Thread roots.


def thread_roots_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep every reply's thread root and depth current as replies arrive in any order.

    Each batch is folded into the latest published roots table with
    ``add_replies`` (a parent arriving after its children re-roots their
    whole subtree) and the result is published as a new snapshot. A replayed
    batch finds its replies already present and changes nothing.
    """
    store = SnapshotStore(spark, out_dir)
    replies = stream_table(spark, source, "replies", max_files_per_trigger).select("id", "parent_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.latest_path("thread_roots_state") is None:
            current = spark.createDataFrame([], thread_state.STATE_SCHEMA)
        else:
            current = store.read("thread_roots_state", thread_state.STATE_SCHEMA)
        store.write("thread_roots_state", thread_state.add_replies(current, batch))

    return start(replies, handle, _ckpt(out_dir, "replies"), "append", trigger)


def read_thread_roots(spark: SparkSession, out_dir: str) -> DataFrame:
    store = SnapshotStore(spark, out_dir)
    if store.latest_path("thread_roots_state") is None:
        return spark.createDataFrame([], "reply_id bigint, root_id bigint, depth bigint, broken boolean")
    return thread_state.public_roots(store.read("thread_roots_state", thread_state.STATE_SCHEMA))


def stream_thread_roots(spark, tables_dir, out_dir=None):
    out_dir = out_dir or new_run_dir(spark, "stream_thread_roots")
    run_to_end(thread_roots_stream(spark, table_path(tables_dir, "replies"), out_dir))
    return read_thread_roots(spark, out_dir)
