"""Forum jobs that write: loads, save batches, refresh tables and reports.

Each job takes the session, the folder holding the input tables and an
output folder (a new folder under the session's checkpoint folder when none
is given). Outputs go through a ``SnapshotStore``: every table is written to
a new folder and published only when complete, so the inputs and earlier
versions stay readable throughout. Jobs return their main table read back
from where it was stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.operators import batches, checks, engagement, karma, orphans, saves, search
from quorum.functions.numbering import number_in_order
from quorum.operators.checks import repeated_ids, required_columns
from quorum.plans.forum import forum_tables
from quorum.schema import ALL_TABLES, FORUM_TABLES
from quorum.session import cut_lineage, new_run_dir
from quorum.sources.store import SnapshotStore
from quorum.sources.tables import read_table


def _store(spark: SparkSession, job: str, out_dir: str | None) -> SnapshotStore:
    return SnapshotStore(spark, out_dir or new_run_dir(spark, job))


def _summary(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def for_each_table(work):
    """Run ``work(table_name)`` for the five tables as concurrent Spark jobs.

    The tables are independent, so their jobs share the cluster instead of
    queueing behind one another. Results come back in table order.
    """
    with ThreadPoolExecutor(max_workers=len(FORUM_TABLES)) as pool:
        return list(pool.map(work, FORUM_TABLES))


def classify_rows(table: DataFrame, name: str) -> DataFrame:
    """Add ``reason``: null for a row that may be stored, else why it is rejected.

    A row is rejected for a null required column, or when its id is held by
    more than one row (then every row with that id goes). Repeated ids are
    found by a grouped count and joined back, so a hot id is combined map-side.
    """
    dup = repeated_ids(table).select("id", F.lit(True).alias("_repeated"))
    flagged = table.join(dup, "id", "left")
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required_columns(name)]
    reasons.append(F.when(F.col("_repeated"), F.lit("repeated id")))
    return flagged.withColumn("reason", F.nullif(F.concat_ws(", ", *reasons), F.lit(""))).select(
        *table.columns, "reason"
    )


def load_forum_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five tables under their declared schemas, quarantining rejected rows.

    Returns one row per table: table_name, num_rows, num_loaded, num_rejected.
    """
    store = _store(spark, "load_forum_tables", out_dir)

    def load(name: str):
        # One pass writes both the loaded rows and the quarantine.
        versions = store.write_split(classify_rows(read_table(spark, tables_dir, name), name), name)
        checks.publish_valid(store, versions)
        loaded = store.read(name, ALL_TABLES[name]).count()
        rejected = spark.read.parquet(versions[f"{name}_quarantine"]).count()
        return (name, loaded + rejected, loaded, rejected)

    rows = for_each_table(load)
    return _summary(
        spark, rows, "table_name string, num_rows bigint, num_loaded bigint, num_rejected bigint"
    )


def _apply(spark, tables_dir, store: SnapshotStore, table_name: str, saves_name: str) -> str:
    table = read_table(spark, tables_dir, table_name)
    batch = read_table(spark, tables_dir, saves_name)
    result = saves.apply_saves(table, batch, table_name)
    versions = {
        table_name: store.write(table_name, result.table, publish=False),
        f"{table_name}_inserted": store.write(f"{table_name}_inserted", result.inserted, publish=False),
        f"{saves_name}_quarantine": store.write(
            f"{saves_name}_quarantine", result.quarantine, publish=False
        ),
    }
    checks.publish_valid(store, versions)
    return versions[table_name]


def apply_user_saves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the batch of user saves; returns the new users table as stored."""
    store = _store(spark, "apply_user_saves", out_dir)
    path = _apply(spark, tables_dir, store, "users", "user_saves")
    return spark.read.schema(ALL_TABLES["users"]).parquet(path)


def apply_question_saves(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the batch of question saves; returns the new questions table as stored."""
    store = _store(spark, "apply_question_saves", out_dir)
    path = _apply(spark, tables_dir, store, "questions", "question_saves")
    return spark.read.schema(ALL_TABLES["questions"]).parquet(path)


def apply_reply_saves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the batch of reply saves; returns the new replies table as stored."""
    store = _store(spark, "apply_reply_saves", out_dir)
    path = _apply(spark, tables_dir, store, "replies", "reply_saves")
    return spark.read.schema(ALL_TABLES["replies"]).parquet(path)


def write_table(spark: SparkSession, rows: DataFrame, table_name: str, out_dir: str) -> DataFrame:
    """Store ``rows`` as the new version of a forum table, or refuse them all.

    The rows are written first and checked as stored. A null in a required column
    or a repeated id raises ``InvalidRows``; nothing is published then and the
    previous version stays the current one.
    """
    store = SnapshotStore(spark, out_dir)
    schema = ALL_TABLES[table_name]
    path = store.write(table_name, rows.select(*schema.fieldNames()), publish=False)
    checks.publish_valid(store, {table_name: path})
    return spark.read.schema(schema).parquet(path)


# Tables of likes and follows, and where new rows for them arrive.
NEW_EDGE_SOURCES = {"question_likes": "new_likes", "question_follows": "new_follows"}


def _write_new_edges(spark, tables_dir, store: SnapshotStore, target: str, source: str, versions: dict[str, str]) -> DataFrame:
    """Write ``target`` with its new rows, note its folder in ``versions``; returns the new rows with their seq."""
    table = read_table(spark, tables_dir, target)
    fresh = read_table(spark, tables_dir, source).select("seq", "user_id", "question_id").dropDuplicates(["seq"])
    numbered = number_in_order(fresh, [F.col("seq").asc()], "id", start=saves.max_id(table) + 1)
    path = store.write(f"{target}_added", numbered.select("id", "seq", "user_id", "question_id"), publish=False)
    rows = spark.read.schema("id long, seq long, user_id long, question_id long").parquet(path)
    versions[target] = store.write(target, table.unionByName(rows.drop("seq")), publish=False)
    return rows


def load_likes_and_follows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append newly recorded likes and follows under new ids that follow the order of recording.

    Returns the added rows: table_name, id, seq, user_id, question_id.
    """
    store = _store(spark, "load_likes_and_follows", out_dir)
    versions, added = {}, []
    for target, source in NEW_EDGE_SOURCES.items():
        rows = _write_new_edges(spark, tables_dir, store, target, source, versions)
        added.append(rows.select(F.lit(target).alias("table_name"), "id", "seq", "user_id", "question_id"))
    checks.publish_valid(store, versions)
    return added[0].unionByName(added[1])


def load_reply_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the batches of replies that have no fault to the replies, each whole.

    Rejected batches are quarantined. Returns one row per batch: batch_id, num_rows,
    num_nulls, num_taken, accepted.
    """
    store = _store(spark, "load_reply_batches", out_dir)
    replies = read_table(spark, tables_dir, "replies")
    load = batches.sort_batches(replies, read_table(spark, tables_dir, "reply_batches"))
    versions = {
        "replies": store.write("replies", replies.unionByName(load.accepted), publish=False),
        "reply_batches_quarantine": store.write("reply_batches_quarantine", load.rejected, publish=False),
    }
    checks.publish_valid(store, versions)
    return load.batches


def purge_orphans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the five tables without rows that refer to nothing, to any depth.

    Each removed row goes to its table's quarantine with the reason. The cleaned tables are
    published together. Returns (table_name, id) of every removed row.
    """
    store = _store(spark, "purge_orphans", out_dir)
    marked = orphans.mark_orphans(forum_tables(spark, tables_dir))
    written = for_each_table(lambda name: store.write_split(marked[name], name))
    versions = {name: path for table in written for name, path in table.items()}
    checks.publish_valid(store, versions)
    removed = [
        spark.read.schema("id long").parquet(versions[f"{name}_quarantine"]).select(F.lit(name).alias("table_name"), "id")
        for name in FORUM_TABLES
    ]
    return reduce(DataFrame.unionByName, removed)


def insert_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, id) of every successful insert in the batch of user saves."""
    users = read_table(spark, tables_dir, "users")
    batch = read_table(spark, tables_dir, "user_saves")
    return saves.inserted_ids(users, batch, "users")


def bulk_load_questions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """All-or-nothing append of the batch's new questions; returns the one-row summary."""
    store = _store(spark, "bulk_load_questions", out_dir)
    questions = read_table(spark, tables_dir, "questions")
    batch = read_table(spark, tables_dir, "question_saves")
    result = saves.bulk_load(questions, batch, "questions")
    if result.table is not None:
        checks.publish_valid(store, {"questions": store.write("questions", result.table, publish=False)})
    return result.summary


def engagement_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute like, follow and reply counts per question and store them."""
    store = _store(spark, "engagement_refresh", out_dir)
    t = forum_tables(spark, tables_dir)
    counts = engagement.engagement_counts(
        t["questions"], t["question_likes"], t["question_follows"], t["replies"]
    )
    return spark.read.parquet(store.write("engagement", counts))


def author_stats_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute every user's activity and karma and store it."""
    store = _store(spark, "author_stats_refresh", out_dir)
    t = forum_tables(spark, tables_dir)
    stats = engagement.author_stats(
        t["users"], t["questions"], t["replies"], t["question_follows"], t["question_likes"]
    )
    return spark.read.parquet(store.write("author_stats", stats))


def integrity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count violations of all 18 declared rules; store the violating rows of each
    table (partitioned by rule) and, beside them, the report counted from them."""
    store = _store(spark, "integrity_report", out_dir)
    t = forum_tables(spark, tables_dir)

    def flag(name: str):
        flagged = checks.flag_violations(t, name)
        path = store.write(
            f"violations/{name}", flagged, partition_by=["check", "column_name"], publish=False
        )
        return path, spark.read.schema(flagged.schema).parquet(path)

    written = dict(zip(FORUM_TABLES, for_each_table(flag)))
    versions = {f"violations/{name}": path for name, (path, _) in written.items()}
    stored = {name: df for name, (_, df) in written.items()}
    report = checks.report_from_violations(spark, stored).coalesce(1)
    versions["integrity_report"] = store.write("integrity_report", report, publish=False)
    store.publish(versions)
    return spark.read.parquet(versions["integrity_report"])


def nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the day's user and question saves, then rebuild the engagement table.

    Each finished step is recorded in the store's manifest. Run again with
    the same ``out_dir`` after a stop, the job skips finished steps and
    resumes, so each batch is applied exactly once. Steps read only the
    inputs and published snapshots, never a half-written folder.
    """
    store = _store(spark, "nightly_refresh", out_dir)
    steps = [("apply_user_saves", "users", "user_saves"), ("apply_question_saves", "questions", "question_saves")]

    def apply_batch(step):
        name, table, saves_name = step
        _apply(spark, tables_dir, store, table, saves_name)
        store.mark_done(name)

    # The two save batches touch different tables, so they run side by side.
    pending = [b for b in steps if not store.is_done(b[0])]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(apply_batch, pending))
    if not store.is_done("engagement_refresh"):
        questions = store.read("questions", ALL_TABLES["questions"])
        t = forum_tables(spark, tables_dir)
        counts = engagement.engagement_counts(
            questions, t["question_likes"], t["question_follows"], t["replies"]
        )
        store.write("engagement", counts)
        store.mark_done("engagement_refresh")
    return spark.read.parquet(store.latest_path("engagement"))


def create_tables(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Publish an empty version of each of the five tables under their declared schemas.

    Running it again publishes fresh empty versions; earlier versions stay
    readable in their own folders. Returns table name to folder.
    """
    store = SnapshotStore(spark, out_dir)
    versions = {
        name: store.write(name, spark.createDataFrame([], schema), publish=False)
        for name, schema in FORUM_TABLES.items()
    }
    store.publish(versions)
    return versions


def build_search_index(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Store the trigram index of all questions; returns its folder, for ``forum.question_search``."""
    store = SnapshotStore(spark, out_dir)
    return store.write("question_trigrams", search.trigram_index(read_table(spark, tables_dir, "questions")))


def karma_changes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch: str = "pending"
) -> DataFrame:
    """Apply pending question saves and new likes to the stored karma; returns what changes.

    The karma table lives in ``out_dir``; the first run counts it, later ones only add to it.
    A ``batch`` is applied once: its changes are published together with the new karma, and
    a run that finds them there returns them as they are.
    """
    store = _store(spark, "karma_changes", out_dir)
    done = store.latest_path(f"karma_changes/{batch}")
    if done:
        return spark.read.parquet(done)
    t = forum_tables(spark, tables_dir)
    if store.latest_path("karma") is None:
        store.write("karma", engagement.average_karma(t["users"], t["questions"], t["question_likes"]))
    before = spark.read.parquet(store.latest_path("karma"))
    after = saves.apply_saves(t["questions"], read_table(spark, tables_dir, "question_saves"), "questions").table
    deltas = karma.karma_deltas(t["questions"], after, t["question_likes"], read_table(spark, tables_dir, "new_likes"))
    changes = store.write(f"karma_changes/{batch}", karma.changed_karma(t["users"], before, deltas), publish=False)
    changed = spark.read.parquet(changes)
    current = store.write("karma", karma.updated_karma(before, changed), publish=False)
    store.publish({"karma": current, f"karma_changes/{batch}": changes})
    return changed


def question_revisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version that each question has had through the batch of question saves.

    ``saves.as_of`` reads the questions from it as they stood after any save.
    """
    store = _store(spark, "question_revisions", out_dir)
    questions, batch = read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "question_saves")
    return spark.read.parquet(store.write("question_revisions", saves.record_versions(questions, batch, "questions")))


def _changed_rows(table: DataFrame, updated: DataFrame) -> int:
    """How many rows of ``updated`` differ from the row of that id in ``table``."""
    values = [c for c in table.columns if c != "id"]
    old = table.select("id", F.struct(*values).alias("_old"))
    return updated.select("id", F.struct(*values).alias("_new")).join(old, "id").filter(~F.col("_old").eqNullSafe(F.col("_new"))).count()


def publish_release(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, release: str = "pending"
) -> DataFrame:
    """Apply everything pending to the five tables and publish them together, with a report.

    Failed saves and rejected reply batches are quarantined with the reason. The tables, the
    quarantines and the report become visible in one step, or not at all if a table has a null
    required value or a repeated id. A ``release`` is published once: a run that finds it in
    ``out_dir`` returns its report, and one that was stopped before starts from the same
    inputs again. Returns one row per table: table_name, rows_before, rows_added,
    rows_changed, rows_after, num_orphans (rows with a reference to a missing row).
    """
    store = _store(spark, "publish_release", out_dir)
    done = store.latest_path(f"release_report/{release}")
    if done:
        return spark.read.parquet(done)

    def apply_saves(name: str, source: str):
        table = read_table(spark, tables_dir, name)
        result = saves.apply_saves(table, read_table(spark, tables_dir, source), name)
        written = {f"{source}_quarantine": store.write(f"{source}_quarantine", result.quarantine, publish=False)}
        new = result.table
        if name == "replies":
            new = cut_lineage(new)
            load = batches.sort_batches(new, read_table(spark, tables_dir, "reply_batches"))
            rejected = store.write("reply_batches_quarantine", load.rejected, publish=False)
            written["reply_batches_quarantine"] = rejected
            new = new.unionByName(load.accepted)
        written[name] = store.write(name, new, publish=False)
        return written, _changed_rows(table, result.updated)

    def add_edges(name: str, source: str):
        written: dict[str, str] = {}
        _write_new_edges(spark, tables_dir, store, name, source, written)
        return written, 0

    def update(name: str):
        if name in NEW_EDGE_SOURCES:
            return add_edges(name, NEW_EDGE_SOURCES[name])
        return apply_saves(name, {"users": "user_saves", "questions": "question_saves", "replies": "reply_saves"}[name])

    updates = dict(zip(FORUM_TABLES, for_each_table(update)))
    versions = {name: path for written, _ in updates.values() for name, path in written.items()}
    new = {name: spark.read.schema(schema).parquet(versions[name]) for name, schema in FORUM_TABLES.items()}

    def report(name: str):
        # No save or load removes a row, so all that a table grew by is new.
        before, after = read_table(spark, tables_dir, name).count(), new[name].count()
        lost = orphans.flag_missing(new, name).filter("reason is not null").count()
        return name, before, after - before, updates[name][1], after, lost

    schema = "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint, num_orphans bigint"
    summary = _summary(spark, for_each_table(report), schema).coalesce(1)
    versions[f"release_report/{release}"] = store.write(f"release_report/{release}", summary, publish=False)
    checks.publish_valid(store, versions)
    return spark.read.parquet(versions[f"release_report/{release}"])
