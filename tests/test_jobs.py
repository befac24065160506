"""Write jobs: stored tables read back, quarantines, and the nightly restart."""

import os

import pytest
from pyspark.sql import functions as F

from quorum.operators.checks import InvalidRows

from quorum.plans import jobs
from quorum.schema import ALL_TABLES
from quorum.sources.store import SnapshotStore


def test_load_stores_loaded_rows_and_quarantine(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    summary = {r.table_name: r for r in jobs.load_forum_tables(spark, tables, scratch).collect()}
    store = SnapshotStore(spark, scratch)
    for name, row in summary.items():
        assert row.num_rows == row.num_loaded + row.num_rejected
        loaded = spark.read.parquet(store.latest_path(name))
        assert loaded.schema == ALL_TABLES[name]
        assert loaded.count() == row.num_loaded
        assert loaded.groupBy("id").count().filter("count > 1").count() == 0
        assert loaded.filter(F.col("id").isNull()).count() == 0


def test_nightly_resumes_without_reapplying(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    whole = f"{scratch}/whole"
    expect = sorted(map(tuple, jobs.nightly_refresh(spark, tables, whole).collect()))
    # A run stopped after its first step, then started again.
    stopped = f"{scratch}/stopped"
    store = SnapshotStore(spark, stopped)
    jobs._apply(spark, tables, store, "users", "user_saves")
    store.mark_done("apply_user_saves")
    got = sorted(map(tuple, jobs.nightly_refresh(spark, tables, stopped).collect()))
    assert got == expect
    manifest = spark.read.parquet(f"{store.manifest_path}/*")
    assert manifest.filter("kind = 'table' AND name = 'users'").count() == 1
    users_whole = SnapshotStore(spark, whole).read("users", ALL_TABLES["users"])
    users_stopped = store.read("users", ALL_TABLES["users"])
    assert sorted(map(tuple, users_whole.collect())) == sorted(map(tuple, users_stopped.collect()))


def test_integrity_report_writes_violating_rows(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    report = {(r.check, r.table_name, r.column_name): r.num_violations for r in jobs.integrity_report(spark, tables, scratch).collect()}
    assert len(report) == 18
    store = SnapshotStore(spark, scratch)
    likes = spark.read.parquet(store.latest_path("violations/question_likes"))
    got = likes.filter("check = 'foreign_key' AND column_name = 'question_id'").count()
    assert got == report[("foreign_key", "question_likes", "question_id")]


def test_create_tables_twice_then_read_empty(spark, scratch):
    jobs.create_tables(spark, scratch)
    jobs.create_tables(spark, scratch)
    store = SnapshotStore(spark, scratch)
    for name in ["users", "questions", "replies", "question_follows", "question_likes"]:
        df = store.read(name, ALL_TABLES[name])
        assert df.count() == 0
        assert df.schema == ALL_TABLES[name]


def test_invalid_rows_are_refused_as_a_whole(spark, scratch):
    good = spark.createDataFrame([(1, "Ines", "Moor")], ALL_TABLES["users"])
    jobs.write_table(spark, good, "users", scratch)
    for bad in ([(2, "Uma", None)], [(2, "Uma", "Stone"), (2, "Tariq", "Vale")]):
        with pytest.raises(InvalidRows):
            jobs.write_table(spark, spark.createDataFrame(bad, ALL_TABLES["users"]), "users", scratch)
    assert [r.id for r in SnapshotStore(spark, scratch).read("users", ALL_TABLES["users"]).collect()] == [1]


def test_newest_version_does_not_depend_on_the_clock(spark, scratch, monkeypatch):
    import time

    store = SnapshotStore(spark, scratch)
    store.write("t", spark.range(1))
    monkeypatch.setattr(time, "time", lambda: 0.0)
    store.write("t", spark.range(2))
    assert store.read("t", spark.range(1).schema).count() == 2


def test_reply_saves(spark, scratch):
    from quorum.operators.saves import apply_saves

    replies = spark.createDataFrame([(3, None, 1, 1, "old"), (4, 3, 1, 2, "stays")], ALL_TABLES["replies"])
    batch = spark.createDataFrame(
        [
            (2, None, None, 3, 9, 5, ""),
            (1, None, None, None, None, 6, "first"),
            (1, None, None, None, None, 6, "first"),
            (5, None, 3, None, 1, 1, "new"),
            (4, None, 3, 7, 1, 1, "overwritten"),
            (6, None, 4, 3, 1, None, "no author"),
            (7, None, None, 3, 1, 1, None),
            (8, None, 50, 3, 1, 1, "unknown"),
        ],
        ALL_TABLES["reply_saves"],
    )
    result = apply_saves(replies, batch, "replies")
    assert sorted(map(tuple, result.table.collect())) == [
        (3, None, 1, 1, "new"), (4, 3, 1, 2, "stays"), (5, None, None, 6, "first"), (6, 3, 9, 5, "")
    ]
    assert {r.seq: r.reason for r in result.quarantine.collect()} == {6: "null user_id", 7: "null body", 8: "unknown id"}
