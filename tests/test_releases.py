"""Question revisions and releases: reading old states, stopped runs, refused tables."""

import pytest
from pyspark.sql import functions as F

from quorum.operators import saves
from quorum.operators.checks import InvalidRows
from quorum.plans import jobs
from quorum.schema import ALL_TABLES, FORUM_TABLES
from quorum.sources.store import SnapshotStore
from quorum.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_revisions_give_the_table_after_any_save(spark, data_dir):
    questions, batch = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("questions", "question_saves"))
    versions = saves.record_versions(questions, batch, "questions").cache()
    assert rows(saves.as_of(versions, None)) == rows(questions)
    seqs = [r.seq for r in batch.select("seq").distinct().orderBy("seq").collect()]
    for seq in (seqs[0], seqs[len(seqs) // 2], seqs[-1]):
        applied = saves.apply_saves(questions, batch.filter(F.col("seq") <= seq), "questions").table
        assert rows(saves.as_of(versions, seq)) == rows(applied)


def test_a_much_saved_question_has_all_its_versions(spark):
    questions = spark.createDataFrame([(1, "t", "b", None), (2, "t", "b", 5)], ALL_TABLES["questions"])
    made = [(seq, None, 1, "same", "b", None) for seq in range(1, 3_001)] + [(3_001, None, 3, "unknown id", "b", None)]
    versions = saves.record_versions(questions, spark.createDataFrame(made, ALL_TABLES["question_saves"]), "questions")
    got = versions.filter("id = 1").orderBy("version").select("version", "from_seq", "to_seq").collect()
    assert [tuple(r) for r in got] == [(i, i - 1 or None, i if i <= 3_000 else None) for i in range(1, 3_002)]
    assert versions.filter("id <> 1").count() == 1


def test_a_stopped_release_publishes_nothing_and_can_be_repeated(spark, data_dir, scratch, monkeypatch):
    store = SnapshotStore(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.checks, "publish_valid", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            jobs.publish_release(spark, f"{data_dir}/sf0.001", scratch)
    assert all(store.latest_path(name) is None for name in FORUM_TABLES)
    report = rows(jobs.publish_release(spark, f"{data_dir}/sf0.001", scratch))
    paths = {name: store.latest_path(name) for name in FORUM_TABLES}
    assert rows(jobs.publish_release(spark, f"{data_dir}/sf0.001", scratch)) == report
    assert {name: store.latest_path(name) for name in FORUM_TABLES} == paths
    assert spark.read.parquet(store.latest_path("reply_batches_quarantine")).filter("reason is not null").count() > 0


def test_an_invalid_table_refuses_the_whole_release(spark, data_dir, scratch):
    for name, schema in ALL_TABLES.items():
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        if name == "question_follows":
            table = table.union(table.limit(1))  # one id twice
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    with pytest.raises(InvalidRows, match="question_follows"):
        jobs.publish_release(spark, f"{scratch}/in", f"{scratch}/out")
    assert SnapshotStore(spark, f"{scratch}/out").latest_path("users") is None
