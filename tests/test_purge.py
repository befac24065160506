"""Removing orphans: loops, deep threads, and a second run that finds nothing."""

import random

import pytest

from quorum.operators.checks import InvalidRows, check_foreign_keys
from quorum.operators.orphans import mark_orphans
from quorum.plans import jobs
from quorum.schema import FORUM_TABLES
from quorum.sources.store import SnapshotStore


def forum(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema).coalesce(2) for name, schema in FORUM_TABLES.items()}


def removed(tables):
    marked = mark_orphans(tables)
    return {(name, r.id) for name, df in marked.items() for r in df.filter("reason is not null").collect()}


def plain_removed(rows):
    """The same by repeated passes over all rows."""
    users, questions = {r[0] for r in rows["users"]}, {r[0]: r for r in rows["questions"]}
    replies = {r[0]: r for r in rows["replies"]}
    gone = {("questions", i) for i, r in questions.items() if r[3] is not None and r[3] not in users}
    for name in ("question_follows", "question_likes"):
        for i, user, question in rows[name]:
            if (user is not None and user not in users) or (
                question is not None and (question not in questions or ("questions", question) in gone)
            ):
                gone.add((name, i))
    while True:
        more = {
            ("replies", i)
            for i, (_, parent, _, user, _) in replies.items()
            if user not in users or (parent is not None and (parent not in replies or ("replies", parent) in gone))
        }
        if more <= gone:
            return gone
        gone |= more


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_repeated_passes(spark, seed):
    rng = random.Random(seed)
    pick = lambda n: rng.choice([None, *range(1, n)])
    rows = {
        "users": [(i, "Ines", "Moor") for i in range(1, 20)],
        "questions": [(i, "t", "b", pick(21)) for i in range(1, 30)],
        # Any reply may be the parent of any other, so some form loops.
        "replies": [(i, pick(62), pick(40), rng.randrange(1, 20 if i % 9 else 24), "b") for i in range(1, 60)],
        "question_follows": [(i, pick(21), pick(32)) for i in range(1, 60)],
        "question_likes": [(i, pick(21), pick(32)) for i in range(1, 60)],
    }
    assert removed(forum(spark, **rows)) == plain_removed(rows)


def test_a_deep_thread_goes_and_a_loop_stays(spark):
    deep = [(1, 999, None, 1, "its parent is missing")] + [(i, i - 1, None, 1, "") for i in range(2, 70)]
    loop = [(100, 102, None, 1, ""), (101, 100, None, 1, ""), (102, 101, None, 1, ""), (103, 102, None, 1, "hangs on the loop")]
    tables = forum(spark, users=[(1, "Uma", "Stone")], replies=deep + loop)
    assert removed(tables) == {("replies", i) for i in range(1, 70)}


def test_cleaned_tables_have_no_orphans(spark, data_dir, scratch):
    gone = jobs.purge_orphans(spark, f"{data_dir}/sf0.001", scratch)
    store = SnapshotStore(spark, scratch)
    clean = {name: store.read(name, schema) for name, schema in FORUM_TABLES.items()}
    assert gone.count() > 0
    assert check_foreign_keys(clean).count() == 0
    assert removed(clean) == set()
    kept_out = spark.read.parquet(store.latest_path("replies_quarantine"))
    assert set(FORUM_TABLES["replies"].fieldNames()) | {"reason"} <= set(kept_out.columns)


def test_reply_batches_with_an_invalid_replies_table(spark, scratch):
    tables = forum(spark, replies=[(1, None, 1, 1, "a"), (1, None, 1, 1, "b")])
    tables["replies"].write.parquet(f"{scratch}/in/replies.parquet")
    rows = spark.createDataFrame([(5, 1, None, 1, 1, "new")], "id long, batch_id long, parent_id long, question_id long, user_id long, body string")
    rows.write.parquet(f"{scratch}/in/reply_batches.parquet")
    with pytest.raises(InvalidRows):
        jobs.load_reply_batches(spark, f"{scratch}/in", f"{scratch}/out")
    assert SnapshotStore(spark, f"{scratch}/out").latest_path("replies") is None
