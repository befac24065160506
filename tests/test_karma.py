"""Stored karma that is only added to, against counting everything again."""

import random

from quorum.operators.engagement import average_karma
from quorum.operators.karma import changed_karma, karma_deltas, updated_karma
from quorum.plans import jobs
from quorum.schema import ALL_TABLES, FORUM_TABLES
from quorum.session import cut_lineage
from quorum.sources.store import SnapshotStore


def test_many_batches_equal_one_count(spark):
    rng = random.Random(4)
    users = spark.createDataFrame([(i, "Ines", "Moor") for i in range(1, 8)], FORUM_TABLES["users"])
    authors, likes = {i: rng.choice([None, *range(1, 9)]) for i in range(1, 12)}, []

    def tables():
        questions = [(i, "t", "b", author) for i, author in authors.items()]
        edges = [(i, None, q) for i, q in enumerate(likes)]
        return spark.createDataFrame(questions, FORUM_TABLES["questions"]), spark.createDataFrame(edges, FORUM_TABLES["question_likes"])

    before, liked = tables()
    karma = cut_lineage(average_karma(users, before, liked))
    for step in range(5):
        for i in rng.sample(range(1, 20), 4):
            authors[i] = rng.choice([None, *range(1, 9)])
        added = [rng.choice([None, *range(1, 22)]) for _ in range(12)]
        rows = [(seq, None, 1, q) for seq, q in enumerate(added)]
        new = spark.createDataFrame(rows + rows[:3], ALL_TABLES["new_likes"])
        after, _ = tables()
        changes = cut_lineage(changed_karma(users, karma, karma_deltas(before, after, liked, new)))
        karma = cut_lineage(updated_karma(karma, changes))
        likes += added
        before, liked = tables()
        assert sorted(karma.collect()) == sorted(average_karma(users, before, liked).collect()), step


def test_a_batch_is_applied_once(spark, data_dir, scratch):
    first = jobs.karma_changes(spark, f"{data_dir}/sf0.001", scratch).collect()
    stored = SnapshotStore(spark, scratch).latest_path("karma")
    assert first and sorted(jobs.karma_changes(spark, f"{data_dir}/sf0.001", scratch).collect(), key=str) == sorted(first, key=str)
    assert SnapshotStore(spark, scratch).latest_path("karma") == stored
