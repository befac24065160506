"""Streaming jobs fed file by file, restarted midway, against the batch answers."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quorum.operators import engagement, saves, threads
from quorum.schema import ALL_TABLES
from quorum.sources.store import SnapshotStore
from quorum.sources.tables import read_table
from quorum.streaming import jobs as streams
from quorum.streaming import trending


def land(spark, df, folder, parts, seed):
    """Split ``df`` into ``parts`` files in a random row order; returns their folders."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i:03d}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, df, scratch, parts, seed=7):
    """Stage the chunks outside the watched folder; returns (watched folder, move-in function)."""
    staged = land(spark, df, f"{scratch}/staged", parts, seed)
    watched = f"{scratch}/incoming"
    os.makedirs(watched, exist_ok=True)

    def release(k):
        for path in staged[:k]:
            name = os.path.basename(path)
            for f in os.listdir(path):
                if f.endswith(".parquet") and not os.path.exists(f"{watched}/{name}-{f}"):
                    os.link(f"{path}/{f}", f"{watched}/{name}-{f}")

    return watched, release


def test_like_counts_and_board_survive_restart(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    likes = read_table(spark, tables, "question_likes")
    questions = read_table(spark, tables, "questions")
    watched, release = feed(spark, likes, scratch, 6)
    out = f"{scratch}/out"
    release(3)
    streams.run_to_end(
        streams.edge_count_stream(spark, watched, "question_likes", questions, out, "num_likes",
                                  max_files_per_trigger=1, board_n=5)
    )
    release(6)
    streams.run_to_end(
        streams.edge_count_stream(spark, watched, "question_likes", questions, out, "num_likes",
                                  max_files_per_trigger=2, board_n=5)
    )
    expect = engagement.like_counts(likes).join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    got = streams.read_counts(spark, out, "num_likes")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
    board = streams.read_leaderboard(spark, out, questions, "num_likes").orderBy("rank")
    batch_board = engagement.most_liked(questions, likes, 5).orderBy("rank")
    assert [tuple(r) for r in board.collect()] == [tuple(r) for r in batch_board.collect()]


def test_karma_and_orphans(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    likes = read_table(spark, tables, "question_likes")
    questions = read_table(spark, tables, "questions")
    users = read_table(spark, tables, "users")
    watched, release = feed(spark, likes, scratch, 4)
    release(4)
    out = f"{scratch}/karma"
    streams.run_to_end(streams.author_karma_stream(spark, watched, users, questions, out, max_files_per_trigger=1))
    expect = engagement.average_karma(users, questions, likes)
    assert sorted(map(tuple, streams.read_karma(spark, out).collect())) == sorted(map(tuple, expect.collect()))
    out2 = f"{scratch}/orphans"
    streams.run_to_end(streams.orphan_likes_stream(spark, watched, users, questions, out2, max_files_per_trigger=2))
    bad = streams.read_quarantined_likes(spark, out2)
    valid = spark.read.parquet(f"{out2}/valid").drop("batch_id")
    assert bad.count() + valid.count() == likes.count()
    assert valid.join(bad, "id").count() == 0


def test_saves_arrive_late_and_replayed(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    users = read_table(spark, tables, "users")
    batch = read_table(spark, tables, "user_saves")
    watched, release = feed(spark, batch, scratch, 5, seed=3)
    out = f"{scratch}/saves"
    release(2)
    streams.run_to_end(streams.saves_stream(spark, watched, "user_saves", "users", users, out, max_files_per_trigger=1))
    release(5)
    streams.run_to_end(streams.saves_stream(spark, watched, "user_saves", "users", users, out, max_files_per_trigger=1))
    got = SnapshotStore(spark, out).read("users", ALL_TABLES["users"])
    expect = saves.apply_saves(users, batch, "users").table
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))


def test_thread_roots_with_children_first(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    replies = read_table(spark, tables, "replies")
    # Children land before their parents: highest ids first.
    ordered = replies.orderBy(F.col("id").desc()).collect()
    folder = f"{scratch}/incoming"
    for i in range(4):
        spark.createDataFrame(ordered[i::4], replies.schema).coalesce(1).write.parquet(f"{folder}/p{i}")
    watched = f"{scratch}/watched"
    os.makedirs(watched)
    for i in range(4):
        for f in os.listdir(f"{folder}/p{i}"):
            if f.endswith(".parquet"):
                os.link(f"{folder}/p{i}/{f}", f"{watched}/p{i}-{f}")
    out = f"{scratch}/roots"
    streams.run_to_end(streams.thread_roots_stream(spark, watched, out, max_files_per_trigger=1))
    got = streams.read_thread_roots(spark, out)
    expect = threads.reply_thread_roots(replies)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))


def test_one_file_behind_a_uri_and_no_questions(spark, scratch):
    from quorum.schema import ALL_TABLES

    for name, rows in (("users", [(1, "Ines", "Moor")]), ("questions", []), ("question_likes", [(1, 1, 5), (2, 1, 5)])):
        folder = f"{scratch}/parts/{name}"
        spark.createDataFrame(rows, ALL_TABLES[name]).coalesce(1).write.parquet(folder)
        (part,) = Path(folder).glob("part-*.parquet")
        part.rename(f"{scratch}/{name}.parquet")
    assert streams.stream_author_karma(spark, f"file:{scratch}", f"{scratch}/out").count() == 0
    assert streams.stream_like_counts(spark, f"file:{scratch}", f"{scratch}/likes").count() == 0


@pytest.mark.parametrize("n", [2, -1])
def test_trending_with_late_and_replayed_likes(spark, data_dir, scratch, n):
    likes = read_table(spark, os.path.join(data_dir, "odd"), "new_likes")
    questions = read_table(spark, os.path.join(data_dir, "odd"), "questions")
    watched, release = feed(spark, likes.unionByName(likes.limit(50)), scratch, 5, seed=5)
    out = f"{scratch}/out"
    for parts in (2, 5):
        release(parts)
        run = trending.trending_stream(spark, watched, questions, out, n, max_files_per_trigger=1)
        streams.run_to_end(run)
    once = likes.distinct().withColumn("day", trending.utc_day(F.col("created_at")))
    counts = {}
    existing = {r.id for r in questions.collect()}
    for r in once.collect():
        if r.question_id in existing:
            counts[r.day, r.question_id] = counts.get((r.day, r.question_id), 0) + 1
    want = set()
    for day in {d for d, _ in counts}:
        board = sorted((-k, q) for (d, q), k in counts.items() if d == day)
        want |= {(day, rank, q, -k) for rank, (k, q) in enumerate(board[: n if n >= 0 else None], 1)}
    got = trending.read_trending(spark, out, questions).drop("title").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    # Each run leaves its last two versions.
    assert len([f for f in os.listdir(f"{out}/trending") if f.startswith("batch_id=")]) <= 4


def test_many_small_batches_leave_few_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "WHOLE_EVERY", 4)
    questions = spark.createDataFrame([(i, "t", "b", 1) for i in range(6)], ALL_TABLES["questions"])
    users = spark.createDataFrame([(1, "Ines", "Moor")], ALL_TABLES["users"])
    likes = spark.createDataFrame([(i, 1, i * i % 7) for i in range(60)], ALL_TABLES["question_likes"])
    watched, release = feed(spark, likes, scratch, 14)
    for parts in (5, 14):
        release(parts)
        for run in (
            streams.edge_count_stream(spark, watched, "question_likes", questions, f"{scratch}/c", "num_likes", 1, board_n=3),
            streams.author_karma_stream(spark, watched, users, questions, f"{scratch}/k", 1),
        ):
            streams.run_to_end(run)
    expect = engagement.num_likes(questions, likes).filter("num_likes > 0")
    assert sorted(streams.read_counts(spark, f"{scratch}/c", "num_likes").collect()) == sorted(expect.collect())
    board = streams.read_leaderboard(spark, f"{scratch}/c", questions, "num_likes")
    assert sorted(board.collect()) == sorted(engagement.most_liked(questions, likes, 3).collect())
    assert sorted(streams.read_karma(spark, f"{scratch}/k").collect()) == sorted(engagement.average_karma(users, questions, likes).collect())
    for folder, most in (("c/counts", 10), ("c/leaderboard", 4), ("k/karma", 5)):
        assert len([f for f in os.listdir(f"{scratch}/{folder}") if f.startswith("batch_id=")]) <= most
