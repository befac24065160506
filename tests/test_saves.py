"""Save batches against a one-save-at-a-time simulation."""

import datetime as dt
import random

import pytest

from quorum.operators import saves
from quorum.schema import QUESTION_SAVES, QUESTIONS, USER_SAVES, USERS


def simulate(table, batch, values, required):
    """Apply saves one at a time in seq order, as the forum's save did."""
    rows = {r[0]: r[1:] for r in table}
    next_id = max(rows, default=0) + 1
    inserted, quarantined = [], []
    for save in sorted(set(batch), key=lambda s: s[0]):
        seq, _, rid, *vals = save
        named = dict(zip(values, vals))
        if any(named[c] is None for c in required):
            quarantined.append(seq)
        elif rid is None:
            rows[next_id] = tuple(vals)
            inserted.append((seq, next_id))
            next_id += 1
        elif rid in {r[0] for r in table}:
            rows[rid] = tuple(vals)
        else:
            quarantined.append(seq)
    return sorted((k, *v) for k, v in rows.items()), sorted(inserted), sorted(quarantined)


def user_batch(seed, base_ids):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1)
    out = []
    for seq in rng.sample(range(1, 400), 120):
        rid = rng.choice([None, None, rng.choice(base_ids), 999])
        fname = None if rng.random() < 0.1 else rng.choice(["Ana", "Ana ", "ANA", "Zoë", "O'Hara"])
        lname = None if rng.random() < 0.1 else rng.choice(["Li", "li", "Ng-Ho"])
        # Client clocks are unreliable: saved_at runs against seq here.
        out.append((seq, t0 - dt.timedelta(minutes=seq), rid, fname, lname))
    # Replays: exact copies of some saves.
    out += rng.sample(out, 20)
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("partitions", ["1", "7"])
def test_user_saves_match_simulation(spark, seed, partitions):
    base = [(3, "Ada", "Quill"), (7, "Bo", "Reed"), (10, "Cy", "Sol")]
    batch = user_batch(seed, [3, 7, 10])
    expect_table, expect_ins, expect_q = simulate(base, batch, ["fname", "lname"], ["fname", "lname"])
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        result = saves.apply_saves(
            spark.createDataFrame(base, USERS), spark.createDataFrame(batch, USER_SAVES), "users"
        )
        got_table = sorted(tuple(r) for r in result.table.collect())
        got_ins = sorted(tuple(r) for r in result.inserted.collect())
        got_q = sorted(r.seq for r in result.quarantine.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got_table == expect_table
    assert got_ins == expect_ins
    assert got_q == expect_q


def test_question_saves_keep_null_author(spark):
    t0 = dt.datetime(2026, 3, 1)
    base = [(1, "t", "b", 5)]
    batch = [
        (1, t0, 1, "t2", "b2", None),
        (2, t0, None, "new", "x" * 5000, 77),
        (3, t0, 1, None, "b3", 5),
        (4, t0, 42, "t", "b", 1),
    ]
    result = saves.apply_saves(
        spark.createDataFrame(base, QUESTIONS), spark.createDataFrame(batch, QUESTION_SAVES), "questions"
    )
    assert sorted(tuple(r) for r in result.table.collect()) == [(1, "t2", "b2", None), (2, "new", "x" * 5000, 77)]
    reasons = {r.seq: r.reason for r in result.quarantine.collect()}
    assert reasons == {3: "null title", 4: "unknown id"}


def test_inserts_into_empty_table(spark):
    t0 = dt.datetime(2026, 3, 1)
    batch = [(5, t0, None, "a", "b"), (2, t0, None, "c", "d")]
    result = saves.apply_saves(spark.createDataFrame([], USERS), spark.createDataFrame(batch, USER_SAVES), "users")
    assert sorted(tuple(r) for r in result.inserted.collect()) == [(2, 1), (5, 2)]


def test_bulk_load_is_all_or_nothing(spark):
    t0 = dt.datetime(2026, 3, 1)
    base = spark.createDataFrame([(4, "t", "b", 1)], QUESTIONS)
    good = [(9, t0, None, "a", "b", None), (3, t0, None, "c", "d", 2), (3, t0, None, "c", "d", 2), (5, t0, 4, None, "z", 1)]
    ok = saves.bulk_load(base, spark.createDataFrame(good, QUESTION_SAVES), "questions")
    assert tuple(ok.summary.first()) == (2, 2, False, 5, 6)
    assert sorted(tuple(r) for r in ok.table.collect()) == [(4, "t", "b", 1), (5, "c", "d", 2), (6, "a", "b", None)]
    bad = good + [(11, t0, None, None, "b", 1)]
    rejected = saves.bulk_load(base, spark.createDataFrame(bad, QUESTION_SAVES), "questions")
    assert rejected.table is None
    assert tuple(rejected.summary.first()) == (3, 0, True, None, None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_folding_chunks_matches_simulation(spark, seed):
    """Saves folded in shuffled chunks, replays across chunks, end where one batch ends."""
    base = [(3, "Ada", "Quill"), (7, "Bo", "Reed"), (10, "Cy", "Sol")]
    batch = user_batch(seed, [3, 7, 10])
    rng = random.Random(seed)
    # Deliver a few saves a second time in a later chunk.
    arrivals = batch + rng.sample(batch, 15)
    chunks = [arrivals[i::5] for i in range(5)]
    expect_table, expect_ins, expect_q = simulate(base, batch, ["fname", "lname"], ["fname", "lname"])
    table = spark.createDataFrame(base, USERS)
    state = saves.empty_save_state(spark, USER_SAVES, "users")
    start = saves.max_id(table) + 1
    for chunk in chunks:
        state, result = saves.fold_saves(table, state, spark.createDataFrame(chunk, USER_SAVES), "users", start)
        # Stored state is read back from files between batches.
        state = saves.SaveState(*(saves.cut_lineage(df) for df in (state.updates, state.inserts, state.quarantine)))
    assert sorted(tuple(r) for r in result.collect()) == expect_table
    assert sorted((r.seq, r.id) for r in state.inserts.collect()) == expect_ins
    assert sorted(r.seq for r in state.quarantine.collect()) == expect_q


def test_folding_nothing_new_keeps_the_inserts(spark):
    t0 = dt.datetime(2026, 3, 1)
    table = spark.createDataFrame([(1, "a", "b")], USERS)
    state = saves.empty_save_state(spark, USER_SAVES, "users")
    batch = spark.createDataFrame([(4, t0, None, "c", "d"), (9, t0, 1, "e", "f")], USER_SAVES)
    state, _ = saves.fold_saves(table, state, batch, "users", 2)
    again, result = saves.fold_saves(table, state, batch, "users", 2)
    assert again.inserts is state.inserts
    assert sorted(tuple(r) for r in result.collect()) == [(1, "e", "f"), (2, "c", "d")]
