"""Pointer-doubling thread walks against a direct walk of random forests."""

import random

import pytest

from quorum.operators import threads
from quorum.schema import REPLIES


def random_replies(seed: int, n: int):
    """Replies with parents of smaller id, plus dangling parents and deep chains."""
    rng = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        roll = rng.random()
        if i == 1 or roll < 0.15:
            parent = None
        elif roll < 0.22:
            parent = n + 1000 + rng.randrange(5)  # names no reply
        elif roll < 0.6:
            parent = i - 1  # long chains
        else:
            parent = rng.randrange(1, i)
        question = None if rng.random() < 0.05 else rng.randrange(1, 6)
        rows.append((i, parent, question, rng.randrange(1, 4), f"reply {i}"))
    return rows


def walk(rows):
    parent = {r[0]: r[1] for r in rows}
    roots, ancestors = {}, set()
    for rid in parent:
        cur, depth = rid, 0
        while parent[cur] is not None and parent[cur] in parent:
            cur = parent[cur]
            depth += 1
            ancestors.add((rid, cur, depth))
        roots[rid] = (cur, depth, parent[cur] is not None)
    return roots, ancestors


@pytest.mark.parametrize("seed,n", [(1, 40), (2, 200), (3, 1)])
def test_roots_and_ancestors(spark, seed, n):
    rows = random_replies(seed, n)
    df = spark.createDataFrame(rows, REPLIES)
    roots, ancestors = walk(rows)
    got = {r.reply_id: (r.root_id, r.depth, r.broken) for r in threads.reply_thread_roots(df).collect()}
    assert got == roots
    got_anc = {(r.reply_id, r.ancestor_id, r.distance) for r in threads.reply_ancestors(df).collect()}
    assert got_anc == ancestors
    sizes = {r.root_id: (r.num_replies, r.max_depth, r.broken) for r in threads.thread_sizes(df).collect()}
    expect = {}
    for rid, (root, depth, broken) in roots.items():
        count, deepest, _ = expect.get(root, (0, 0, broken))
        expect[root] = (count + 1, max(deepest, depth), broken)
    assert sizes == expect


def test_deep_chain(spark):
    n = 1500
    rows = [(i, i - 1 if i > 1 else None, 1, 1, "x") for i in range(1, n + 1)]
    got = threads.reply_thread_roots(spark.createDataFrame(rows, REPLIES))
    deepest = got.orderBy("depth", ascending=False).first()
    assert (deepest.reply_id, deepest.root_id, deepest.depth) == (n, 1, n - 1)
    assert threads.reply_ancestors(spark.createDataFrame(rows, REPLIES)).count() == n * (n - 1) // 2


@pytest.mark.parametrize("seed", [4, 5])
def test_incremental_roots_in_random_arrival_order(spark, seed):
    from quorum.streaming.threads import STATE_SCHEMA, add_replies, public_roots

    rows = random_replies(seed, 120)
    order = rows[:]
    random.Random(seed).shuffle(order)
    state = spark.createDataFrame([], STATE_SCHEMA)
    for i in range(0, len(order), 30):
        chunk = order[i:i + 30] + order[max(0, i - 5):i]  # with replays of earlier rows
        state = add_replies(state, spark.createDataFrame(chunk, REPLIES))
        state = spark.createDataFrame(state.collect(), STATE_SCHEMA)
    roots, _ = walk(rows)
    got = {r.reply_id: (r.root_id, r.depth, r.broken) for r in public_roots(state).collect()}
    assert got == roots
