"""Reading order of threads: loops, deep threads and very many answers to one reply."""

import random

from quorum.functions.numbering import total_before
from quorum.operators.threads import thread_reading_order
from quorum.schema import ALL_TABLES


def order(spark, parents):
    rows = [(i, parent, None, 1, "") for i, parent in parents.items()]
    return {tuple(r) for r in thread_reading_order(spark.createDataFrame(rows, ALL_TABLES["replies"])).collect()}


def plain_order(parents):
    """The same by walking each thread from its first reply."""
    answers = {}
    for i in sorted(parents):
        answers.setdefault(parents[i], []).append(i)
    out = {}
    for top in [i for i, parent in parents.items() if parent not in parents]:
        stack, read = [(top, 0)], []
        while stack:
            i, depth = stack.pop()
            read.append((i, depth))
            stack += [(a, depth + 1) for a in reversed(answers.get(i, []))]
        for at, (i, depth) in enumerate(read):
            below = next((n for n, (_, d) in enumerate(read[at + 1 :]) if d <= depth), len(read) - at - 1)
            out[i] = (i, top, at + 1, depth, below)
    return set(out.values())


def test_random_forests_with_loops(spark):
    rng = random.Random(5)
    # Parents may have larger ids than their answers, may be missing, and may form loops.
    parents = {i: rng.choice([None, rng.randrange(1, 330), rng.randrange(max(1, i - 9), i + 1)]) for i in range(1, 300)}
    want = plain_order(parents)
    assert 50 < len(want) < len(parents)
    assert order(spark, parents) == want


def test_a_deep_thread_beside_a_broad_one(spark):
    deep = {i: i - 1 if i > 1 else None for i in range(1, 400)}
    broad = {1000: 9999} | {i: 1000 for i in range(1001, 3000)} | {5000: 1001}
    assert order(spark, deep | broad) == plain_order(deep | broad)


def test_nothing_but_a_loop(spark):
    assert order(spark, {1: 2, 2: 1, 3: 1, 4: 4}) == set()
    assert order(spark, {}) == set()


def test_running_total_over_several_blocks(spark):
    rows = spark.range(250_000).selectExpr("id * 7919 % 250000 AS k", "1L AS n")
    off = total_before(rows, [rows["k"].asc()], "n", "before").filter("before <> k")
    assert off.count() == 0
