"""Similar titles, recommendations and influence against plain versions of each."""

import math
import random
import re

import numpy as np
import pytest

from quorum.operators import influence
from quorum.operators.influence import user_influence
from quorum.schema import ALL_TABLES
from quorum.session import write_step


def words(title):
    return set(re.findall(r"[^\W_]+", title.lower()))


def plain_similar(questions, asked, n):
    held = {}
    for _, title in questions:
        for word in words(title):
            held[word] = held.get(word, 0) + 1
    weigh = lambda some: math.fsum(math.log(1 + len(questions) / (1 + held.get(w, 0))) for w in some)
    out = set()
    for seq, title in asked:
        scored = [
            (-round(weigh(words(title) & words(t)) / weigh(words(title) | words(t)), 6), i, t)
            for i, t in questions if words(title) & words(t)
        ]
        out |= {(seq, rank, i, t, -score) for rank, (score, i, t) in enumerate(sorted(scored)[:n], 1)}
    return out


def forum(spark, seed):
    rng = random.Random(seed)
    user = lambda: rng.choice([None, 1, 1, 1, *range(1, 34)])
    question = lambda: rng.choice([None, 7, 7, 7, *range(1, 84)])
    rows = {
        "users": [(i, "Ines", "Moor") for i in range(1, 31)],
        "questions": [(i, f"title {i}", "b", user()) for i in range(1, 81)],
        "question_follows": [(i, user(), question()) for i in range(100)],
        "question_likes": [(i, user(), question()) for i in range(250)],
    }
    return rows, {name: spark.createDataFrame(r, ALL_TABLES[name]) for name, r in rows.items()}


def test_influence_is_the_fixed_point(spark):
    rows, t = forum(spark, 9)
    ids = [u[0] for u in rows["users"]]
    author = {q[0]: q[3] for q in rows["questions"]}
    given = np.zeros((len(ids), len(ids)))
    for _, user, question in rows["question_likes"]:
        if user in ids and author.get(question) in ids and author[question] != user:
            given[ids.index(author[question]), ids.index(user)] += 1
    sums = given.sum(0)
    passed = np.where(sums > 0, given / np.maximum(sums, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed, np.full(len(ids), 0.15 / len(ids)))
    got = dict(map(tuple, user_influence(t["users"], t["questions"], t["question_likes"]).collect()))
    assert [got[i] for i in ids] == pytest.approx(want, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_without_likes_or_users(spark):
    _, t = forum(spark, 9)
    nobody = user_influence(t["users"].limit(0), t["questions"], t["question_likes"])
    assert nobody.collect() == []
    alike = user_influence(t["users"], t["questions"], t["question_likes"].limit(0)).collect()
    assert {round(r.score * 30, 9) for r in alike} == {1}


def test_rounds_of_influence_do_not_move_the_shares(spark, monkeypatch):
    """Each round joins the kept shares where they are; only scores are shuffled by liker."""
    _, t = forum(spark, 9)
    plans = []
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(influence, "write_step", lambda df: plans.append(plan_of(df)) or write_step(df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        user_influence(t["users"], t["questions"], t["question_likes"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(liker" not in plans[-1].split("InMemoryRelation")[0], plans[-1]
