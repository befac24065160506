"""The search for dangling references on tables that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from quorum.operators.checks import dangling


@pytest.fixture
def small_broadcasts(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "20000")
    yield
    for name in names:
        spark.conf.unset(name)


def test_few_missing_ids_do_not_sort_the_table(spark, small_broadcasts):
    users = spark.range(1, 20_001)
    questions = spark.range(60_000).withColumn("user_id", F.when(F.col("id") % 3 > 0, F.col("id") % 20_005))
    found = dangling({"users": users, "questions": questions}, "questions", "user_id", "users").select("id", "user_id")
    want = {(i, i % 20_005) for i in range(60_000) if i % 3 and not 1 <= i % 20_005 <= 20_000}
    assert {tuple(r) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert any("BroadcastHashJoin" in j and "Inner" in j for j in joins), joins
    assert not any("SortMergeJoin" in j and "Inner" in j for j in joins), joins
