"""Properties over random small forums: counts add up, boards nest, lookups invert."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quorum.operators import engagement, lookups, relations
from quorum.schema import QUESTION_LIKES, QUESTIONS, REPLIES

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=12))
likes_rows = st.lists(st.tuples(ids, ids), max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, like_pairs):
    questions = spark.createDataFrame([(i, f"t{i}", f"b{i}", i % 3 or None) for i in range(1, 9)], QUESTIONS)
    likes = spark.createDataFrame([(i + 1, u, q) for i, (u, q) in enumerate(like_pairs)], QUESTION_LIKES)
    return questions, likes


@SETTINGS
@given(like_pairs=likes_rows)
def test_like_counts_sum_to_likes_on_existing_questions(spark, like_pairs):
    questions, likes = frames(spark, like_pairs)
    total = sum(r.num_likes for r in engagement.num_likes(questions, likes).collect())
    assert total == sum(1 for _, q in like_pairs if q is not None and 1 <= q <= 8)


@SETTINGS
@given(like_pairs=likes_rows, k=st.integers(min_value=0, max_value=9))
def test_top_k_is_a_prefix_of_top_k_plus_one(spark, like_pairs, k):
    questions, likes = frames(spark, like_pairs)
    shorter = [r.id for r in engagement.most_liked(questions, likes, k).orderBy("rank").collect()]
    longer = [r.id for r in engagement.most_liked(questions, likes, k + 1).orderBy("rank").collect()]
    everything = [r.id for r in engagement.most_liked(questions, likes, -1).orderBy("rank").collect()]
    assert longer[:k] == shorter
    assert everything[: k + 1] == longer


@SETTINGS
@given(parents=st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=15)), min_size=1, max_size=15))
def test_parent_and_children_are_inverse(spark, parents):
    rows = [(i + 1, p, 1, 1, "x") for i, p in enumerate(parents)]
    replies = spark.createDataFrame(rows, REPLIES)
    up = {(r.reply_id, r.parent_id) for r in relations.parent_reply(replies).collect() if r.parent_question_id is not None}
    down = {(r.id, r.parent_id) for r in lookups.child_replies(replies, replies.select("id")).collect()}
    assert up == down
