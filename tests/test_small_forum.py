"""A small forum with worked answers: ties, nulls, orphans, repeats, nested replies, a shared name."""

import pytest
from pyspark.errors import AnalysisException

from quorum import schema
from quorum.functions import exprs
from quorum.operators import checks, engagement, lookups, relations, threads

# Invented for the tests. Users 10 and 30 share a name and user 40 has no posts; question 8 has no author and
# question 9 no activity; reply 15 answers a reply that does not exist, reply 16 belongs to no question.
ROWS = {
    "users": [(10, "Ines", "Moor"), (20, "Tariq", "Vale"), (30, "Ines", "Moor"), (40, "Uma", "Stone")],
    "questions": [
        (5, "soup", "how hot?", 20),
        (6, "salt", "how much?", 20),
        (7, "bread", "how long?", 10),
        (8, "spoons", "which?", None),
        (9, "forks", "why?", 10),
    ],
    "replies": [
        (11, None, 5, 10, "very"),
        (12, 11, 5, 20, "too hot"),
        (13, 12, 5, 10, "blow on it"),
        (14, None, 7, 30, "an hour"),
        (15, 99, 7, 20, "agreed"),
        (16, None, None, 30, "hello"),
    ],
    "question_follows": [(1, 30, 5), (2, 30, 5), (3, 10, 7), (4, None, 7), (5, 10, 6)],
    # Question 77 does not exist.
    "question_likes": [
        (i + 1, user, question)
        for i, (user, question) in enumerate(
            [(10, 5), (10, 5), (30, 5), (None, 5), (30, 6), *[(20, 7)] * 4, (30, 7), (30, 7), (30, 8), (10, 77)]
        )
    ],
}


@pytest.fixture(scope="module")
def forum(spark):
    return {name: spark.createDataFrame(rows, schema.FORUM_TABLES[name]) for name, rows in ROWS.items()}


def grouped(df, key, value):
    out = {}
    for row in df.collect():
        out.setdefault(row[key], []).append(row[value])
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_posts_of_authors_and_questions(forum):
    assert grouped(lookups.questions_by_author(forum["questions"], [10, 20, 40]), "user_id", "id") == {10: [7, 9], 20: [5, 6]}
    assert grouped(lookups.replies_by_author(forum["replies"], [30, 30]), "user_id", "id") == {30: [14, 16]}
    assert grouped(lookups.replies_by_question(forum["replies"], [5, 7, 9]), "question_id", "id") == {5: [11, 12, 13], 7: [14, 15]}
    assert grouped(lookups.child_replies(forum["replies"], [11, 12, 14]), "parent_id", "id") == {11: [12], 12: [13]}


def test_authors_questions_and_parents(forum):
    assert rows(relations.question_author(forum["questions"], forum["users"]), "question_id", "user_id", "fname") == [
        (5, 20, "Tariq"), (6, 20, "Tariq"), (7, 10, "Ines"), (8, None, None), (9, 10, "Ines")
    ]
    assert rows(relations.reply_question(forum["replies"], forum["questions"]), "reply_id", "title") == [
        (11, "soup"), (12, "soup"), (13, "soup"), (14, "bread"), (15, "bread"), (16, None)
    ]
    assert rows(relations.parent_reply(forum["replies"]), "reply_id", "parent_id", "parent_body") == [
        (11, None, None), (12, 11, "very"), (13, 12, "too hot"), (14, None, None), (15, 99, None), (16, None, None)
    ]


def test_thread_page(forum):
    view = relations.reply_thread_view(forum["replies"], forum["users"], forum["questions"])
    assert rows(view, "reply_id", "body", "author_fname", "question_title", "parent_fname") == [
        (11, "very", "Ines", "soup", None),
        (12, "too hot", "Tariq", "soup", "Ines"),
        (13, "blow on it", "Ines", "soup", "Tariq"),
        (14, "an hour", "Ines", "bread", None),
        (15, "agreed", "Tariq", "bread", None),
        (16, "hello", "Ines", None, None),
    ]


def test_followers_and_likers(forum):
    assert grouped(relations.question_followers(forum["question_follows"], forum["users"]), "question_id", "user_id") == {
        5: [30, 30], 6: [10], 7: [10]
    }
    assert grouped(relations.question_likers(forum["question_likes"], forum["users"]), "question_id", "user_id") == {
        5: [10, 10, 30], 6: [30], 7: [20, 20, 20, 20, 30, 30], 8: [30], 77: [10]
    }
    assert grouped(relations.liked_questions(forum["question_likes"], forum["questions"]), "user_id", "question_id") == {
        10: [5], 20: [7], 30: [5, 6, 7, 8]
    }
    pairs = relations.liker_author_pairs(forum["question_likes"], forum["questions"])
    assert rows(pairs, "liker_id", "author_id", "num_likes") == [(10, 20, 2), (20, 10, 4), (30, 10, 2), (30, 20, 2)]


def test_counts_and_pages(forum):
    likes, follows, replies = forum["question_likes"], forum["question_follows"], forum["replies"]
    expected = [(5, 4, 2, 3), (6, 1, 1, 0), (7, 6, 2, 2), (8, 1, 0, 0), (9, 0, 0, 0)]
    counts = ("question_id", "num_likes", "num_follows", "num_replies")
    assert rows(engagement.engagement_counts(forum["questions"], likes, follows, replies), *counts) == expected
    page = engagement.question_page(forum["questions"], forum["users"], likes, follows, replies)
    assert rows(page, *counts) == expected
    assert rows(page.filter("author_id is null"), "title", "fname") == [("spoons", None)]
    assert [r.id for r in relations.unanswered_questions(forum["questions"], replies).orderBy("id").collect()] == [6, 8, 9]


def test_boards(forum, monkeypatch):
    def board(df, count):
        return [(r["rank"], r["id"], r[count]) for r in df.orderBy("rank").collect()]

    likes, follows, questions = forum["question_likes"], forum["question_follows"], forum["questions"]
    liked = [(1, 7, 6), (2, 5, 4), (3, 6, 1), (4, 8, 1)]
    assert board(engagement.most_liked(questions, likes, 3), "num_likes") == liked[:3]
    assert board(engagement.most_liked(questions, likes, -1), "num_likes") == liked
    assert engagement.most_liked(questions, likes, 0).count() == 0
    assert board(engagement.most_followed(questions, follows, 9), "num_follows") == [(1, 5, 2), (2, 7, 2), (3, 6, 1)]
    named = engagement.most_liked_with_authors(questions, likes, forum["users"], 4)
    assert [r.fname for r in named.orderBy("rank").collect()] == ["Ines", "Tariq", "Tariq", None]
    monkeypatch.setattr(exprs, "TOP_N_IN_ONE_TASK", 2)  # ranked by all tasks together
    assert board(engagement.most_liked(questions, likes, 3), "num_likes") == liked[:3]


def test_karma_and_author_stats(forum):
    users, questions, likes = forum["users"], forum["questions"], forum["question_likes"]
    assert rows(engagement.average_karma(users, questions, likes), "user_id", "num_likes", "average") == [(10, 6, 3), (20, 5, 2)]
    top = engagement.top_karma_users(users, questions, likes, 5).orderBy("rank").collect()
    assert [(r.user_id, r.fname, r.average) for r in top] == [(10, "Ines", 3), (20, "Tariq", 2)]
    stats = engagement.author_stats(users, questions, forum["replies"], forum["question_follows"], likes)
    columns = ("user_id", "num_questions", "num_replies", "num_follows", "num_liked", "likes_received", "average")
    assert rows(stats, *columns) == [
        (10, 2, 2, 2, 1, 6, 3), (20, 2, 2, 0, 1, 5, 2), (30, 0, 2, 2, 4, 0, None), (40, 0, 0, 0, 0, 0, None)
    ]


def test_names(spark, forum):
    assert rows(lookups.shared_names(forum["users"]), "fname", "lname", "num_users", "min_id") == [("Ines", "Moor", 2, 10)]
    names = spark.createDataFrame([("Ines", "Moor")], "fname string, lname string")
    assert [r.id for r in lookups.resolve_names(forum["users"], names).collect()] == [10]
    posts = lookups.posts_by_name(forum["users"], forum["questions"], forum["replies"], names)
    assert rows(posts, "kind", "id", "question_id") == [("question", 7, 7), ("question", 9, 9), ("reply", 11, 5), ("reply", 13, 5)]


def test_missing_references(forum):
    found = checks.check_foreign_keys(forum)
    assert rows(found, "table_name", "column_name", "id", "missing_id") == [
        ("question_likes", "question_id", 13, 77), ("replies", "parent_id", 15, 99)
    ]
    report = {(r.check, r.table_name, r.column_name): r.num_violations for r in checks.integrity_report(forum).collect()}
    assert len(report) == 18 and sum(report.values()) == 2


def test_broken_rows(spark, forum):
    users = spark.createDataFrame([*ROWS["users"], (20, "Cy", None), (None, "Di", "Eve")], schema.FORUM_TABLES["users"])
    broken = {**forum, "users": users}
    assert rows(checks.check_not_null(broken), "table_name", "column_name", "num_nulls") == [("users", "id", 1), ("users", "lname", 1)]
    assert rows(checks.check_primary_key(broken), "table_name", "id", "num_rows") == [("users", 20, 2)]
    with pytest.raises(checks.InvalidRows, match="1 rows without lname.*1 repeated ids"):
        checks.require_valid(users, "users")
    checks.require_valid(forum["users"], "users")


def test_lookups_by_key(spark, forum):
    keys = spark.createDataFrame([(10, 5), (10, 5), (None, 7)], "user_id bigint, question_id bigint")
    assert rows(lookups.find_by_columns(forum["replies"], keys), "id") == [(11,), (13,)]
    assert rows(lookups.find_by_id(forum["questions"], [7, 7, 99, None]), "id") == [(7,)]
    # Keys of another type match what they equal, and nothing else.
    loose = spark.createDataFrame([(7.0,), (5.5,)], "question_id double")
    assert rows(lookups.find_by_columns(forum["replies"], loose), "id") == [(14,), (15,)]
    assert lookups.find_by_id(forum["questions"], spark.createDataFrame([("abc",)], "id string")).count() == 0
    assert rows(lookups.where_expr(forum["questions"], "id / 2 = 3.5"), "id") == [(7,)]
    with pytest.raises(AnalysisException):
        lookups.where_expr(forum["questions"], "no_such_column = 1").collect()


def test_thread_roots(forum):
    roots = {r.reply_id: (r.root_id, r.depth) for r in threads.reply_thread_roots(forum["replies"]).collect()}
    assert roots[13] == (11, 2) and roots[14] == (14, 0)


def test_values_are_data_not_sql(spark):
    # Names made up for the test, one shaped like an injection attempt.
    users = spark.createDataFrame(
        [(1, "O'Neil", "x"), (2, "x' OR '1'='1", "y"), (3, "o'neil", "z")], "id bigint, fname string, lname string"
    )
    assert [r.id for r in lookups.where_equals(users, {"fname": "O'Neil"}).collect()] == [1]
    assert [r.id for r in lookups.where_equals(users, {"fname": "x' OR '1'='1"}).collect()] == [2]
    assert lookups.where_equals(users, {}).count() == 3
    # Values of the wrong kind match nothing rather than failing.
    assert lookups.where_equals(users, {"id": "1"}).count() == 0
    assert lookups.where_equals(users, {"fname": 1}).count() == 0
    assert lookups.where_equals(users, {"id": 1.5}).count() == 0
    assert [r.id for r in lookups.where_equals(users, {"id": 2.0}).collect()] == [2]
