"""Declared schemas and rules of the five forum tables and the two save batches."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


USERS = _fields(("id", LongType()), ("fname", StringType()), ("lname", StringType()))
QUESTIONS = _fields(
    ("id", LongType()),
    ("title", StringType()),
    ("body", StringType()),
    ("user_id", LongType()),
)
REPLIES = _fields(
    ("id", LongType()),
    ("parent_id", LongType()),
    ("question_id", LongType()),
    ("user_id", LongType()),
    ("body", StringType()),
)
QUESTION_FOLLOWS = _fields(
    ("id", LongType()), ("user_id", LongType()), ("question_id", LongType())
)
QUESTION_LIKES = _fields(
    ("id", LongType()), ("user_id", LongType()), ("question_id", LongType())
)
USER_SAVES = _fields(
    ("seq", LongType()),
    ("saved_at", TimestampType()),
    ("id", LongType()),
    ("fname", StringType()),
    ("lname", StringType()),
)
QUESTION_SAVES = _fields(
    ("seq", LongType()),
    ("saved_at", TimestampType()),
    ("id", LongType()),
    ("title", StringType()),
    ("body", StringType()),
    ("user_id", LongType()),
)

REPLY_SAVES = _fields(
    ("seq", LongType()),
    ("saved_at", TimestampType()),
    ("id", LongType()),
    ("parent_id", LongType()),
    ("question_id", LongType()),
    ("user_id", LongType()),
    ("body", StringType()),
)
# Likes and follows as recorded, before they have an id.
NEW_EDGES = _fields(
    ("seq", LongType()),
    ("created_at", TimestampType()),
    ("user_id", LongType()),
    ("question_id", LongType()),
)

# Replies that bring ids of their own, sent in batches.
REPLY_BATCHES = _fields(
    ("id", LongType()),
    ("batch_id", LongType()),
    ("parent_id", LongType()),
    ("question_id", LongType()),
    ("user_id", LongType()),
    ("body", StringType()),
)

# The five store tables, in the order the forum declares them.
FORUM_TABLES = {
    "users": USERS,
    "questions": QUESTIONS,
    "replies": REPLIES,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
}

SAVE_BATCHES = {"user_saves": USER_SAVES, "question_saves": QUESTION_SAVES, "reply_saves": REPLY_SAVES}
NEW_ROWS = {"new_likes": NEW_EDGES, "new_follows": NEW_EDGES, "reply_batches": REPLY_BATCHES}

ALL_TABLES = {**FORUM_TABLES, **SAVE_BATCHES, **NEW_ROWS}

# Columns declared NOT NULL besides each table's primary key `id`.
REQUIRED_COLUMNS = {
    "users": ["fname", "lname"],
    "questions": ["title", "body"],
    "replies": ["user_id", "body"],
    "question_follows": [],
    "question_likes": [],
}

# The seven declared foreign keys: (child table, column, parent table).
# replies.question_id carries no declared key and is not checked.
FOREIGN_KEYS = [
    ("questions", "user_id", "users"),
    ("replies", "user_id", "users"),
    ("question_follows", "user_id", "users"),
    ("question_likes", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("question_likes", "question_id", "questions"),
    ("replies", "parent_id", "replies"),
]


def columns(table: str) -> list[str]:
    return ALL_TABLES[table].fieldNames()
