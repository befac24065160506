"""Keyed lookups and filters over whole tables.

Each lookup takes its keys as a DataFrame (or a Python list, turned into a
one-column DataFrame) and restricts the table with a left semi join, so a
table row comes back at most once however many keys it matches, and a null
key matches nothing. Catalyst broadcasts the key side when its measured size
is under the broadcast threshold and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quorum.functions.exprs import all_of, bound_equals, typed_key

KeyInput = DataFrame | Sequence[int | None]


def key_frame(table: DataFrame, keys: KeyInput, column: str) -> DataFrame:
    """The keys as a one-column DataFrame named ``column`` of type bigint."""
    if isinstance(keys, DataFrame):
        first = keys.schema.fields[0]
        return keys.select(typed_key(first.name, first.dataType, LongType()).alias(column))
    schema = StructType([StructField(column, LongType(), True)])
    return table.sparkSession.createDataFrame([(k,) for k in keys], schema)


def restrict(table: DataFrame, column: str, keys: KeyInput) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals some key, each once, columns unchanged."""
    return table.join(key_frame(table, keys, column), column, "left_semi").select(*table.columns)


def find_by_id(table: DataFrame, ids: KeyInput) -> DataFrame:
    """Primary-key lookup: the rows whose id is in ``ids``.

    Ids are often taken from rows that refer to them, where some are repeated very often;
    they are reduced to distinct ones first, so that each task shuffles such an id once.
    """
    return restrict(table, "id", key_frame(table, ids, "id").distinct())


def where_equals(table: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows where every ``column = value`` holds; values are data, never SQL text.

    ``None`` means the column is null, no conditions keeps every row, and a
    value of the wrong kind for its column matches nothing.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    unknown = [c for c in conditions if c not in types]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    tests = [bound_equals(c, types[c], v) for c, v in conditions.items()]
    return table.filter(all_of(tests))


def where_expr(table: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a trusted Spark SQL boolean expression is true.

    The text is code from a trusted caller, evaluated with ANSI semantics:
    text comparison is case-sensitive, ``/`` divides to a fraction, and an
    expression that cannot be evaluated raises instead of matching nothing.
    """
    return table.filter(F.expr(predicate))


def find_by_columns(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows equal to some key row on every key column; each row at most once.

    A null in a key row matches nothing, not even a null in the table.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    cols = list(keys.columns)
    unknown = [c for c in cols if c not in types]
    if not cols or unknown:
        raise ValueError(f"key columns must be columns of the table: {cols}")
    given = {f.name: f.dataType for f in keys.schema.fields}
    typed = keys.select(*[typed_key(c, given[c], types[c]).alias(c) for c in cols])
    return table.join(typed, cols, "left_semi").select(*table.columns)


def user_by_name(users: DataFrame) -> DataFrame:
    """Each exact (fname, lname) pair with the lowest id holding it.

    Names compare byte for byte. A pair shared by many users is combined in
    the map-side partial aggregate, so a popular name never gathers in one task.
    """
    return users.groupBy("fname", "lname").agg(F.min("id").alias("id"))


def resolve_names(users: DataFrame, names: DataFrame) -> DataFrame:
    """For each requested (fname, lname) present in users, the lowest id holding it."""
    wanted = names.select("fname", "lname").dropDuplicates()
    return user_by_name(users.join(wanted, ["fname", "lname"], "left_semi"))


def shared_names(users: DataFrame) -> DataFrame:
    """Name pairs held by two or more users, where a name lookup is ambiguous."""
    return (
        users.groupBy("fname", "lname")
        .agg(F.count(F.lit(1)).alias("num_users"), F.min("id").alias("min_id"))
        .filter(F.col("num_users") >= 2)
    )


def questions_by_author(questions: DataFrame, user_ids: KeyInput) -> DataFrame:
    return restrict(questions, "user_id", user_ids)


def replies_by_author(replies: DataFrame, user_ids: KeyInput) -> DataFrame:
    return restrict(replies, "user_id", user_ids)


def replies_by_question(replies: DataFrame, question_ids: KeyInput) -> DataFrame:
    """Every reply on the questions, at any nesting depth (a reply names its question)."""
    return restrict(replies, "question_id", question_ids)


def child_replies(replies: DataFrame, reply_ids: KeyInput) -> DataFrame:
    """Direct children only: replies whose parent is one of ``reply_ids``."""
    return restrict(replies, "parent_id", reply_ids)


def posts_by_name(
    users: DataFrame, questions: DataFrame, replies: DataFrame, names: DataFrame
) -> DataFrame:
    """Everything written by the user each name resolves to (lowest id with that exact name).

    One row per question (``kind`` 'question') and per reply (``kind``
    'reply') of a resolved user: user_id, kind, id, question_id, text.
    """
    found = resolve_names(users, names).select(F.col("id").alias("user_id"))
    asked = questions.join(found, "user_id", "left_semi").select(
        "user_id",
        F.lit("question").alias("kind"),
        "id",
        F.col("id").alias("question_id"),
        F.col("body").alias("text"),
    )
    answered = replies.join(found, "user_id", "left_semi").select(
        "user_id",
        F.lit("reply").alias("kind"),
        "id",
        "question_id",
        F.col("body").alias("text"),
    )
    return asked.unionByName(answered)
