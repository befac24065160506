"""Integrity checks for the declared rules that Parquet does not enforce.

Required columns and unique ids reject a write; the seven foreign keys are
reported only, as the forum never enforced them. Each check reads a table
once: null counts for all required columns come from one aggregate pass,
repeated ids from one grouped count, and dangling references from a left
anti join against the referenced ids.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.functions.joins import left_join_known
from quorum.schema import FOREIGN_KEYS, FORUM_TABLES, REQUIRED_COLUMNS
from quorum.sources.store import SnapshotStore


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_columns(table: str) -> list[str]:
    return ["id", *REQUIRED_COLUMNS[table]]


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, num_nulls) for every required column, zeros included."""
    frames = []
    for name in FORUM_TABLES:
        cols = required_columns(name)
        counted = tables[name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            counted.unpivot([], cols, "column_name", "num_nulls").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("num_nulls").cast("long").alias("num_nulls"),
            )
        )
    return _union(frames)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required columns holding at least one null, with their null counts."""
    return null_counts(tables).filter(F.col("num_nulls") > 0)


def repeated_ids(table: DataFrame) -> DataFrame:
    """(id, num_rows) for non-null ids held by more than one row."""
    return (
        table.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .filter(F.col("num_rows") > 1)
    )


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ids held by more than one row, per table; null ids belong to the null check."""
    return _union(
        [
            repeated_ids(tables[name]).select(
                F.lit(name).alias("table_name"), "id", "num_rows"
            )
            for name in FORUM_TABLES
        ]
    )


def missing_ids(tables: Mapping[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """Distinct non-null values of ``column`` that are no id of ``parent``.

    They are shuffled once more, as they are mostly few: Spark then learns their number
    before it joins them with anything, and need not sort the other side for that join.
    """
    named = tables[child].filter(F.col(column).isNotNull()).select(column).distinct()
    missing = named.join(tables[parent].select(F.col("id").alias(column)), column, "left_anti")
    return missing.repartition(F.xxhash64(column))


def dangling(tables: Mapping[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` matches no id of ``parent``."""
    return tables[child].join(missing_ids(tables, child, column, parent), column)


class InvalidRows(ValueError):
    """A write was refused because some of its rows break a rule of the table."""


def require_valid(rows: DataFrame, name: str) -> None:
    """Raise ``InvalidRows`` if a required value of table ``name`` is null or an id is repeated."""
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required_columns(name)]).first().asDict()
    found = [f"{n} rows without {c}" for c, n in nulls.items() if n]
    repeated = repeated_ids(rows).count()
    if repeated:
        found.append(f"{repeated} repeated ids")
    if found:
        raise InvalidRows(f"{name}: {', '.join(found)}")


def publish_valid(store: SnapshotStore, versions: Mapping[str, str]) -> None:
    """Publish written tables together, or raise ``InvalidRows`` and publish none.

    The forum tables among them are checked as stored.
    """
    for name, path in versions.items():
        if name in FORUM_TABLES:
            require_valid(store.spark.read.schema(FORUM_TABLES[name]).parquet(path), name)
    store.publish(dict(versions))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row whose declared reference points at no existing row; report only."""
    return _union(
        [
            dangling(tables, child, column, parent).select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                "id",
                F.col(column).alias("missing_id"),
            )
            for child, column, parent in FOREIGN_KEYS
        ]
    )


def rules() -> list[tuple[str, str, str]]:
    """The 18 declared rules as (check, table_name, column_name)."""
    out = [("not_null", t, c) for t in FORUM_TABLES for c in REQUIRED_COLUMNS[t]]
    out += [("primary_key", t, "id") for t in FORUM_TABLES]
    out += [("foreign_key", child, column) for child, column, _ in FOREIGN_KEYS]
    return out


def flag_violations(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Every row of one table that breaks a rule, once per rule it breaks.

    Repeated ids and the ids that each reference misses are found first and
    joined on as flags; both are few. The broken rules of each row are gathered
    in an array, and the array is exploded. Adds ``check`` and ``column_name``.
    """
    t = tables[name]
    flagged = t.join(repeated_ids(t).select("id", F.lit(True).alias("_dup_id")), "id", "left")
    tests = [
        (("not_null", c), F.col(c).isNull()) for c in REQUIRED_COLUMNS[name]
    ]
    tests.append((("primary_key", "id"), F.col("id").isNull() | F.col("_dup_id").isNotNull()))
    for child, column, parent in FOREIGN_KEYS:
        if child != name:
            continue
        flag = f"_no_{column}"
        missing = missing_ids(tables, child, column, parent).withColumn(flag, F.lit(True))
        flagged = left_join_known(flagged, missing, column)
        tests.append((("foreign_key", column), F.col(flag).isNotNull()))
    broken = F.array(
        *[
            F.when(cond, F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name")))
            for (check, col), cond in tests
        ]
    )
    return (
        flagged.withColumn("_rule", F.explode(F.filter(broken, lambda r: r.isNotNull())))
        .select(*t.columns, "_rule.check", "_rule.column_name")
    )


def report_from_violations(spark, violations: Mapping[str, DataFrame]) -> DataFrame:
    """Count flagged rows per rule; every one of the 18 rules gets a row, zeros included."""
    counts = _union(
        [
            v.groupBy("check", "column_name")
            .agg(F.count(F.lit(1)).alias("num_violations"))
            .withColumn("table_name", F.lit(name))
            for name, v in violations.items()
        ]
    )
    all_rules = spark.createDataFrame(rules(), "check string, table_name string, column_name string")
    return all_rules.join(counts, ["check", "table_name", "column_name"], "left").select(
        "check",
        "table_name",
        "column_name",
        F.coalesce(F.col("num_violations"), F.lit(0)).cast("long").alias("num_violations"),
    )


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared rule (18 in all) with its violation count, zeros included.

    A primary-key violation is a row whose id is null or held by more than
    one row.
    """
    spark = next(iter(tables.values())).sparkSession
    return report_from_violations(
        spark, {name: flag_violations(tables, name) for name in FORUM_TABLES}
    )
