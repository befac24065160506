"""Applying batches of record saves to a table, as if made one at a time.

A save with a null id inserts a record; a save with an id overwrites every
value column of that record. Saves act in ascending ``seq``. Rows with one
``seq`` are one save delivered more than once. The batch result is:

* failed saves (a required value is null) change nothing and are
  quarantined with the reason; so are updates naming an id the table did
  not hold before the batch;
* of the successful updates to one id, the largest seq wins (a grouped max
  of (seq, values), combined map-side so a much-saved id stays cheap);
* successful inserts get consecutive ids in seq order starting after the
  largest id before the batch (see ``number_in_order``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quorum.functions.exprs import rank_top_within
from quorum.functions.numbering import number_in_order
from quorum.session import cut_lineage

# Value columns and which of them a save must fill, per table.
SAVE_RULES = {
    "users": (["fname", "lname"], ["fname", "lname"]),
    "questions": (["title", "body", "user_id"], ["title", "body"]),
    "replies": (["parent_id", "question_id", "user_id", "body"], ["user_id", "body"]),
}


@dataclass
class SaveResult:
    table: DataFrame
    """The whole table after the batch: id, then the value columns."""
    inserted: DataFrame
    """(seq, id) for every successful insert."""
    quarantine: DataFrame
    """Failed saves as received (one row per save), with a ``reason``."""
    updated: DataFrame
    """The new rows of all ids that an update wrote."""


def _reason(required: list[str]) -> Column:
    missing = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required]
    return F.concat_ws(", ", *missing)


def max_id(table: DataFrame) -> int:
    """Largest id in the table, 0 when empty (one scalar brought to the driver)."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def _sort_saves(known: DataFrame, saves: DataFrame, table_name: str):
    """Split saves into (updates of known ids, inserts, quarantined failures).

    Replays are counted once; an update naming an id outside ``known`` fails
    with the reason "unknown id".
    """
    values, required = SAVE_RULES[table_name]
    tagged = saves.dropDuplicates(["seq"]).withColumn("reason", _reason(required))
    failed = tagged.filter(F.col("reason") != "")
    ok = tagged.filter(F.col("reason") == "").drop("reason")
    updates = ok.filter(F.col("id").isNotNull())
    unknown = updates.join(known, "id", "left_anti").withColumn("reason", F.lit("unknown id"))
    known_updates = updates.join(known, "id", "left_semi").select("id", "seq", *values)
    inserts = ok.filter(F.col("id").isNull()).drop("id")
    return known_updates, inserts, failed.unionByName(unknown.select(*tagged.columns))


def _winners(updates: DataFrame, values: list[str]) -> DataFrame:
    """The largest-seq update of each id: id, seq, values (map-side combined)."""
    return (
        updates.groupBy("id")
        .agg(F.max(F.struct("seq", *values)).alias("w"))
        .select("id", *[F.col(f"w.{c}").alias(c) for c in ["seq", *values]])
    )


def _assemble(table: DataFrame, winners: DataFrame, numbered: DataFrame, values: list[str]) -> DataFrame:
    """The table with the winning updates written over their rows and the inserts appended.

    ``winners`` should be materialised, as it is read twice.
    """
    cols = ["id", *values]
    return (
        table.select(*cols).join(winners.select("id"), "id", "left_anti")
        .unionByName(winners.select(*cols))
        .unionByName(numbered.select(*cols))
    )


def apply_saves(table: DataFrame, saves: DataFrame, table_name: str) -> SaveResult:
    values, _ = SAVE_RULES[table_name]
    updates, inserts, quarantine = _sort_saves(table.select("id"), saves, table_name)
    numbered = number_in_order(inserts, [F.col("seq").asc()], "id", start=max_id(table) + 1)
    winners = cut_lineage(_winners(updates, values))
    new_table = _assemble(table, winners, numbered, values)
    return SaveResult(new_table, numbered.select("seq", "id"), quarantine, winners.select("id", *values))


def record_versions(table: DataFrame, saves: DataFrame, table_name: str) -> DataFrame:
    """Every version that each record has had through a batch of saves.

    The stored row is version 1 and has no from_seq; an insert is version 1 of its new
    record; every later save that takes effect makes the next version, with its seq as
    from_seq. to_seq is the from_seq of the next version, null for the current one.
    """
    values, _ = SAVE_RULES[table_name]
    updates, inserts, _ = _sort_saves(table.select("id"), saves, table_name)
    numbered = number_in_order(inserts, [F.col("seq").asc()], "id", start=max_id(table) + 1)
    stored = table.select("id", F.lit(None).cast("long").alias("seq"), *values)
    cols = ["id", "seq", *values]
    made = stored.unionByName(updates.select(cols)).unionByName(numbered.select(cols)).withColumnRenamed("seq", "from_seq")
    # Ids and seqs are numbered alone, over all tasks: one record may have very many versions.
    ranked = rank_top_within(made.select("id", "from_seq"), "id", -1, [F.col("from_seq").asc_nulls_first()])
    ranked = cut_lineage(ranked.withColumnRenamed("rank", "version"))
    following = ranked.select("id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    spans = ranked.join(following, ["id", "version"], "left").withColumn("_from", F.coalesce("from_seq", F.lit(-(2**63))))
    made = made.withColumn("_from", F.coalesce("from_seq", F.lit(-(2**63)))).drop("from_seq")
    return spans.join(made, ["id", "_from"]).select("id", "version", "from_seq", "to_seq", *values)


def as_of(versions: DataFrame, seq: int | None) -> DataFrame:
    """The table as it stood after save ``seq``, from ``record_versions``; before all saves if null."""
    begun, ended = F.col("from_seq").isNull(), F.col("to_seq").isNotNull()
    if seq is None:
        current = begun
    else:
        current = (begun | (F.col("from_seq") <= seq)) & ~(ended & (F.col("to_seq") <= seq))
    return versions.filter(current).drop("version", "from_seq", "to_seq")


def inserted_ids(table: DataFrame, saves: DataFrame, table_name: str) -> DataFrame:
    """(seq, id) for every successful insert of a batch, without applying its updates."""
    _, required = SAVE_RULES[table_name]
    inserts = saves.select("seq", "id", *required).filter("id is null").dropna(subset=required).dropDuplicates(["seq"])
    return number_in_order(inserts.select("seq"), [F.col("seq").asc()], "id", start=max_id(table) + 1).select("seq", "id")


@dataclass
class SaveState:
    """What the saves received so far have established over a fixed base table.

    Its size is bounded by the table (one row per updated id, one per
    insert) plus the failures, not by the number of saves received, so
    folding in one more batch costs the same however long the stream runs.
    """

    updates: DataFrame
    """id, seq, values: the winning update of each id of the base table."""
    inserts: DataFrame
    """seq, values, id: every successful insert with its id."""
    quarantine: DataFrame
    """Failed saves as received, one row per save, with a ``reason``."""


def empty_save_state(spark, saves_schema: StructType, table_name: str) -> SaveState:
    values, _ = SAVE_RULES[table_name]
    saves = spark.createDataFrame([], saves_schema)
    return SaveState(
        saves.select("id", "seq", *values),
        saves.select("seq", *values, "id"),
        saves.withColumn("reason", F.lit(None).cast("string")),
    )


def fold_saves(
    base: DataFrame, state: SaveState, saves: DataFrame, table_name: str, start: int
) -> tuple[SaveState, DataFrame]:
    """Fold a batch of saves into ``state``; returns the new state and table.

    The result equals ``apply_saves`` of ``base`` and every save folded in so
    far, whatever order the batches came in. Saves with one seq are one save
    delivered more than once, so a save already folded in is recognised by
    its seq. Update winners merge by the same max as in a batch. Inserts
    keep their ids below the smallest seq among the new inserts; only the
    inserts from that seq on are renumbered, starting after the ids kept, so
    saves arriving in seq order number only themselves. ``start`` is one
    more than the largest id of ``base``.
    """
    values, _ = SAVE_RULES[table_name]
    updates, inserts, failed = _sort_saves(base.select("id"), saves, table_name)

    winners = cut_lineage(_winners(state.updates.unionByName(updates), values))
    quarantine = state.quarantine.unionByName(
        failed.join(state.quarantine.select("seq"), "seq", "left_anti")
    )

    fresh = cut_lineage(
        inserts.select("seq", *values).join(state.inserts.select("seq"), "seq", "left_anti")
    )
    lowest = fresh.agg(F.min("seq")).first()[0]
    if lowest is None:
        numbered = state.inserts
    else:
        kept = state.inserts.filter(F.col("seq") < lowest)
        moved = state.inserts.filter(F.col("seq") >= lowest).drop("id").unionByName(fresh)
        renumbered = number_in_order(
            moved, [F.col("seq").asc()], "id", start=start + kept.count()
        )
        numbered = kept.unionByName(renumbered.select(*kept.columns))
    new_state = SaveState(winners, numbered, quarantine)
    return new_state, _assemble(base, winners, numbered, values)


@dataclass
class BulkLoad:
    table: DataFrame | None
    """The table with the new rows appended, or None when the load is rejected."""
    summary: DataFrame
    """One row: num_source, num_appended, rejected, first_id, last_id."""


def bulk_load(table: DataFrame, saves: DataFrame, table_name: str) -> BulkLoad:
    """Append every insert of a save batch in one all-or-nothing load.

    The source is the batch's saves with a null id, replays counted once.
    If any source row lacks a required value, nothing is appended;
    otherwise ids follow seq order after the table's largest id.
    """
    values, required = SAVE_RULES[table_name]
    source = saves.filter(F.col("id").isNull()).drop("id").dropDuplicates(["seq"])
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    stats = source.agg(
        F.count(F.lit(1)).alias("num_source"), F.count_if(bad).alias("num_bad")
    ).first()
    num_source, num_bad = int(stats["num_source"]), int(stats["num_bad"])
    spark = table.sparkSession
    schema = "num_source bigint, num_appended bigint, rejected boolean, first_id bigint, last_id bigint"
    if num_bad > 0:
        return BulkLoad(None, spark.createDataFrame([(num_source, 0, True, None, None)], schema))
    start = max_id(table) + 1
    numbered = number_in_order(source, [F.col("seq").asc()], "id", start=start)
    cols = ["id", *values]
    new_table = table.select(*cols).unionByName(numbered.select(*cols))
    first, last = (start, start + num_source - 1) if num_source else (None, None)
    return BulkLoad(
        new_table, spark.createDataFrame([(num_source, num_source, False, first, last)], schema)
    )
