"""Exact de-duplication as a stateful stream.

The state of the stream holds, for every distinct text ever seen, its SHA-256
digest, the row that stays and where that row was read. It lives on disk (in
RocksDB, with snapshots in the checkpoint folder) and never expires, so a copy
is recognised however late it arrives. Whenever a digest is hit, the bytes of
both texts are compared before a row is dropped.

Everything runs on built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorum.llm.rows import choose_rows
from quorum.session import new_run_dir

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Else each of the many small stores reserves megabytes that it never fills.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def digest_state(arrivals: DataFrame) -> DataFrame:
    """Fold a stream of (digest, doc_id, row_no, locator) into one row for each digest.

    The row with the largest ``doc_id`` stays (the later one of equal ids).
    """
    return arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row_no", "locator")).alias("keeper"),
        F.count(F.lit(1)).alias("group_size"),
    )


def run_dedup_stream(spark: SparkSession, arrivals_path: str, schema, out: str) -> DataFrame:
    """Bring the state up to date with all files in ``arrivals_path``.

    Progress and state lie beneath ``out``: after a stop, or when more files
    have arrived, the next call goes on from there. Each micro-batch writes
    the digests that it changed; counts only grow and the keeper only moves
    up, so the largest value is the newest, also after a repeated batch.
    """

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/changes/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (
            digest_state(spark.readStream.schema(schema).parquet(arrivals_path))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
            .awaitTermination()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    changes = spark.read.schema(
        "digest binary, keeper struct<doc_id: long, row_no: long, locator: string>, group_size long, batch int"
    ).parquet(f"{out}/changes")
    return changes.groupBy("digest").agg(
        F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
    )


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document, telling which of its equal texts stays.

    Columns: doc_id, row_no (numbers the input rows), keep_id, group_size,
    kept, text_sha256. Texts are equal when their bytes are; null counts as
    empty. The largest ``doc_id`` stays, a null id loses to any other, and of
    rows that share an id one stays. Should different texts ever share a digest,
    all of them stay. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "exact-dedup")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    docs.select(
        F.unhex(F.sha2(body, 256)).alias("digest"),
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row_no"),
        F.input_file_name().alias("locator"),
    ).write.parquet(f"{work}/arrivals")
    arrivals = spark.read.parquet(f"{work}/arrivals")
    state = run_dedup_stream(spark, f"{work}/arrivals", arrivals.schema, work)
    found = arrivals.drop("locator").join(state, "digest", "left")
    keep_id, keep_row = F.col("keeper.doc_id"), F.col("keeper.row_no")

    # Compare the bytes of all texts behind a digest: they are equal when the
    # smallest is the largest. Each task reduces its copies first, so a large
    # group sends one text from each task.
    differing = (
        docs.select(F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("body"))
        .groupBy("digest")
        .agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .filter("low <> high")
        .select("digest", F.lit(True).alias("differs"))
    )
    own = F.col("differs").isNotNull()
    return found.join(differing, "digest", "left").select(
        "doc_id",
        "row_no",
        F.when(own, F.col("doc_id")).otherwise(keep_id).alias("keep_id"),
        F.when(own, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
        (own | (F.col("row_no") == keep_row)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without all but one of each group of equal texts, with all their columns, whatever they are called."""
    kept = find_copies(docs, doc_id, text).filter("kept").select("doc_id", F.col("text_sha256").alias("key"))
    return choose_rows(docs, doc_id, F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256), kept, once=True)
