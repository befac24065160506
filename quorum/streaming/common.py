"""Shared pieces of the streaming jobs: running, versioned outputs, latest-per-key reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quorum.sources.tables import if_written

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replayed batch overwrites its own folder only."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_versions(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All versions written to ``path``, or None when there is none yet."""
    reader = spark.read.schema(f"{schema}, {BATCH} bigint") if schema else spark.read
    return if_written(lambda: reader.option("basePath", path).parquet(path))


def latest_per_key(versions: DataFrame, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest version of each key (largest batch_id), optionally up to a batch."""
    if upto is not None:
        versions = versions.filter(F.col(BATCH) <= upto)
    values = [c for c in versions.columns if c not in keys and c != BATCH]
    return (
        versions.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def latest_version(versions: DataFrame | None, before: int | None = None) -> DataFrame | None:
    """All rows of the newest batch folder (optionally the newest before a batch)."""
    if versions is None:
        return None
    if before is not None:
        versions = versions.filter(F.col(BATCH) < before)
    newest = versions.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return versions.limit(0).drop(BATCH)
    return versions.filter(F.col(BATCH) == newest).drop(BATCH)


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle`` run on each micro-batch.

    The default trigger processes everything available and stops; pass for
    example ``{"processingTime": "1 minute"}`` to keep running.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


class VersionWriter:
    """Writes one version of an output for each micro-batch and removes those it outgrew.

    A whole version holds all rows, the others only those that changed. When a micro-batch
    comes, the ones before it are finished for good, so nothing older than the newest whole
    version is needed again. Only versions that this run has written are removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.written: list[int] = []
        self.newest_whole: int | None = None

    def write(self, df: DataFrame, batch_id: int, whole: bool = True) -> None:
        while self.newest_whole is not None and self.written[0] < self.newest_whole:
            self._remove(self.written.pop(0))
        write_batch(df, self.path, batch_id)
        self.written.append(batch_id)
        if whole:
            self.newest_whole = batch_id

    def _remove(self, batch_id: int) -> None:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{BATCH}={batch_id}")
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
