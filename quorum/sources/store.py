"""A snapshot store: every write of a table goes to a new folder.

Tables are immutable Parquet folders. Writing a new version of a table never
touches the folder being read; once the new folder is complete, a row naming
it is appended to the store's manifest (itself a Parquet table). Rows are
numbered, and readers take the highest number: a half-written version is never
visible, and no clock decides which version is the newest. The manifest also records finished
steps of multi-step jobs, so a restarted job can skip them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quorum.sources.tables import if_written

_MANIFEST = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("name", StringType(), False),
        StructField("path", StringType(), True),
        StructField("version", LongType(), False),
    ]
)


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _record(self, kind: str, name: str, path: str | None) -> None:
        self._record_many([(kind, name, path)])

    def _record_many(self, entries: list[tuple[str, str, str | None]]) -> None:
        """Append manifest rows in one small write; readers see all of them or none."""
        manifest = self._manifest()
        last = manifest.agg(F.max("version")).first()[0] if manifest is not None else None
        rows = [(kind, name, path, (last or 0) + 1) for kind, name, path in entries]
        # Each record is its own folder, so concurrent writers never share a
        # temporary output folder.
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self.manifest_path}/{uuid.uuid4().hex}")

    def _manifest(self) -> DataFrame | None:
        return if_written(lambda: self.spark.read.schema(_MANIFEST).parquet(f"{self.manifest_path}/*"))

    def _latest(self, kind: str, name: str):
        manifest = self._manifest()
        if manifest is None:
            return None
        rows = (
            manifest.filter((F.col("kind") == kind) & (F.col("name") == name))
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        publish: bool = True,
    ) -> str:
        """Write ``df`` as a new version of ``table``; returns its folder.

        With ``publish=False`` the version stays invisible until passed to
        ``publish``, which makes several tables visible together.
        """
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if publish:
            self._record("table", table, path)
        return path

    def publish(self, versions: dict[str, str]) -> None:
        """Make written versions visible at once: table name to folder."""
        if versions:
            self._record_many([("table", t, p) for t, p in versions.items()])

    def write_split(self, df: DataFrame, table: str, reason: str = "reason") -> dict[str, str]:
        """Write ``df`` once, as a version of ``table`` and one of ``<table>_quarantine``.

        Rows without a ``reason`` are the table's; they are stored under its own
        columns only. Returns the folders of both by name, ready to be published.
        """
        path = f"{self.root}/_split/{uuid.uuid4().hex}"
        split = df.withColumn("status", F.when(F.col(reason).isNull(), "loaded").otherwise("rejected"))
        split.write.mode("errorifexists").partitionBy("status", reason).parquet(path)
        # Spark's name for the folder of rows whose partition column is null.
        parts = {table: f"{path}/status=loaded/{reason}=__HIVE_DEFAULT_PARTITION__", f"{table}_quarantine": f"{path}/status=rejected"}
        found = {name: part for name, part in parts.items() if if_written(lambda: self.spark.read.schema(df.schema).parquet(part)) is not None}
        empty = {table: df.drop(reason), f"{table}_quarantine": df}
        return {name: found.get(name) or self.write(name, empty[name].limit(0), publish=False) for name in parts}

    def latest_path(self, table: str) -> str | None:
        row = self._latest("table", table)
        return row["path"] if row else None

    def read(self, table: str, schema: StructType) -> DataFrame:
        path = self.latest_path(table)
        if path is None:
            raise FileNotFoundError(f"no published version of {table} under {self.root}")
        return self.spark.read.schema(schema).parquet(path)

    def mark_done(self, step: str) -> None:
        self._record("step", step, None)

    def is_done(self, step: str) -> bool:
        return self._latest("step", step) is not None
