"""Where jobs keep checkpoints and the tables they write.

The cluster names a shared folder in ``spark.checkpoint.dir`` (when it does
not, a folder under the session's warehouse directory is used). Iterative
operators cut their lineage there with ``DataFrame.checkpoint()``, and the
registered jobs write their output tables beneath it unless a caller passes
its own paths. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(
        CHECKPOINT_CONF, None
    )
    if not configured:
        # The cluster's table location is shared by all executors as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and forget its plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_step(df: DataFrame) -> DataFrame:
    """Write ``df`` beneath the checkpoint folder and read it back; its partitions may change.

    For loops that join a result with itself: Spark then knows the real size of each step.
    A checkpoint keeps the size estimated for its plan, which such a loop squares every time.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` beneath the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/quorum-runs/{job}-{uuid.uuid4().hex[:12]}"
