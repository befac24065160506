"""Table readers.

Each table is one Parquet file or folder named ``<table>.parquet`` under a
tables folder. Tables are always read under their declared schema, never
inferred, so a column written with another type fails loudly at read time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quorum.schema import ALL_TABLES


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.schema(ALL_TABLES[table]).parquet(table_path(tables_dir, table))


def read_tables(spark: SparkSession, tables_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in tables]


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A file source needs a folder or a glob; a single file becomes a glob matching it."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isFile():
        head, tail = path[:-1], path[-1]
        return f"{head}[{tail}]"
    return path


def stream_table(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``path`` (a folder of Parquet files that keeps growing) as a stream of ``table`` rows."""
    reader = spark.readStream.schema(ALL_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(spark, path))
