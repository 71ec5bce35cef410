"""Streaming file sources over raw trip tables.

A raw table is either a folder of Parquet files, a glob of files, or a
single Parquet file.  A folder or glob is read as is; new files that appear
are picked up by later micro-batches.  A single file is read through a
one-file glob, so that the stream sees exactly that file.

Micro-batches are cut by size, not by number of files: every batch runs a task per
partition of the state, however little it reads, so many small files share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


BATCH_BYTES = 1024 * 1024 * 1024


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path`` with a fixed schema.

    A micro-batch takes new files up to ``max_bytes_per_trigger``, and at least one.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if any(ch in path for ch in "*?[{"):
        return reader.parquet(path)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A one-character class turns the name into a glob matching only this file.
    return reader.option("basePath", parent).parquet(f"{parent}/[{name[0]}]{name[1:]}")
