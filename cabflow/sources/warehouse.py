"""Warehouse tables over the lake: external, managed, and date-partitioned.

* ``register_external`` names a Parquet folder without copying it, as a table
  whose list of files a session remembers: for folders that don't change.
* ``register_growing`` names a folder to which files are added: every read
  looks for its files again.
* ``replace_managed`` copies a query result into a managed table (create or
  replace); it refuses to replace a table its own query reads.
* ``load_overwrite`` replaces a table's contents from landed files.
* ``partition_by_date`` rewrites a trip table partitioned by a timestamp's
  calendar date, each partition's files sorted by a clustering column.
  ``read_time_range`` adds the implied date bounds to a timestamp range so
  that only the matching partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.plans.storage import store_table


def register_external(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Drop any earlier definition of ``name`` and register it over the Parquet files at ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def register_growing(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Register ``name`` over the Parquet files that ``location`` has at the time of each read.

    Replaces any earlier definition of the name.
    """
    spark.sql(f"DROP {'VIEW' if _is_view(spark, name) else 'TABLE'} IF EXISTS {name}")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM parquet.`{location}`")
    return spark.table(name)


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def replace_managed(spark: SparkSession, name: str, source: DataFrame) -> DataFrame:
    """Create or replace the managed table ``name`` with the rows of ``source``."""
    return store_table(source, name)


def load_overwrite(spark: SparkSession, name: str, path: str, base_path: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Replace the contents of table ``name`` with the files matching ``path``."""
    reader = spark.read.format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    return store_table(reader.load(path), name)


def date_layout(df: DataFrame, ts_col: str, date_col: str, cluster_col: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``date_col = to_date(ts_col)``, range-partitioned on (date,
    cluster column, timestamp) and sorted by date and cluster column within
    each task, ready to be written partitioned by date."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.withColumn(date_col, F.to_date(F.col(ts_col)))
              .repartitionByRange(n, F.col(date_col), F.col(cluster_col), F.col(ts_col))
              .sortWithinPartitions(date_col, cluster_col))


def write_date_partitioned(df: DataFrame, path: str, ts_col: str, date_col: str, cluster_col: str,
                           partitions: int | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, one folder per ``date_col`` (see ``date_layout``)."""
    date_layout(df, ts_col, date_col, cluster_col, partitions).write.mode("overwrite") \
        .partitionBy(date_col).parquet(path)


def register_date_partitioned(spark: SparkSession, name: str, path: str, date_col: str) -> DataFrame:
    """Register table ``name`` over date-partitioned Parquet files.

    The table is declared with its schema but no catalog partitions, so the
    date folders are discovered when it is read (no per-partition catalog
    entries to load) and filters on ``date_col`` still prune them.
    """
    schema = spark.read.parquet(path).schema
    return register_external(spark, name, path, schema)


def partition_by_date(
    df: DataFrame,
    name: str,
    ts_col: str,
    date_col: str,
    cluster_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Rewrite ``df`` as table ``name`` partitioned by ``date_col = to_date(ts_col)``.

    Rows are range-partitioned on (date, cluster column, timestamp), so a busy
    date is spread over several tasks instead of landing in one, and each
    task sorts its rows by date and cluster column before writing.  Every
    date partition therefore holds files ordered by the cluster column, which
    lets Parquet row-group statistics skip data on that column.
    """
    laid = date_layout(df, ts_col, date_col, cluster_col, partitions)
    return store_table(laid, name, partition_by=[date_col])


def read_date_folders(spark: SparkSession, path: str, date_col: str, lo: str, hi: str) -> DataFrame:
    """Rows of a dataset partitioned by ``date_col`` from the folders dated lo..hi only.

    The folder names come from one listing of the dataset's top folder, so a
    range query never lists or opens the other dates' folders.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{date_col}="
    folders = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and lo <= name[len(prefix):] <= hi:
            folders.append(status.getPath().toString())
    if not folders:
        any_folder = next(s.getPath().toString() for s in fs.listStatus(root)
                          if s.isDirectory() and s.getPath().getName().startswith(prefix))
        return spark.read.option("basePath", path).parquet(any_folder).limit(0)
    return spark.read.option("basePath", path).parquet(*folders)


def read_time_range(table: DataFrame, ts_col: str, date_col: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo 00:00:00 <= ts_col <= hi 00:00:00`` (dates meaning their midnight).

    The redundant date bounds let Spark prune the date partitions.
    """
    lo_ts = F.lit(lo).cast("date").cast("timestamp_ntz")
    hi_ts = F.lit(hi).cast("date").cast("timestamp_ntz")
    return table.where(
        F.col(date_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        & F.col(ts_col).between(lo_ts, hi_ts)
    )
