"""Store a model as a view or a managed table.

A table is replaced, never appended to.  Replacing a table that the new
contents are computed from would read files while they are overwritten, so
that case is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder holding a catalog table's files, if it has one."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1].rstrip("/")
    return None


def _normal(path: str) -> str:
    """A path without a local-file scheme and with single leading slash, for comparison."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def _reads_table(df: DataFrame, table: str) -> bool:
    location = table_location(df.sparkSession, table)
    if not location:
        return False
    location = _normal(location)
    return any(_normal(f) == location or _normal(f).startswith(location + "/") for f in df.inputFiles())


def store_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the managed table ``table`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and _reads_table(df, table):
        raise ValueError(f"{table} cannot be replaced by a query that reads it")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


def store_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the catalog database ``name`` if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")
