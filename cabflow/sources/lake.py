"""Land trip data in the raw zone of a lake.

Layout: ``{lake}/raw/{service}/source_month=YYYY-MM/part-*.parquet``, one
dataset per service (``yellow``, ``green``, ``fhv``) in that service's fixed
schema.  ``source_month`` comes from the name of the delivering file, never
from the trip's own timestamps.

Writes use dynamic partition overwrite: a run replaces exactly the months it
writes and leaves every other month alone, so rerunning a month, or resuming
a backfill that stopped half-way, never duplicates rows.  Each task writes
its own files (no shuffle to one writer per month), so a month holding a third
of all rows is still written in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.functions import source_month
from cabflow.operators.conform import conform
from cabflow.sources.csv_lines import parse_lines

# Raw tables that feed each service, with the layout they are conformed to.
SERVICE_TABLES = {
    "yellow": ("yellow_trips", "yellow_trips_v2"),
    "green": ("green_trips",),
    "fhv": ("fhv_trips",),
}

MAX_RECORDS_PER_FILE = 5_000_000


def service_path(lake: str, service: str) -> str:
    return f"{lake.rstrip('/')}/raw/{service}"


def conform_service(tables: Iterable[DataFrame], service: str) -> DataFrame:
    """Conform each file group of a service to its schema and stack them, with ``source_month``."""
    schema = schemas.SERVICE_SCHEMAS[service]
    parts = [conform(t, schema, keep=["source_file"]) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("source_month", source_month("source_file")).drop("source_file")


def write_months(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``source_month``, replacing only the months present in it."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
       .partitionBy("source_month")
       .parquet(path))


def land_services(sources: Mapping[str, Iterable[DataFrame]], lake: str) -> None:
    """Conform and land every service's raw tables."""
    for service, tables in sources.items():
        write_months(conform_service(list(tables), service), service_path(lake, service))


def landed_months(spark: SparkSession, lake: str, service: str) -> set[str]:
    """Source months that have a folder in the landed dataset; a folder appears only once it is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(service_path(lake, service))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return {name.partition("=")[2] for name in names if name.startswith("source_month=")}


def land_missing(sources: Mapping[str, Iterable[DataFrame]], lake: str) -> None:
    """Land those months of every service that are not landed yet, so a stopped backfill goes on where it was."""
    for service, tables in sources.items():
        trips = conform_service(list(tables), service)
        landed = landed_months(trips.sparkSession, lake, service)
        months = {row[0] for row in trips.select("source_month").distinct().collect()}
        if months - landed:
            write_months(trips.where(~F.col("source_month").isin(*landed)) if landed else trips, service_path(lake, service))


def land_month(sources: Iterable[DataFrame], service: str, month: str, lake: str) -> None:
    """Land one service-month again from the raw rows whose file names it, replacing that partition only."""
    picked = [t.where(source_month("source_file") == F.lit(month)) for t in sources]
    # Written straight to the month's folder, so that a month without rows is replaced too.
    (conform_service(picked, service).drop("source_month").write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .parquet(f"{service_path(lake, service)}/source_month={month}"))


def read_landed(spark: SparkSession, lake: str, service: str) -> DataFrame:
    """The landed dataset of one service, with ``source_month`` from the folder names."""
    return spark.read.parquet(service_path(lake, service))


def landed_counts(spark: SparkSession, lake: str, services: Iterable[str]) -> DataFrame:
    """Rows per service and source month in the landed lake."""
    parts = []
    for s in services:
        d = read_landed(spark, lake, s)
        parts.append(d.groupBy("source_month").count().select(
            F.lit(s).alias("service"), F.col("source_month").cast("string"), F.col("count").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class NotCsvGzError(ValueError):
    """An input that is not a gzipped CSV file was given for conversion."""


def check_csv_names(lines: DataFrame, files: Iterable[str] | None = None) -> DataFrame:
    """Lines of the requested files, after refusing any name that is not ``*.csv.gz``.

    With explicit ``files`` the names are checked before any data is read;
    otherwise every file present in ``lines`` is checked with one distributed
    probe.
    """
    if files is not None:
        files = list(files)
        bad = [f for f in files if not f.endswith(".csv.gz")]
        if bad:
            raise NotCsvGzError(f"not a .csv.gz file: {', '.join(bad)}")
        return lines.where(F.col("file_name").isin(files))
    offender = lines.where(~F.col("file_name").endswith(".csv.gz")).select("file_name").limit(1).collect()
    if offender:
        raise NotCsvGzError(f"not a .csv.gz file: {offender[0][0]}")
    return lines


def _write_by_file(rows: DataFrame, requested: DataFrame, path: str) -> None:
    """Write ``rows`` into a folder per file, and empty the folders of requested files that have no rows now."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("file_name").parquet(path))
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path).select("file_name").distinct()
    stale = (stored.join(requested, "file_name", "left_semi")
             .join(rows.select("file_name").distinct(), "file_name", "left_anti"))
    for (name,) in stale.toLocalIterator():
        # Folder names hold these characters as their codes.
        folder = re.sub(r"""["#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", name)
        rows.drop("file_name").limit(0).write.mode("overwrite").parquet(f"{path}/file_name={folder}")


def csv_to_parquet(lines: DataFrame, out_root: str, files: Iterable[str] | None = None,
                   quarantine: str | None = None) -> str:
    """Convert gzipped CSV files (given as lines) to Parquet, one output folder per input file.

    Output: ``{out_root}/file_name=<name>/``; converting a file again replaces
    its folder, also when no valid line is left.  Invalid lines go to
    ``quarantine`` if given, also one folder per file.  ``files`` names the
    files to convert, by default all that have lines.
    """
    files = None if files is None else list(files)
    chosen = check_csv_names(lines, files)
    requested = (chosen.select("file_name").distinct() if files is None
                 else lines.sparkSession.createDataFrame([(f,) for f in files], "file_name string"))
    parsed = parse_lines(chosen)
    parsed.judged.persist()
    try:
        _write_by_file(parsed.records, requested, out_root)
        if quarantine:
            _write_by_file(parsed.rejects, requested, quarantine)
    finally:
        parsed.judged.unpersist()
    return out_root


def read_converted(spark: SparkSession, out_root: str) -> DataFrame:
    """Converted CSV records with the originating ``file_name`` and ``line_no``."""
    columns = ["file_name", "line_no"] + [f.name for f in schemas.YELLOW_CSV.fields]
    return spark.read.parquet(out_root).select(*columns)
