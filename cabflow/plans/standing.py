"""A standing warehouse: landed trips, trip tables and reports that take in one delivery after another.

The warehouse is a folder that later sessions find again.  Every table in it consists of
parts, one folder per service and pickup month (landed trips: per delivered month and pickup
month).  A delivery

1. lands the files of its months, apart from what is stored,
2. finds the pickup months in which these files have trips; late rows and clock errors reach
   beyond the delivered month,
3. builds those months of the trip tables again, from the landed rows of exactly those pickup
   months, whichever delivery brought them,
4. builds the reports again, from the months that they cover,
5. makes all of it current at once, by creating one file that names the new list of parts.

Until the last step readers see the warehouse as it was, so a delivery that stops midway
leaves nothing half done, and delivering a month again replaces what it brought before.  Parts
that are no longer current stay on disk for readers that still use them; whoever runs the
warehouse removes them.  Only one delivery may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import month_label
from cabflow.plans import models, reports
from cabflow.plans.materialize import _fs
from cabflow.session import use_utc
from cabflow.sources import lake

PICKUP_COLUMNS = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
TRIP_TABLES = {"yellow": "fact_trips", "green": "fact_trips", "fhv": "dim_fhv_trips"}
LABELS = {"yellow": "Yellow", "green": "Green", "fhv": "FHV"}

# A part is known by its table and by a key: "service/pickup month", for landed trips
# "delivered month/pickup month", and "" for a report.  It maps to its folder in the warehouse.
Parts = dict[tuple[str, str], str]


def current_parts(spark: SparkSession, root: str) -> Parts:
    """The parts that make up the warehouse now; none for a new one."""
    fs, folder = _fs(spark, f"{root}/versions")
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
    if not names:
        return {}
    rows = spark.read.parquet(f"{root}/parts/{names[-1]}").collect()
    return {(row["table"], row["key"]): row["folder"] for row in rows}


def make_current(spark: SparkSession, root: str, parts: Parts) -> None:
    """Let the warehouse consist of ``parts`` from now on."""
    fs, folder = _fs(spark, f"{root}/versions")
    number = len(fs.listStatus(folder)) if fs.exists(folder) else 0
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    (spark.createDataFrame([(*part, path) for part, path in parts.items()], "table string, key string, folder string")
     .coalesce(1).write.parquet(f"{root}/parts/{name}"))
    _fs(spark, root)[0].createNewFile(_fs(spark, f"{root}/versions/{name}")[1])


def _read(spark: SparkSession, root: str, folders: Iterable[str], schema: T.StructType) -> DataFrame:
    paths = [f"{root}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(df: DataFrame, root: str, table: str, levels: list[str]) -> Parts:
    """Write a folder per value of ``levels`` below a new folder of the table; the parts written."""
    folder = f"{table}/{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*levels).option("maxRecordsPerFile", lake.MAX_RECORDS_PER_FILE).parquet(f"{root}/{folder}")
    found = [folder]
    for _ in levels:
        found = [f"{above}/{status.getPath().getName()}" for above in found
                 for status in _list(df.sparkSession, f"{root}/{above}") if "=" in status.getPath().getName()]
    return {(table, "/".join(level.split("=", 1)[1] for level in path.split("/")[2:])): path for path in found}


def _list(spark: SparkSession, path: str):
    fs, folder = _fs(spark, path)
    return fs.listStatus(folder)


def _landed(spark: SparkSession, root: str, parts: Parts, service: str, wanted: Callable[[str, str], bool]) -> DataFrame:
    """Landed trips of the parts whose delivered month and pickup month are wanted."""
    folders = [path for (table, key), path in parts.items() if table == f"landed_{service}" and wanted(*key.split("/"))]
    return _read(spark, root, folders, schemas.SERVICE_SCHEMAS[service])


def _trip_tables(spark: SparkSession, root: str, parts: Parts, zones: DataFrame,
                 wanted: Callable[[str, str, str], bool]) -> dict[str, DataFrame]:
    """``fact_trips`` and ``dim_fhv_trips`` from the landed parts that are wanted by service, delivery and pickup month."""
    yellow, green, fhv = (_landed(spark, root, parts, s, lambda *months, s=s: wanted(s, *months)) for s in ("yellow", "green", "fhv"))
    dim = models.dim_zones(zones)
    return {"fact_trips": models.fact_trips(models.stage_green(green), models.stage_yellow(yellow), dim),
            "dim_fhv_trips": models.dim_fhv_trips(models.stage_fhv(fhv), dim)}


def _by_month(table: str, trips: DataFrame) -> DataFrame:
    """Trips with the two columns that name their part."""
    service = F.col("service_type") if table == "fact_trips" else F.lit(LABELS["fhv"])
    return trips.withColumn("service", service).withColumn("pickup_month", month_label("pickup_datetime"))


def _months_with_trips(tables: Mapping[str, DataFrame]) -> set[tuple[str, str]]:
    """(table, "service/pickup month") for every month in which ``tables`` have a trip."""
    return {(name, f"{row.service}/{row.pickup_month}") for name, trips in tables.items()
            for row in _by_month(name, trips).select("service", "pickup_month").distinct().collect()}


def read(spark: SparkSession, root: str, table: str, first: str = "", last: str = "~") -> DataFrame:
    """A table of the warehouse; of a trip table only the pickup months from ``first`` to ``last`` (YYYY-MM)."""
    parts = current_parts(spark, root)
    folders = [path for (name, key), path in parts.items() if name == table and (not key or first <= key.split("/")[1] <= last)]
    return spark.read.parquet(*[f"{root}/{folder}" for folder in folders])


def _reports(read_trips: Callable[[str, str, str], DataFrame]) -> dict[str, DataFrame]:
    covered = read_trips("fact_trips", "2019-01", "2020-12")
    return {"quarterly_revenue": reports.quarterly_revenue(covered),
            "monthly_fare_percentiles": reports.monthly_fare_percentiles(covered),
            "fhv_traveltime_p90": reports.fhv_traveltime_p90(read_trips("dim_fhv_trips", "2019-11", "2019-11"))}


def deliver(spark: SparkSession, root: str, files: Mapping[str, Iterable[DataFrame]], zones: DataFrame,
            months: Iterable[str]) -> set[tuple[str, str]]:
    """Take the delivered files of ``months`` (YYYY-MM) into the warehouse at ``root``.

    ``files`` has the raw trips of each service (yellow, green, fhv) with their ``source_file``;
    rows from files of other months are left out.  A month that was delivered before is replaced,
    also by a delivery without rows.  Returns the months of the trip tables in which these files
    alone have trips, as (table, "service/pickup month"); only they are written anew, and those
    in which a replaced delivery had trips.
    """
    use_utc(spark)
    root, months = root.rstrip("/"), set(months)
    before = current_parts(spark, root)
    parts = {part: path for part, path in before.items()
             if not (part[0].startswith("landed_") and part[1].split("/")[0] in months)}
    for service, tables in files.items():
        trips = lake.conform_service(tables, service).where(F.col("source_month").isin(*months))
        parts |= _write(trips.withColumn("pickup_month", month_label(PICKUP_COLUMNS[service])),
                        root, f"landed_{service}", ["source_month", "pickup_month"])

    def delivered(service: str, source_month: str, pickup_month: str) -> bool:
        return source_month in months

    # The first delivery builds whatever it has; a later one looks first which months it changes.
    touched = _months_with_trips(_trip_tables(spark, root, parts, zones, delivered)) if before else set()
    stale = touched | (_months_with_trips(_trip_tables(spark, root, before, zones, delivered)) if before else set())

    def to_build(service: str, source_month: str, pickup_month: str) -> bool:
        return not before or (TRIP_TABLES[service], f"{LABELS[service]}/{pickup_month}") in stale

    built = _trip_tables(spark, root, parts, zones, to_build)
    parts = {part: path for part, path in parts.items() if part not in stale}
    for name, trips in built.items():
        # Rows of a month come together, and a month with many rows is spread over several tasks.
        parts |= _write(_by_month(name, trips).hint("rebalance", "service", "pickup_month"), root, name, ["service", "pickup_month"])

    def read_trips(table: str, first: str, last: str) -> DataFrame:
        folders = [path for (name, key), path in parts.items() if name == table and first <= key.split("/")[1] <= last]
        return _read(spark, root, folders, built[table].schema)

    for name, report in _reports(read_trips).items():
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        report.write.parquet(f"{root}/{folder}")
        parts[name, ""] = folder
    make_current(spark, root, parts)
    return touched if before else {part for part in parts if part[0] in built}


def stored_months(spark: SparkSession, root: str, touched: set[tuple[str, str]]) -> DataFrame:
    """Trips per service, pickup year and month in the stored trip tables, and whether ``touched`` names the month."""
    counts = None
    for table in ("fact_trips", "dim_fhv_trips"):
        trips = _by_month(table, read(spark, root, table)).groupBy("service", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))
        counts = trips if counts is None else counts.unionByName(trips)
    return counts.select(
        "service", F.substring("pickup_month", 1, 4).cast("long").alias("year"), F.substring("pickup_month", 6, 2).cast("long").alias("month"),
        "trips", F.concat_ws("/", "service", "pickup_month").isin(*[key for _, key in touched]).alias("touched"))
