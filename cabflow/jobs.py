"""Runnable jobs: one function per query, each taking a Spark session and the
folder that holds the raw tables, and returning the result DataFrame.

Every job pins the session time zone to UTC.  Jobs that must store results
write them under a fresh database in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import source_month
from cabflow.plans import (analytics, audits, build, forecast, learning, materialize, model_checks, models, operations, reports,
                           requests, travel_times, warehouse_queries)
from cabflow.operators import sketches
from cabflow.plans.storage import store_table
from cabflow.session import checkpoint_root, fresh_database, fresh_work_dir, input_bytes, lasting_database, use_utc
from cabflow.sources import csv_lines, jdbc, lake, warehouse
from cabflow.operators.conform import conform
from cabflow.sources.tables import RawTrips, table_path
from cabflow.streaming import trips as stream_trips
from cabflow.streaming.sources import stream_table


def _raw(spark: SparkSession, root: str) -> RawTrips:
    use_utc(spark)
    return RawTrips(spark, root)


def compute_facts(raw: RawTrips) -> DataFrame:
    """The trip fact table computed from the raw tables."""
    dim = models.dim_zones(raw.zones())
    return models.fact_trips(models.stage_green(raw.green()), models.stage_yellow(raw.yellow()), dim)


# Raw trip files of this size fill one task of the stored facts: some 350,000 trips, which it sorts in memory.
TIME_RANGE_BYTES = 8 * 1024 * 1024


def facts_by_time(raw: RawTrips) -> DataFrame:
    """The trip fact table with each task holding one range of pickup times.

    Trips of one key share their pickup time, so the ranges serve the deduplication
    and also keep the trips of a month together: the rows move once, before they
    are widened, and are not sorted before they move.
    """
    def ranged(trips: DataFrame, pickup: str, *tables: str) -> DataFrame:
        size = input_bytes(raw.spark, [table_path(raw.root, t) for t in tables])
        ranges = max(raw.spark.sparkContext.defaultParallelism, -(-size // TIME_RANGE_BYTES))
        return trips.where("VendorID IS NOT NULL").drop("source_file").repartitionByRange(ranges, pickup)

    green = ranged(raw.green(), "lpep_pickup_datetime", "green_trips")
    yellow = ranged(raw.yellow(), "tpep_pickup_datetime", "yellow_trips", "yellow_trips_v2")
    return models.fact_trips(models.stage_green(green), models.stage_yellow(yellow), models.dim_zones(raw.zones()))


FACT_INPUTS = ("green_trips", "yellow_trips", "yellow_trips_v2", "taxi_zones")


def stored_facts_path(raw: RawTrips) -> str:
    """Folder of the trip fact table, partitioned by pickup month and written once per version of the input files."""
    return materialize.stored_path(
        raw.spark, "fact_trips_by_month", [table_path(raw.root, t) for t in FACT_INPUTS],
        lambda folder: reports.with_pickup_month(facts_by_time(raw)).write.mode("errorifexists")
        .option("compression", "zstd").partitionBy(reports.PICKUP_MONTH).parquet(folder))


def build_facts(raw: RawTrips) -> DataFrame:
    """The trip fact table of the raw tables, computed once per version of the
    input files and read from the stored copy by later jobs.

    It has the pickup month as an extra column, by which date ranges skip folders.
    """
    return materialize.remembered(raw.spark, stored_facts_path(raw))


def build_fhv_facts(raw: RawTrips) -> DataFrame:
    """The for-hire trip dimension computed from the raw tables."""
    return models.dim_fhv_trips(models.stage_fhv(raw.fhv()), models.dim_zones(raw.zones()))


# -- staging and core models ------------------------------------------------

def stage_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips from both yellow layouts, kept as the view ``staged_yellow``."""
    models.stage_yellow(_raw(spark, root).yellow()).createOrReplaceTempView("staged_yellow")
    return spark.table("staged_yellow")


def stage_green(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips."""
    return models.stage_green(_raw(spark, root).green())


def stage_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips."""
    return models.stage_fhv(_raw(spark, root).fhv())


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, stored as a table."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "models")
    return store_table(models.dim_zones(raw.zones()), f"{db}.dim_zones")


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact table, stored once and registered as a catalog table over its files."""
    raw = _raw(spark, root)
    path = stored_facts_path(raw)
    db = fresh_database(spark, "models")
    schema = build_facts(raw).schema
    return warehouse.register_external(spark, f"{db}.fact_trips", path, schema).select(*schemas.FACT_COLUMNS)


def dim_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips with zone names at both ends and calendar parts."""
    return build_fhv_facts(_raw(spark, root))


def staged_test_limit(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n staged green and yellow rows with the smallest trip ids, per service."""
    raw = _raw(spark, root)
    cols = ["service_type", "tripid", "vendorid", "pickup_datetime", "pickup_locationid",
            "dropoff_locationid", "total_amount"]
    green = models.staged_sample(models.stage_green(raw.green()), n).withColumn("service_type", F.lit("Green"))
    yellow = models.staged_sample(models.stage_yellow(raw.yellow()), n).withColumn("service_type", F.lit("Yellow"))
    return green.select(*cols).unionByName(yellow.select(*cols))


# -- serving reports --------------------------------------------------------

def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue with year-over-year growth for 2019-2020, stored as a table."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "reports")
    stored = store_table(reports.quarterly_revenue(build_facts(raw)), f"{db}.quarterly_revenue")
    return stored.orderBy("service_type", "year", "quarter")


def monthly_fare_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based p97/p95/p90 fares per service and month, stored as a table."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "reports")
    stored = store_table(reports.monthly_fare_percentiles(build_facts(raw)), f"{db}.monthly_fare_percentiles")
    return stored.orderBy("service_type", "year", "month")


def monthly_fare_percentiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete p97/p95/p90 fares per service and month."""
    return reports.monthly_fare_percentiles(build_facts(_raw(spark, root)), exact=True)


def fhv_traveltime_p90(spark: SparkSession, root: str) -> DataFrame:
    """Second-longest p90 for-hire destinations from three zones in November 2019, stored as a table."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "reports")
    stored = store_table(reports.fhv_traveltime_p90(build_fhv_facts(raw)), f"{db}.fhv_traveltime_p90")
    return stored.orderBy("pickup_zone")


def report_requests(spark: SparkSession, root: str,
                    asked: Sequence[tuple[str, Mapping[str, Any]]] = requests.DEFAULT_REQUESTS) -> DataFrame:
    """Answers to a list of report requests, each a report's name and the parameters to set."""
    raw = _raw(spark, root)
    return requests.answer_requests(build_facts(raw), build_fhv_facts(raw), asked)


def tip_ratio_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Total tips over total fares of raw yellow trips per pickup borough."""
    raw = _raw(spark, root)
    return reports.tip_ratio_by_borough(raw.table("yellow_trips"), raw.zones())


def tipped_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw yellow trips with a tip per pickup borough."""
    raw = _raw(spark, root)
    return reports.tipped_share_by_borough(raw.table("yellow_trips"), raw.zones())


# -- CSV ingest --------------------------------------------------------------

def csv_scan(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed yellow records parsed from raw CSV lines.

    Invalid lines are written to the folder ``quarantine``, by default a new one.
    """
    work = fresh_work_dir(spark, "csv")
    judged = csv_lines.parse_once(csv_lines.judge_lines(_raw(spark, root).csv_lines()), f"{work}/judged")
    judged.where("NOT valid").select("file_name", "line_no", "line").write.mode("overwrite").parquet(quarantine or f"{work}/quarantine")
    return judged.where("valid").drop("line", "valid")


def csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Every gzipped CSV file converted to its own Parquet folder, read back."""
    raw = _raw(spark, root)
    work = fresh_work_dir(spark, "csv")
    out = lake.csv_to_parquet(raw.csv_lines(), f"{work}/parquet", quarantine=f"{work}/quarantine")
    return lake.read_converted(spark, out)


def ingest_csv_to_warehouse(spark: SparkSession, root: str, files: Iterable[str] | None = None) -> DataFrame:
    """Daily ingest: CSV to Parquet under raw/ in a lake, then load-overwrite a table from all that is landed.

    ``files`` names the files to ingest, by default all; those ingested before stay.
    """
    raw = _raw(spark, root)
    folder = f"{checkpoint_root(spark).rstrip('/')}/cabflow-csv-lake-{_version(raw, ['trip_csv_lines'])}"
    landed = f"{folder}/raw/yellow_csv"
    lake.csv_to_parquet(raw.csv_lines(), landed, files, quarantine=f"{folder}/quarantine/yellow_csv")
    db = _warehouse(raw, ["trip_csv_lines"])
    table = warehouse.load_overwrite(spark, f"{db}.yellow_csv_trips", landed)
    columns = ["file_name", "line_no"] + [f.name for f in schemas.YELLOW_CSV.fields]
    return table.select(*columns)


def ingest_csv_to_database(spark: SparkSession, root: str, url: str | None = None,
                           schema: str = "TAXI", trip_table: str = "YELLOW_TRIPS",
                           zone_table: str = "ZONES", batch_size: int = jdbc.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Load parsed CSV trips and the zone lookup over JDBC; rows loaded and rejected per file.

    Without a URL, an in-memory embedded Derby database inside the Spark
    driver is used, which only this process can see.
    """
    raw = _raw(spark, root)
    if url is None:
        url = f"jdbc:derby:memory:cabflow_{fresh_work_dir(spark, 'db').rsplit('-', 1)[-1]};create=true"
    judged = csv_lines.judge_lines(raw.csv_lines()).cache()
    try:
        columns = [f.name for f in schemas.YELLOW_CSV.fields]
        records = judged.where("valid").select(*columns)
        jdbc.create_schema_if_absent(spark, url, schema)
        trips = f"{schema}.{trip_table}"
        jdbc.replace_with_empty(records, url, trips)
        jdbc.append_batches(records, url, trips, batch_size)
        loaded = jdbc.read_query(spark, url, f"SELECT COUNT(*) AS N FROM {trips}").collect()[0][0]
        jdbc.replace_table(raw.zones(), url, f"{schema}.{zone_table}")
        counts = csv_lines.file_counts(judged).cache()
        expected = counts.agg(F.sum("loaded_rows")).collect()[0][0] or 0
        if int(loaded) != int(expected):
            raise RuntimeError(f"database holds {loaded} trips, expected {expected}")
        return counts
    finally:
        judged.unpersist()


# -- landing and the warehouse -------------------------------------------------

def _version(raw: RawTrips, tables: Iterable[str]) -> str:
    """Tells one state of the input files from another."""
    return materialize.fingerprint(raw.spark, [table_path(raw.root, t) for t in tables])


def _lake(raw: RawTrips, services: Iterable[str] = tuple(lake.SERVICE_TABLES)) -> str:
    """The lake that belongs to the folder's trips, with all months of ``services`` landed.

    Later jobs and sessions find it and land only what is missing.
    """
    tables = [t for ts in lake.SERVICE_TABLES.values() for t in ts]
    folder = f"{checkpoint_root(raw.spark).rstrip('/')}/cabflow-lake-{_version(raw, tables)}"
    lake.land_missing({s: [raw.table(t) for t in lake.SERVICE_TABLES[s]] for s in services}, folder)
    return folder


def _warehouse(raw: RawTrips, tables: Iterable[str]) -> str:
    """The catalog database that belongs to the folder's tables; jobs replace the tables in it."""
    return lasting_database(raw.spark, f"cabflow_warehouse_{_version(raw, tables)}")


def monthly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Conform and land every monthly file of the three services; rows per service and month.

    Months that an earlier run finished are not landed again.
    """
    return lake.landed_counts(spark, _lake(_raw(spark, root)), lake.SERVICE_TABLES)


def month_replace(spark: SparkSession, root: str, service: str = "yellow", month: str = "2019-03") -> DataFrame:
    """Land one service-month of the lake again; rows per service and month afterwards."""
    raw = _raw(spark, root)
    landed = _lake(raw)
    lake.land_month([raw.table(t) for t in lake.SERVICE_TABLES[service]], service, month, landed)
    return lake.landed_counts(spark, landed, lake.SERVICE_TABLES)


_EXTERNAL_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                     "DOLocationID", "fare_amount", "total_amount", "source_month"]


def _yellow_external(spark: SparkSession, raw: RawTrips) -> tuple[str, str]:
    """The warehouse, and the name in it that stands for the landed yellow files."""
    schema = T.StructType(schemas.YELLOW.fields + [T.StructField("source_month", T.StringType())])
    db = _warehouse(raw, lake.SERVICE_TABLES["yellow"])
    warehouse.register_growing(spark, f"{db}.yellow_external", lake.service_path(_lake(raw, ["yellow"]), "yellow"), schema)
    return db, f"{db}.yellow_external"


def external_table(spark: SparkSession, root: str) -> DataFrame:
    """A table name over the landed yellow files, read in full."""
    _, name = _yellow_external(spark, _raw(spark, root))
    return spark.table(name).select(*_EXTERNAL_COLUMNS)


def ctas_replace(spark: SparkSession, root: str) -> DataFrame:
    """The managed yellow table, replaced with a copy of the external one."""
    db, name = _yellow_external(spark, _raw(spark, root))
    return warehouse.replace_managed(spark, f"{db}.yellow_managed", spark.table(name)).select(*_EXTERNAL_COLUMNS)


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup ids on the external table and on its managed copy, which is made if there is none yet."""
    db, name = _yellow_external(spark, _raw(spark, root))
    if not spark.catalog.tableExists(f"{db}.yellow_managed"):
        warehouse.replace_managed(spark, f"{db}.yellow_managed", spark.table(name))
    return (warehouse_queries.distinct_pickups(spark.table(name), "external")
            .unionByName(warehouse_queries.distinct_pickups(spark.table(f"{db}.yellow_managed"), "managed")))


def load_overwrite(spark: SparkSession, root: str, pattern: str = "source_month=*") -> DataFrame:
    """Replace a table's contents with the landed green files matching ``pattern``."""
    raw = _raw(spark, root)
    base = lake.service_path(_lake(raw, ["green"]), "green")
    db = _warehouse(raw, lake.SERVICE_TABLES["green"])
    table = warehouse.load_overwrite(spark, f"{db}.green", f"{base}/{pattern}", base_path=base)
    return table.select("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                        "DOLocationID", "fare_amount", "total_amount", "trip_type",
                        F.col("source_month").cast("string"))


def _yellow_by_dropoff_path(spark: SparkSession, raw: RawTrips) -> str:
    """Folder of the yellow table partitioned by drop-off date, written once per
    version of the yellow files."""
    return materialize.stored_path(
        spark, "yellow_by_dropoff", [table_path(raw.root, t) for t in lake.SERVICE_TABLES["yellow"]],
        lambda folder: warehouse.write_date_partitioned(raw.yellow(), folder, "tpep_dropoff_datetime",
                                                        "dropoff_date", "VendorID"))


def _partitioned_yellow(spark: SparkSession, raw: RawTrips) -> DataFrame:
    """The date-partitioned yellow table, registered over the stored files."""
    db = fresh_database(spark, "warehouse")
    return warehouse.register_date_partitioned(spark, f"{db}.yellow_by_dropoff",
                                               _yellow_by_dropoff_path(spark, raw), "dropoff_date")


def partition_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The yellow table rewritten partitioned by drop-off date, vendor-ordered within."""
    t = _partitioned_yellow(spark, _raw(spark, root))
    return t.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                    "fare_amount", "dropoff_date")


def vendors_in_range(spark: SparkSession, root: str, lo: str = "2019-03-01", hi: str = "2019-03-15") -> DataFrame:
    """Distinct vendors with a drop-off from lo 00:00:00 to hi 00:00:00, read from the
    date-partitioned table: only the folders of dates lo..hi are listed and scanned."""
    raw = _raw(spark, root)
    dates = warehouse.read_date_folders(spark, _yellow_by_dropoff_path(spark, raw), "dropoff_date", lo, hi)
    return warehouse.read_time_range(dates, "tpep_dropoff_datetime", "dropoff_date", lo, hi).select("VendorID").distinct()


def trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the yellow table (both layouts), repeats included."""
    return warehouse_queries.trip_count(_raw(spark, root).yellow())


def location_columns(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and drop-off location ids of every yellow row."""
    return warehouse_queries.location_columns(_raw(spark, root).yellow())


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows whose fare is exactly zero."""
    return warehouse_queries.zero_fare_count(_raw(spark, root).yellow())


# -- audits ------------------------------------------------------------------

def _trip_tables(raw: RawTrips) -> dict[str, DataFrame]:
    return {t: raw.table(t) for t in ("yellow_trips", "yellow_trips_v2", "green_trips", "fhv_trips")}


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL count per column of every delivered trip file."""
    return audits.source_audit(_trip_tables(_raw(spark, root)))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: pickups in, before and after the file's month."""
    return audits.late_row_report(_trip_tables(_raw(spark, root)))


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Per service and source month: rows staging removes and exact copies among them."""
    raw = _raw(spark, root)
    return audits.duplicate_report({
        "yellow": (raw.yellow(), "tpep_pickup_datetime", [f.name for f in schemas.YELLOW.fields]),
        "green": (raw.green(), "lpep_pickup_datetime", [f.name for f in schemas.GREEN.fields]),
    })


def trip_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips checked against plausibility rules; valid ones and quarantined ones stored apart."""
    raw = _raw(spark, root)
    staged = (models.stage_green(raw.green()).withColumn("service_type", F.lit("Green"))
              .unionByName(models.stage_yellow(raw.yellow()).withColumn("service_type", F.lit("Yellow"))))
    checked = audits.quality_checks(staged, models.dim_zones(raw.zones()))
    work = fresh_work_dir(spark, "quality")
    checked.write.mode("overwrite").parquet(work)
    stored = spark.read.parquet(work)
    db = fresh_database(spark, "quality")
    store_table(stored.where("valid").drop("valid", "reasons"), f"{db}.clean_trips")
    store_table(stored.where("NOT valid").drop("valid"), f"{db}.quarantined_trips")
    return stored.select("service_type", "tripid", "valid", "reasons")


def monthly_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips per service and pickup month, with the rows that reach the fact tables."""
    raw = _raw(spark, root)
    dim = models.dim_zones(raw.zones())
    green, yellow, fhv = (models.stage_green(raw.green()), models.stage_yellow(raw.yellow()),
                          models.stage_fhv(raw.fhv()))
    facts = models.fact_trips(green, yellow, dim)
    return audits.monthly_trip_volume(
        {"Yellow": yellow, "Green": green, "FHV": fhv},
        {"Yellow": facts.where(F.col("service_type") == "Yellow"),
         "Green": facts.where(F.col("service_type") == "Green"),
         "FHV": models.dim_fhv_trips(fhv, dim)},
    )


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build and store all models, then test the stored ones; failing rows per test."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "tested")
    build.build_models(spark, raw.green(), raw.yellow(), raw.fhv(), raw.zones(), db)
    return model_checks.run_tests(build.stored_models(spark, db))


def fare_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose fare per mile or per minute lies far outside that of their route and month."""
    return model_checks.fare_outlier_report(build_facts(_raw(spark, root)))


def total_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per service and delivered month, totals against the sum of their charges."""
    raw = _raw(spark, root)
    return model_checks.total_amount_reconciliation(
        {service: [raw.table(t) for t in lake.SERVICE_TABLES[service]] for service in ("yellow", "green")})


def base_affiliation_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips whose affiliated base differs from the dispatching base, per base and month."""
    return model_checks.base_affiliation_mismatch(models.stage_fhv(_raw(spark, root).fhv()))


# -- analytic reports ----------------------------------------------------------

def _facts_and_dim(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = _raw(spark, root)
    return build_facts(raw), models.dim_zones(raw.zones())


def airport_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Share and revenue of trips touching an airport service zone per service and month."""
    facts, dim = _facts_and_dim(spark, root)
    return analytics.airport_trip_share(facts, dim)


def busiest_routes_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k zone pairs by trips per service and month."""
    return analytics.busiest_routes_topk(build_facts(_raw(spark, root)), k)


def longest_trips_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k longest trips per service and month."""
    return analytics.longest_trips_topk(build_facts(_raw(spark, root)), k)


def monthly_trip_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips per service against the same month a year earlier."""
    return analytics.monthly_trip_yoy_growth(build_facts(_raw(spark, root)))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per service with a trailing seven-day sum."""
    return analytics.rolling_7day_revenue(build_facts(_raw(spark, root)))


def fhv_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """For-hire duration statistics per month and pickup borough."""
    return analytics.fhv_duration_stats(build_fhv_facts(_raw(spark, root)))


def zone_service_mix(spark: SparkSession, root: str) -> DataFrame:
    """Yellow, green and for-hire pickups and shares per zone."""
    raw = _raw(spark, root)
    return analytics.zone_service_mix(build_facts(raw), build_fhv_facts(raw))


def tip_percentage_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Card-paid trips per 5-point tip-percentage bucket, service and month."""
    return analytics.tip_percentage_histogram(build_facts(_raw(spark, root)))


def hourly_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and revenue per zone, date and hour."""
    return analytics.hourly_zone_demand(build_facts(_raw(spark, root)))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly borough-to-borough trips, revenue and mean distance per service."""
    return analytics.borough_flow_matrix(build_facts(_raw(spark, root)))


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and money sums per service and payment description."""
    return analytics.revenue_by_payment_type(build_facts(_raw(spark, root)))


def average_speed_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Mean and overall trip speed per service, pickup borough and month."""
    return analytics.average_speed_by_borough(build_facts(_raw(spark, root)))


def route_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and p90 trip duration per service, month and zone pair."""
    return analytics.route_duration_percentiles(build_facts(_raw(spark, root)))


def fhv_base_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per normalized base and month."""
    return analytics.fhv_base_monthly_volume(models.stage_fhv(_raw(spark, root).fhv()))


def zone_travel_times(spark: SparkSession, root: str, min_trips: int = 3) -> DataFrame:
    """Fastest usual for-hire travel time between every two zones, directly or through others."""
    return travel_times.zone_travel_times(build_fhv_facts(_raw(spark, root)), min_trips)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of trips under way at once, per service and date."""
    return operations.peak_trips_under_way(build_facts(_raw(spark, root)))


def zone_taxi_stock(spark: SparkSession, root: str) -> DataFrame:
    """Taxis that must stand in each zone at the start of a date."""
    return operations.zone_taxi_stock(build_facts(_raw(spark, root)))


def feed_gap_report(spark: SparkSession, root: str, min_hours: int = 24) -> DataFrame:
    """Stretches of time for which a taxi vendor delivered no trip."""
    raw = _raw(spark, root)
    return operations.feed_gap_report(raw.yellow(), raw.green(), min_hours)


def shared_ride_potential(spark: SparkSession, root: str, gap_minutes: int = 5) -> DataFrame:
    """Routes whose trips started within minutes of each other."""
    return operations.shared_ride_potential(build_facts(_raw(spark, root)), gap_minutes)


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct zone pairs per service and source month over all raw rows."""
    raw = _raw(spark, root)

    def routes(df: DataFrame, service: str, pu: str, do: str) -> DataFrame:
        return df.select(F.lit(service).alias("service"), source_month("source_file").alias("source_month"),
                         F.col(pu).cast("long").alias("pu"), F.col(do).cast("long").alias("do"))

    t = (routes(raw.yellow(), "yellow", "PULocationID", "DOLocationID")
         .unionByName(routes(raw.green(), "green", "PULocationID", "DOLocationID"))
         .unionByName(routes(raw.fhv(), "fhv", "PUlocationID", "DOlocationID")))
    return analytics.approx_distinct_routes(t)


def approx_zone_median_fare(spark: SparkSession, root: str) -> DataFrame:
    """Trips and sketch-based median fare per service and pickup zone."""
    return analytics.approx_zone_median_fare(build_facts(_raw(spark, root)))


def heavy_hitter_bases(spark: SparkSession, root: str, phi: float = 0.05) -> DataFrame:
    """Dispatching bases with at least ``phi`` of staged for-hire trips, found in one pass."""
    staged = models.stage_fhv(_raw(spark, root).fhv()).select(analytics.normalized_base().alias("base"))
    hh = sketches.heavy_hitters(staged, "base", phi)
    return hh.select("base", F.col("est_count").alias("est_trips"))


def sampled_monthly_revenue(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Monthly revenue per service estimated from a Bernoulli sample of fact trips."""
    facts = build_facts(_raw(spark, root)).select(
        "service_type", F.year("pickup_datetime").cast("long").alias("year"),
        F.month("pickup_datetime").cast("long").alias("month"), "total_amount")
    est = sketches.sampled_sum(facts, ["service_type", "year", "month"], "total_amount", fraction, seed)
    return est.select("service_type", "year", "month", F.col("sampled").alias("sampled_trips"),
                      F.col("estimate").alias("est_revenue"), "low", "high")


# -- whole builds and merges -----------------------------------------------------

def build_models(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Build all nine models in dependency order and store them; rows per model."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "build")
    return build.build_models(spark, raw.green(), raw.yellow(), raw.fhv(), raw.zones(), db, limit)


def fact_trips_merge(spark: SparkSession, root: str, month: str = "2020-06", buckets: int | None = None) -> DataFrame:
    """Facts built from every file except one month, then that month's facts merged in.

    Without ``buckets``, their number follows the size of the input files.
    """
    raw = _raw(spark, root)
    buckets = buckets or build.bucket_count(input_bytes(spark, [table_path(root, t) for t in FACT_INPUTS]))
    dim = models.dim_zones(raw.zones())

    def facts_of(keep: bool) -> DataFrame:
        green = build.month_of_files(raw.green(), month, keep)
        yellow = build.month_of_files(raw.yellow(), month, keep)
        return models.fact_trips(models.stage_green(green), models.stage_yellow(yellow), dim)

    db = fresh_database(spark, "merge")
    work = fresh_work_dir(spark, "facts")
    table = f"{db}.fact_trips"
    build.store_facts_bucketed(facts_of(False), table, f"{work}/v-initial", buckets)
    merged = build.merge_month(spark, table, facts_of(True), work, buckets)
    return merged.select("service_type", "tripid", "vendorid", "pickup_datetime", "pickup_borough",
                         "dropoff_borough", "total_amount")


# -- streaming -------------------------------------------------------------------

def _yellow_streams(spark: SparkSession, root: str) -> list[DataFrame]:
    raw = RawTrips(spark, root)
    return [stream_table(spark, table_path(root, t), raw.table(t).schema) for t in ("yellow_trips", "yellow_trips_v2")]


def streaming_trip_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows of both layouts ingested as streams into a partitioned sink, read back."""
    use_utc(spark)
    work = fresh_work_dir(spark, "stream-ingest")
    q = stream_trips.ingest(stream_trips.conformed_yellow(_yellow_streams(spark, root)),
                            f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/sink").select(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "total_amount", F.col("source_month").cast("string"))


def streaming_trip_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green streams deduplicated on service, vendor and pickup time, read back."""
    use_utc(spark)
    stream_trips.use_rocksdb_state(spark)
    work = fresh_work_dir(spark, "stream-dedup")
    yellow = stream_trips.conformed_yellow(_yellow_streams(spark, root))
    green_raw = RawTrips(spark, root).table("green_trips")
    green = conform(stream_table(spark, table_path(root, "green_trips"), green_raw.schema), schemas.GREEN)
    q = stream_trips.dedup(stream_trips.trip_keys(yellow, green), f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/sink")


def streaming_zone_counts(spark: SparkSession, root: str, lateness: str | None = None) -> DataFrame:
    """Pickups and revenue per zone in 15-minute windows from a yellow stream, read back."""
    use_utc(spark)
    stream_trips.use_rocksdb_state(spark)
    work = fresh_work_dir(spark, "stream-zones")
    q = stream_trips.zone_counts(stream_trips.conformed_yellow(_yellow_streams(spark, root)),
                                 f"{work}/sink", f"{work}/checkpoint", lateness=lateness)
    q.awaitTermination()
    return stream_trips.current_zone_counts(spark, f"{work}/sink") if lateness is None else spark.read.parquet(f"{work}/sink")


# -- zone flow graphs -------------------------------------------------------------

def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of zones over the trip-weighted flow graph."""
    facts, dim = _facts_and_dim(spark, root)
    return analytics.zone_flow_pagerank(facts, dim)


def zone_flow_components(spark: SparkSession, root: str, m: int = 1000) -> DataFrame:
    """Connected groups of zones linked by at least m trips."""
    facts, dim = _facts_and_dim(spark, root)
    return analytics.zone_flow_components(facts, dim, m)


# -- learned models ------------------------------------------------------------------

def fare_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Fare model trained on trips before mid-2020, with holdout error against a median baseline."""
    work = fresh_work_dir(spark, "fare-model")
    return learning.fare_estimate(build_facts(_raw(spark, root)), f"{work}/model")


def tip_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """Tip classifier for card-paid trips, with holdout AUC."""
    work = fresh_work_dir(spark, "tip-model")
    return learning.tip_likelihood(build_facts(_raw(spark, root)), f"{work}/model")


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per zone forecast a day ahead for the second half of 2020, with the error."""
    work = fresh_work_dir(spark, "demand-model")
    return forecast.zone_demand(build_facts(_raw(spark, root)), f"{work}/model", f"{work}/forecasts")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips of the newer file layout forced into the fixed 19-column yellow schema."""
    return conform(_raw(spark, root).table("yellow_trips_v2"), schemas.YELLOW)
