"""Single-block queries over the raw tables.

Each query applies one building block of the models (a scan, a sink, a
projection, a filter, a join, an aggregate, a window, a sort, a union or a
column function) to whole raw tables, so the block can be run, inspected and
checked on its own.  Each is a function of (spark, data folder); the exact ones
have an equivalent SQL statement (DuckDB dialect) beside them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import (date_of, duration_seconds, month_label, payment_description, round_half_up,
                               safe_int, surrogate_key, to_money)
from cabflow.functions.expressions import timestamp_text
from cabflow.operators.dimension import attach
from cabflow.operators.percentiles import approx_percentiles, continuous_percentiles
from cabflow.operators.ranking import nth_rank_per_group
from cabflow.plans import models
from cabflow.plans.models import (DIM_FHV_TRIPS_STEPS_SQL, DIM_ZONES_STEPS_SQL, STAGE_GREEN_STEPS_SQL,
                                  STAGE_YELLOW_STEPS_SQL, YELLOW_CONFORMED_SQL)
from cabflow.plans.storage import store_table, store_view
from cabflow.session import fresh_database, fresh_work_dir, use_utc
from cabflow.sources import csv_lines, jdbc
from cabflow.sources.tables import RawTrips

_WITH_YELLOW = f"WITH {YELLOW_CONFORMED_SQL}"
_MONTH_SQL = "regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)"


def _raw(spark: SparkSession, root: str) -> RawTrips:
    use_utc(spark)
    return RawTrips(spark, root)


def _derby_url() -> str:
    return f"jdbc:derby:memory:cabflow_{uuid.uuid4().hex[:12]};create=true"


# -- scans and sinks --------------------------------------------------------------------

def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the yellow Parquet files as delivered."""
    return _raw(spark, root).table("yellow_trips")


PARQUET_SCAN_SQL = "SELECT * FROM yellow_trips"


def land_raw(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup landed unchanged as CSV under raw/ in a lake, read back
    with its fixed schema (the strings NA and N/A stay text)."""
    raw = _raw(spark, root)
    lake = fresh_work_dir(spark, "raw")
    path = f"{lake}/raw/taxi_zone_lookup"
    write_seed(raw.zones(), path)
    return read_seed(spark, path)


def write_seed(zones: DataFrame, path: str) -> None:
    """Write a zone lookup as CSV with a header, keeping spaces inside values."""
    (zones.coalesce(1).write.mode("overwrite").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """A zone lookup CSV with a header, read with the fixed zone schema.

    Only empty fields are missing values; text such as NA is kept, and so are
    spaces inside values.
    """
    return (spark.read.schema(schemas.ZONES).option("header", True)
            .option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


LAND_RAW_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"


def seed_load(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup loaded from a CSV seed file as a table."""
    raw = _raw(spark, root)
    work = fresh_work_dir(spark, "seed")
    write_seed(raw.zones(), f"{work}/taxi_zone_lookup")
    db = fresh_database(spark, "seed")
    return store_table(read_seed(spark, f"{work}/taxi_zone_lookup"), f"{db}.taxi_zone_lookup")


SEED_LOAD_SQL = LAND_RAW_SQL


def create_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Create a namespace when absent (a second request is a no-op), store the
    zone dimension in it and read it back from there."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "namespace")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return store_table(models.dim_zones(raw.zones()), f"{db}.dim_zones")


CREATE_NAMESPACE_SQL = f"WITH {DIM_ZONES_STEPS_SQL} SELECT * FROM dim_zones"


def empty_table_replace(spark: SparkSession, root: str) -> DataFrame:
    """A table, here of zones, replaced by an empty one shaped like the yellow trips, read back."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "empty")
    store_table(raw.zones(), f"{db}.yellow")
    return store_table(raw.table("yellow_trips").limit(0), f"{db}.yellow")


EMPTY_TABLE_REPLACE_SQL = "SELECT * FROM yellow_trips WHERE false"


def _csv_records(raw: RawTrips) -> DataFrame:
    return csv_lines.parse_lines(raw.csv_lines()).records.drop("file_name", "line_no")


def jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """Parsed CSV trips appended over JDBC in batches to an emptied table, read back."""
    raw = _raw(spark, root)
    url = _derby_url()
    records = _csv_records(raw)
    jdbc.create_schema_if_absent(spark, url, "TAXI")
    jdbc.replace_with_empty(records, url, "TAXI.TRIPS")
    jdbc.append_batches(records, url, "TAXI.TRIPS", batch_size=10_000)
    return jdbc.read_table(spark, url, "TAXI.TRIPS")


JDBC_APPEND_SQL = (f"WITH {csv_lines.CSV_PARSE_STEPS_SQL} SELECT * EXCLUDE (file_name, line_no) "
                   "FROM csv_records")


def jdbc_replace(spark: SparkSession, root: str) -> DataFrame:
    """The zone table replaced twice over JDBC, read back: one copy of the lookup."""
    raw = _raw(spark, root)
    url = _derby_url()
    for _ in range(2):
        jdbc.replace_table(raw.zones(), url, "ZONES")
    return jdbc.read_table(spark, url, "ZONES")


JDBC_REPLACE_SQL = LAND_RAW_SQL


def jdbc_query(spark: SparkSession, root: str) -> DataFrame:
    """The loaded trip count read back from the database as a query result."""
    raw = _raw(spark, root)
    url = _derby_url()
    jdbc.replace_table(_csv_records(raw), url, "TRIPS")
    return jdbc.read_query(spark, url, "SELECT COUNT(*) AS loaded_rows FROM TRIPS").select(
        F.col("LOADED_ROWS").cast("long").alias("loaded_rows"))


JDBC_QUERY_SQL = f"WITH {csv_lines.CSV_PARSE_STEPS_SQL} SELECT count(*) AS loaded_rows FROM csv_records"


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The green trips registered under a name and scanned by that name."""
    raw = _raw(spark, root)
    name = f"green_source_{uuid.uuid4().hex[:8]}"
    raw.table("green_trips").createOrReplaceTempView(name)
    return spark.table(name)


TABLE_SCAN_SQL = "SELECT * FROM green_trips"


def materialize_model(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips stored as a view and the for-hire dimension stored
    as a table built from that view; the table read back."""
    raw = _raw(spark, root)
    db = fresh_database(spark, "materialize")
    view = store_view(models.stage_fhv(raw.fhv()), f"{db}_stage_fhv")
    return store_table(models.dim_fhv_trips(view, models.dim_zones(raw.zones())), f"{db}.dim_fhv_trips")


MATERIALIZE_MODEL_SQL = f"WITH {DIM_FHV_TRIPS_STEPS_SQL} SELECT * FROM dim_fhv_trips"


# -- projections and filters ----------------------------------------------------------------

def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """For-hire columns selected, reordered and renamed to lower case."""
    fhv = _raw(spark, root).fhv()
    return fhv.select(F.col("pickup_datetime"), F.col("dropOff_datetime").alias("dropoff_datetime"),
                      F.col("dispatching_base_num").alias("base"), F.col("PUlocationID").alias("pulocationid"),
                      F.col("DOlocationID").alias("dolocationid"))


PROJECT_RENAME_SQL = """SELECT pickup_datetime, dropOff_datetime AS dropoff_datetime, dispatching_base_num AS base,
       PUlocationID AS pulocationid, DOlocationID AS dolocationid FROM fhv_trips"""


def star_extend(spark: SparkSession, root: str) -> DataFrame:
    """Every for-hire column kept, with pickup year, month and quarter added."""
    fhv = _raw(spark, root).table("fhv_trips")
    return fhv.withColumns({
        "year": F.year("pickup_datetime").cast("long"),
        "month": F.month("pickup_datetime").cast("long"),
        "quarter": F.quarter("pickup_datetime").cast("long"),
    })


STAR_EXTEND_SQL = """SELECT *, CAST(year(pickup_datetime) AS BIGINT) AS year,
       CAST(month(pickup_datetime) AS BIGINT) AS month, CAST(quarter(pickup_datetime) AS BIGINT) AS quarter
FROM fhv_trips"""


def literal_columns(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips tagged with their service and the constant street-hail trip
    type and zero e-hail fee."""
    y = _raw(spark, root).yellow()
    return y.select("VendorID", "tpep_pickup_datetime", F.lit("Yellow").alias("service_type"),
                    F.lit(1).cast("long").alias("trip_type"), F.lit(0).cast(schemas.MONEY).alias("ehail_fee"))


LITERAL_COLUMNS_SQL = f"""{_WITH_YELLOW}
SELECT VendorID, tpep_pickup_datetime, 'Yellow' AS service_type, CAST(1 AS BIGINT) AS trip_type,
       CAST(0 AS DECIMAL(38,9)) AS ehail_fee FROM yellow_raw"""


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a vendor, and for-hire trips with a dispatching base."""
    raw = _raw(spark, root)
    y = raw.yellow().where(F.col("VendorID").isNotNull()).select(
        F.lit("yellow").alias("source"), F.col("tpep_pickup_datetime").alias("pickup_datetime"))
    f = raw.fhv().where(F.col("dispatching_base_num").isNotNull()).select(
        F.lit("fhv").alias("source"), "pickup_datetime")
    return y.unionByName(f)


FILTER_NOT_NULL_SQL = f"""{_WITH_YELLOW}
SELECT 'yellow' AS source, tpep_pickup_datetime AS pickup_datetime FROM yellow_raw WHERE VendorID IS NOT NULL
UNION ALL
SELECT 'fhv', pickup_datetime FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a positive fare and distance whose pickup zone is a known
    borough (an unknown or unmatched zone is dropped, as is a NULL borough)."""
    raw = _raw(spark, root)
    z = raw.zones().select("locationid", "borough")
    t = attach(raw.yellow(), z, "PULocationID", "locationid", {"borough": "borough"}, "left")
    return t.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("borough") != "Unknown")) \
        .select("VendorID", "tpep_pickup_datetime", "fare_amount", "trip_distance", "borough")


FILTER_COMPARE_SQL = f"""{_WITH_YELLOW}
SELECT y.VendorID, y.tpep_pickup_datetime, y.fare_amount, y.trip_distance, z.borough
FROM yellow_raw y LEFT JOIN taxi_zones z ON y.PULocationID = z.locationid
WHERE y.fare_amount > 0 AND y.trip_distance > 0 AND z.borough <> 'Unknown'"""


def filter_ts_between(spark: SparkSession, root: str, lo: str = "2019-03-01", hi: str = "2019-03-15") -> DataFrame:
    """Yellow trips whose drop-off lies between two dates taken as midnight, both ends included."""
    y = _raw(spark, root).yellow()
    return y.where(F.col("tpep_dropoff_datetime").between(F.lit(lo).cast("timestamp_ntz"),
                                                          F.lit(hi).cast("timestamp_ntz"))) \
        .select("VendorID", "tpep_dropoff_datetime")


FILTER_TS_BETWEEN_SQL = f"""{_WITH_YELLOW}
SELECT VendorID, tpep_dropoff_datetime FROM yellow_raw
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-03-01' AND TIMESTAMP '2019-03-15'"""


def filter_date_range(spark: SparkSession, root: str, start: str = "2019-01-01", end: str = "2020-12-31") -> DataFrame:
    """Green trips whose pickup date lies in [start, end], with whether it also
    lies strictly inside (start, end)."""
    g = _raw(spark, root).green()
    d = F.to_date("lpep_pickup_datetime")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return g.where(d.between(lo, hi)).select("VendorID", "lpep_pickup_datetime",
                                             ((d > lo) & (d < hi)).alias("strictly_inside"))


FILTER_DATE_RANGE_SQL = """SELECT VendorID, lpep_pickup_datetime,
       CAST(lpep_pickup_datetime AS DATE) > DATE '2019-01-01' AND CAST(lpep_pickup_datetime AS DATE) < DATE '2020-12-31'
           AS strictly_inside
FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'"""


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips paid in cash or by card, and for-hire trips whose pickup zone
    name, lower-cased, is in a list."""
    raw = _raw(spark, root)
    pay = payment_description(F.coalesce(safe_int("payment_type"), F.lit(0)))
    y = raw.yellow().where(pay.isin("Cash", "Credit card")).select(
        F.lit("yellow").alias("source"), F.col("tpep_pickup_datetime").alias("pickup_datetime"))
    fhv = models.dim_fhv_trips(models.stage_fhv(raw.fhv()), models.dim_zones(raw.zones()))
    f = fhv.where(F.lower("pickup_zone").isin("portside airfield", "lantern square", "côte landing")).select(
        F.lit("fhv").alias("source"), "pickup_datetime")
    return y.unionByName(f)


FILTER_IN_SQL = f"""WITH {YELLOW_CONFORMED_SQL},{DIM_FHV_TRIPS_STEPS_SQL}
SELECT 'yellow' AS source, tpep_pickup_datetime AS pickup_datetime FROM yellow_raw
WHERE coalesce(TRY_CAST(round(payment_type) AS BIGINT), 0) IN (1, 2)
UNION ALL
SELECT 'fhv', pickup_datetime FROM dim_fhv_trips
WHERE lower(pickup_zone) IN ('portside airfield', 'lantern square', 'côte landing')"""


def cte_chain(spark: SparkSession, root: str) -> DataFrame:
    """Named steps composed in order: card-paid green trips, their tip flag, and
    the monthly share of tipped trips."""
    g = _raw(spark, root).green()

    def card_paid(df: DataFrame) -> DataFrame:
        return df.where(F.coalesce(safe_int("payment_type"), F.lit(0)) == 1)

    def with_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("tipped", F.when(F.col("tip_amount") > 0, 1).otherwise(0))

    def monthly_share(df: DataFrame) -> DataFrame:
        return df.groupBy(month_label("lpep_pickup_datetime").alias("month")).agg(
            F.count(F.lit(1)).alias("trips"), F.sum("tipped").cast("long").alias("tipped"))

    return g.transform(card_paid).transform(with_flag).transform(monthly_share)


CTE_CHAIN_SQL = """WITH card_paid AS (SELECT * FROM green_trips WHERE coalesce(TRY_CAST(round(payment_type) AS BIGINT), 0) = 1),
with_flag AS (SELECT *, CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END AS tipped FROM card_paid)
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips, CAST(sum(tipped) AS BIGINT) AS tipped
FROM with_flag GROUP BY 1"""


# -- joins ----------------------------------------------------------------------------------------

def left_join_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip with its pickup borough and zone; unmatched pickups get NULLs."""
    raw = _raw(spark, root)
    z = raw.zones()
    return attach(raw.table("yellow_trips"), z, "PULocationID", "locationid",
                  {"borough": "Borough", "zone": "Zone"}, "left") \
        .select("PULocationID", "tpep_pickup_datetime", "Borough", "Zone")


LEFT_JOIN_ZONES_SQL = """SELECT t.PULocationID, t.tpep_pickup_datetime, z.borough AS Borough, z.zone AS Zone
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid"""


def join_pickup_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with borough and zone at both ends; trips with an unknown,
    unmatched or NULL end are dropped."""
    raw = _raw(spark, root)
    zones = models.known_zones(models.dim_zones(raw.zones()))
    g = raw.green().select("VendorID", "lpep_pickup_datetime",
                           safe_int("PULocationID").alias("pu"), safe_int("DOLocationID").alias("do"))
    t = attach(g, zones, "pu", "locationid", {"borough": "pickup_borough", "zone": "pickup_zone"}, "inner")
    return attach(t, zones, "do", "locationid", {"borough": "dropoff_borough", "zone": "dropoff_zone"}, "inner")


JOIN_PICKUP_DROPOFF_SQL = f"""WITH {DIM_ZONES_STEPS_SQL}
SELECT g.VendorID, g.lpep_pickup_datetime, TRY_CAST(round(g.PULocationID) AS BIGINT) AS pu,
       TRY_CAST(round(g.DOLocationID) AS BIGINT) AS do, p.borough AS pickup_borough, p.zone AS pickup_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM green_trips g
JOIN known_zones p ON TRY_CAST(round(g.PULocationID) AS BIGINT) = p.locationid
JOIN known_zones d ON TRY_CAST(round(g.DOLocationID) AS BIGINT) = d.locationid"""


def join_fhv_zones(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips with zone names at both ends, NULL names written as MISSING."""
    raw = _raw(spark, root)
    d = models.dim_fhv_trips(models.stage_fhv(raw.fhv()), models.dim_zones(raw.zones()))
    return d.select("pickup_datetime", "pulocationid", "dolocationid", "pickup_zone", "dropoff_zone")


JOIN_FHV_ZONES_SQL = f"""WITH {DIM_FHV_TRIPS_STEPS_SQL}
SELECT pickup_datetime, pulocationid, dolocationid, pickup_zone, dropoff_zone FROM dim_fhv_trips"""


# -- aggregates ---------------------------------------------------------------------------------

_TRIP_TABLES = ("yellow_trips", "yellow_trips_v2", "green_trips", "fhv_trips")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw trip table, repeats included."""
    raw = _raw(spark, root)
    out = None
    for t in _TRIP_TABLES:
        part = raw.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


COUNT_ROWS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _TRIP_TABLES)


def count_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a fare of exactly zero, per service."""
    raw = _raw(spark, root)
    y = raw.yellow().agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fares")).select(
        F.lit("yellow").alias("service"), "zero_fares")
    g = raw.green().agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fares")).select(
        F.lit("green").alias("service"), "zero_fares")
    return y.unionByName(g)


COUNT_FILTERED_SQL = f"""{_WITH_YELLOW}
SELECT 'yellow' AS service, count(*) FILTER (WHERE fare_amount = 0) AS zero_fares FROM yellow_raw
UNION ALL SELECT 'green', count(*) FILTER (WHERE fare_amount = 0) FROM green_trips"""


def count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL pickup and drop-off location ids per trip table."""
    raw = _raw(spark, root)
    cols = {"yellow_trips": ("PULocationID", "DOLocationID"), "yellow_trips_v2": ("PULocationID", "DOLocationID"),
            "green_trips": ("PULocationID", "DOLocationID"), "fhv_trips": ("PUlocationID", "DOlocationID")}
    out = None
    for t, (pu, do) in cols.items():
        part = raw.table(t).agg(F.count_distinct(pu).alias("pickups"), F.count_distinct(do).alias("dropoffs")) \
            .select(F.lit(t).alias("table_name"), "pickups", "dropoffs")
        out = part if out is None else out.unionByName(part)
    return out


COUNT_DISTINCT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT {pu}) AS pickups, count(DISTINCT {do}) AS dropoffs FROM {t}"
    for t, pu, do in (("yellow_trips", "PULocationID", "DOLocationID"), ("yellow_trips_v2", "PULocationID", "DOLocationID"),
                      ("green_trips", "PULocationID", "DOLocationID"), ("fhv_trips", "PUlocationID", "DOlocationID")))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per pickup location id; a NULL id is its own group."""
    return _raw(spark, root).yellow().groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))


GROUP_COUNT_SQL = f"{_WITH_YELLOW} SELECT PULocationID, count(*) AS trips FROM yellow_raw GROUP BY PULocationID"


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact decimal sum of total_amount per service, source month and vendor code."""
    raw = _raw(spark, root)

    def per(df: DataFrame, service: str) -> DataFrame:
        return df.groupBy(F.lit(service).alias("service"), F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
                          .alias("source_month"), safe_int("VendorID").alias("vendorid")) \
            .agg(F.sum(to_money("total_amount")).alias("revenue"))
    return per(raw.yellow(), "yellow").unionByName(per(raw.green(), "green"))


GROUP_SUM_SQL = f"""{_WITH_YELLOW}
SELECT 'yellow' AS service, {_MONTH_SQL} AS source_month, TRY_CAST(round(VendorID) AS BIGINT) AS vendorid,
       CAST(sum(TRY_CAST(total_amount AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS revenue FROM yellow_raw GROUP BY ALL
UNION ALL
SELECT 'green', {_MONTH_SQL}, TRY_CAST(round(VendorID) AS BIGINT),
       CAST(sum(TRY_CAST(total_amount AS DECIMAL(38,9))) AS DECIMAL(38,9)) FROM green_trips GROUP BY ALL"""


def ratio_of_sums(spark: SparkSession, root: str) -> DataFrame:
    """Total tips over total fares of green trips per payment code (not a mean of
    ratios), to 4 places; NULL when the fares sum to zero."""
    g = _raw(spark, root).green()
    s = g.groupBy(safe_int("payment_type").alias("payment_type")).agg(
        F.sum(to_money("tip_amount")).alias("tips"), F.sum(to_money("fare_amount")).alias("fares"))
    ratio = F.try_divide(F.col("tips").cast(T.DecimalType(28, 9)), F.col("fares").cast(T.DecimalType(28, 9)))
    return s.select("payment_type", round_half_up(ratio, 4).alias("tip_ratio"))


RATIO_OF_SUMS_SQL = """SELECT TRY_CAST(round(payment_type) AS BIGINT) AS payment_type,
       CAST(round(CAST(sum(TRY_CAST(tip_amount AS DECIMAL(38,9))) AS DOUBLE)
                  / nullif(CAST(sum(TRY_CAST(fare_amount AS DECIMAL(38,9))) AS DOUBLE), 0), 4) AS DECIMAL(38,4))
           AS tip_ratio
FROM green_trips GROUP BY 1"""


def avg_flag(spark: SparkSession, root: str) -> DataFrame:
    """Share of green trips with a positive tip per payment code, to 4 places."""
    g = _raw(spark, root).green()
    s = g.groupBy(safe_int("payment_type").alias("payment_type")).agg(
        F.sum(F.when(F.col("tip_amount") > 0, 1).otherwise(0)).alias("tipped"), F.count(F.lit(1)).alias("n"))
    share = F.try_divide(F.col("tipped").cast(T.DecimalType(20, 0)), F.col("n").cast(T.DecimalType(20, 0)))
    return s.select("payment_type", round_half_up(share, 4).alias("tipped_share"))


AVG_FLAG_SQL = """SELECT TRY_CAST(round(payment_type) AS BIGINT) AS payment_type,
       CAST(round(avg(CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END), 4) AS DECIMAL(38,4)) AS tipped_share
FROM green_trips GROUP BY 1"""


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (vendor, payment type, rate code) combinations of the yellow trips."""
    return _raw(spark, root).yellow().select("VendorID", "payment_type", "RatecodeID").distinct()


DISTINCT_ROWS_SQL = f"{_WITH_YELLOW} SELECT DISTINCT VendorID, payment_type, RatecodeID FROM yellow_raw"


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based p97, p95 and p90 of the yellow fare per source month, one sketch per group."""
    y = _raw(spark, root).yellow().withColumn("source_month", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
    return approx_percentiles(y, ["source_month"], "fare_amount", {"p97": 0.97, "p95": 0.95, "p90": 0.90})


# -- windows ------------------------------------------------------------------------------------

def dedup_row_number(spark: SparkSession, root: str) -> DataFrame:
    """One green trip per (integer vendor, pickup time): the key and the kept row's drop-off."""
    s = models.stage_green(_raw(spark, root).green())
    return s.select("vendorid", "pickup_datetime", "dropoff_datetime", "total_amount")


DEDUP_ROW_NUMBER_SQL = (f"WITH {STAGE_GREEN_STEPS_SQL} "
                        "SELECT vendorid, pickup_datetime, dropoff_datetime, total_amount FROM stage_green")


def lag_prior_year(spark: SparkSession, root: str) -> DataFrame:
    """Green trips per pickup month, with the count of the same month in the
    nearest earlier year that has one."""
    g = _raw(spark, root).green()
    c = g.groupBy(F.year("lpep_pickup_datetime").cast("long").alias("year"),
                  F.month("lpep_pickup_datetime").cast("long").alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("month").orderBy("year")
    return c.withColumn("trips_prior_year", F.lag("trips").over(w))


LAG_PRIOR_YEAR_SQL = """WITH c AS (SELECT CAST(year(lpep_pickup_datetime) AS BIGINT) AS year,
       CAST(month(lpep_pickup_datetime) AS BIGINT) AS month, count(*) AS trips FROM green_trips GROUP BY ALL)
SELECT *, lag(trips) OVER (PARTITION BY month ORDER BY year) AS trips_prior_year FROM c"""


def _fhv_durations(raw: RawTrips) -> DataFrame:
    d = models.dim_fhv_trips(models.stage_fhv(raw.fhv()), models.dim_zones(raw.zones()))
    return d.withColumn("duration", duration_seconds("pickup_datetime", "dropoff_datetime"))


def percentile_cont_window(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated p90 for-hire duration per year, month and location-id
    pair, rounded to 4 places (NULL when no trip has a drop-off)."""
    t = _fhv_durations(_raw(spark, root))
    keys = ["year", "month", "pulocationid", "dolocationid"]
    p = continuous_percentiles(t, keys, "duration", {"p90": 0.9}, null_groups=True)
    return p.select(*keys, F.round("p90", 4).alias("p90"))


_FHV_DURATION_SQL = f"""WITH {DIM_FHV_TRIPS_STEPS_SQL},
d AS (SELECT *, date_diff('second', date_trunc('second', pickup_datetime),
                          date_trunc('second', dropoff_datetime)) AS duration FROM dim_fhv_trips)"""

PERCENTILE_CONT_WINDOW_SQL = f"""{_FHV_DURATION_SQL}
SELECT year, month, pulocationid, dolocationid, round(quantile_cont(duration, 0.9), 4) AS p90
FROM d GROUP BY ALL"""


def rank_desc(spark: SparkSession, root: str) -> DataFrame:
    """For-hire destinations ranked within each pickup zone and month by trips,
    descending; ties share a rank and leave gaps."""
    t = _fhv_durations(_raw(spark, root))
    c = t.groupBy("year", "month", "pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year", "month", "pickup_zone").orderBy(F.col("trips").desc())
    return c.withColumn("trip_rank", F.rank().over(w).cast("long"))


RANK_DESC_SQL = f"""{_FHV_DURATION_SQL},
c AS (SELECT year, month, pickup_zone, dropoff_zone, count(*) AS trips FROM d GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY year, month, pickup_zone ORDER BY trips DESC) AS trip_rank FROM c"""


# -- sorts and limits -------------------------------------------------------------------------------

def sort_keys(spark: SparkSession, root: str) -> DataFrame:
    """Green trips per pickup year, month and payment code, sorted ascending by those keys."""
    g = _raw(spark, root).green()
    return g.groupBy(F.year("lpep_pickup_datetime").cast("long").alias("year"),
                     F.month("lpep_pickup_datetime").cast("long").alias("month"),
                     safe_int("payment_type").alias("payment_type")) \
        .agg(F.count(F.lit(1)).alias("trips")).orderBy("year", "month", "payment_type")


SORT_KEYS_SQL = """SELECT CAST(year(lpep_pickup_datetime) AS BIGINT) AS year,
       CAST(month(lpep_pickup_datetime) AS BIGINT) AS month, TRY_CAST(round(payment_type) AS BIGINT) AS payment_type,
       count(*) AS trips
FROM green_trips GROUP BY ALL ORDER BY year, month, payment_type"""


def sort_desc(spark: SparkSession, root: str) -> DataFrame:
    """Green trips per pickup borough, most first; a NULL count would sort first."""
    raw = _raw(spark, root)
    z = raw.zones().select("locationid", "borough")
    t = attach(raw.green(), z, "PULocationID", "locationid", {"borough": "pickup_borough"}, "left")
    return t.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trips")) \
        .orderBy(F.col("trips").desc_nulls_first(), F.col("pickup_borough").asc_nulls_first())


SORT_DESC_SQL = """SELECT z.borough AS pickup_borough, count(*) AS trips
FROM green_trips g LEFT JOIN taxi_zones z ON g.PULocationID = z.locationid
GROUP BY 1 ORDER BY trips DESC NULLS FIRST, pickup_borough NULLS FIRST"""


def nth_per_group(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Per year, month and pickup zone, the for-hire destinations ranked n-th by trips."""
    t = _fhv_durations(_raw(spark, root))
    c = t.groupBy("year", "month", "pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    return nth_rank_per_group(c, ["year", "month", "pickup_zone"], [F.col("trips").desc()], n)


NTH_PER_GROUP_SQL = f"""{_FHV_DURATION_SQL},
c AS (SELECT year, month, pickup_zone, dropoff_zone, count(*) AS trips FROM d GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY year, month, pickup_zone ORDER BY trips DESC) AS rk FROM c)
SELECT year, month, pickup_zone, dropoff_zone, trips FROM r WHERE rk = 2"""


# -- union --------------------------------------------------------------------------------------

def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips stacked by name, duplicates kept, with their service."""
    raw = _raw(spark, root)
    cols = ["tripid", "vendorid", "pickup_datetime", "total_amount"]
    g = models.stage_green(raw.green()).select(F.lit("Green").alias("service_type"), *cols)
    y = models.stage_yellow(raw.yellow()).select(F.lit("Yellow").alias("service_type"), *cols)
    return g.unionByName(y)


UNION_ALL_SQL = f"""WITH {STAGE_YELLOW_STEPS_SQL},{STAGE_GREEN_STEPS_SQL}
SELECT 'Green' AS service_type, tripid, vendorid, pickup_datetime, total_amount FROM stage_green
UNION ALL
SELECT 'Yellow', tripid, vendorid, pickup_datetime, total_amount FROM stage_yellow"""


# -- column functions -----------------------------------------------------------------------------

def safe_cast_int(spark: SparkSession, root: str) -> DataFrame:
    """Yellow ids and codes as integers: rounded half away from zero, NULL when not representable."""
    y = _raw(spark, root).yellow()
    cols = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "payment_type"]
    return y.select(*[safe_int(c, T.DoubleType()).alias(c.lower()) for c in cols])


SAFE_CAST_INT_SQL = f"""{_WITH_YELLOW}
SELECT TRY_CAST(round(VendorID) AS BIGINT) AS vendorid, TRY_CAST(round(RatecodeID) AS BIGINT) AS ratecodeid,
       TRY_CAST(round(PULocationID) AS BIGINT) AS pulocationid, TRY_CAST(round(DOLocationID) AS BIGINT) AS dolocationid,
       TRY_CAST(round(passenger_count) AS BIGINT) AS passenger_count,
       TRY_CAST(round(payment_type) AS BIGINT) AS payment_type
FROM yellow_raw"""


def safe_cast_date(spark: SparkSession, root: str) -> DataFrame:
    """Pickup times and CSV pickup text as dates, NULL when the text is not a date."""
    raw = _raw(spark, root)
    lines = raw.csv_lines().where(F.col("line_no") > 1).select(
        "file_name", "line_no", F.get(F.split("line", ","), 1).alias("text"))
    day = F.substring("text", 1, 10)
    # A cast alone would also take a bare year, or a year and month.
    return lines.select("file_name", "line_no",
                        F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date")).alias("pickup_date"))


SAFE_CAST_DATE_SQL = """SELECT file_name, line_no,
       TRY_CAST(substring(string_split(line, ',')[2], 1, 10) AS DATE) AS pickup_date
FROM trip_csv_lines WHERE line_no > 1"""


def cast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Yellow money and distance as exact decimal(38,9)."""
    y = _raw(spark, root).yellow()
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    return y.select(*[to_money(c).alias(c) for c in cols])


CAST_NUMERIC_SQL = f"""{_WITH_YELLOW}
SELECT TRY_CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, TRY_CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       TRY_CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount, TRY_CAST(total_amount AS DECIMAL(38,9)) AS total_amount
FROM yellow_raw"""


def cast_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Green pickup and drop-off as zone-less timestamps."""
    g = _raw(spark, root).green()
    return g.select(F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
                    F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"))


CAST_TIMESTAMP_SQL = """SELECT CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime FROM green_trips"""


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """The pickup text of every CSV data line parsed as yyyy-MM-dd HH:mm:ss, NULL when impossible."""
    lines = _raw(spark, root).csv_lines().where(F.col("line_no") > 1)
    text = F.get(F.split("line", ","), 1)
    return lines.select("file_name", "line_no",
                        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("pickup"))


PARSE_TIMESTAMP_SQL = """SELECT file_name, line_no,
       CASE WHEN regexp_full_match(string_split(line, ',')[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(string_split(line, ',')[2], '%Y-%m-%d %H:%M:%S') END AS pickup
FROM trip_csv_lines WHERE line_no > 1"""


def date_of_pickup(spark: SparkSession, root: str) -> DataFrame:
    """The calendar date of every for-hire pickup."""
    return _raw(spark, root).fhv().select(date_of("pickup_datetime").alias("pickup_date"))


DATE_OF_SQL = "SELECT CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_trips"


def extract_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter and month of every green pickup."""
    g = _raw(spark, root).green()
    return g.select(F.year("lpep_pickup_datetime").cast("long").alias("year"),
                    F.quarter("lpep_pickup_datetime").cast("long").alias("quarter"),
                    F.month("lpep_pickup_datetime").cast("long").alias("month"))


EXTRACT_PARTS_SQL = """SELECT CAST(year(lpep_pickup_datetime) AS BIGINT) AS year,
       CAST(quarter(lpep_pickup_datetime) AS BIGINT) AS quarter, CAST(month(lpep_pickup_datetime) AS BIGINT) AS month
FROM green_trips"""


def diff_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Signed whole seconds from pickup to drop-off of every for-hire trip (NULL without drop-off)."""
    f = _raw(spark, root).fhv()
    return f.select("pickup_datetime", duration_seconds("pickup_datetime", "dropOff_datetime").alias("seconds"))


DIFF_SECONDS_SQL = """SELECT pickup_datetime, date_diff('second', date_trunc('second', pickup_datetime),
       date_trunc('second', dropOff_datetime)) AS seconds FROM fhv_trips"""


def month_label_of(spark: SparkSession, root: str) -> DataFrame:
    """The YYYY-MM label of every yellow pickup and of its delivering file."""
    y = _raw(spark, root).yellow()
    return y.select(month_label("tpep_pickup_datetime").alias("pickup_month"),
                    F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("file_month"))


MONTH_LABEL_SQL = f"""{_WITH_YELLOW}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, {_MONTH_SQL} AS file_month FROM yellow_raw"""


def string_replace(spark: SparkSession, root: str) -> DataFrame:
    """The service zone of each green pickup with Boro replaced by Green."""
    raw = _raw(spark, root)
    z = raw.zones().select("locationid", "service_zone")
    t = attach(raw.green(), z, "PULocationID", "locationid", {"service_zone": "service_zone"}, "left")
    return t.select("lpep_pickup_datetime",
                    F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"))


STRING_REPLACE_SQL = """SELECT g.lpep_pickup_datetime, replace(z.service_zone, 'Boro', 'Green') AS service_zone
FROM green_trips g LEFT JOIN taxi_zones z ON g.PULocationID = z.locationid"""


def string_lower(spark: SparkSession, root: str) -> DataFrame:
    """Every for-hire dispatching base number in lower case."""
    return _raw(spark, root).fhv().select(F.lower("dispatching_base_num").alias("base"))


STRING_LOWER_SQL = "SELECT lower(dispatching_base_num) AS base FROM fhv_trips"


def coalesce_default(spark: SparkSession, root: str) -> DataFrame:
    """Yellow payment types with NULL defaulted to 0."""
    y = _raw(spark, root).yellow()
    return y.select(F.coalesce(safe_int("payment_type"), F.lit(0).cast("long")).alias("payment_type"))


COALESCE_DEFAULT_SQL = f"{_WITH_YELLOW} SELECT coalesce(TRY_CAST(round(payment_type) AS BIGINT), 0) AS payment_type FROM yellow_raw"


def case_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 for a yellow trip with a positive tip, 0 otherwise (a NULL tip included)."""
    y = _raw(spark, root).table("yellow_trips")
    return y.select("tip_amount", F.when(F.col("tip_amount") > 0, 1).otherwise(0).alias("tipped"))


CASE_FLAG_SQL = "SELECT tip_amount, CASE WHEN tip_amount > 0 THEN 1 ELSE 0 END AS tipped FROM yellow_trips"


def payment_type_description(spark: SparkSession, root: str) -> DataFrame:
    """Every green payment code and its description (EMPTY for other codes and NULL)."""
    g = _raw(spark, root).green()
    code = F.coalesce(safe_int("payment_type"), F.lit(0).cast("long"))
    return g.select(code.alias("payment_type"), payment_description(code).alias("payment_type_description"))


PAYMENT_DESCRIPTION_SQL = """SELECT coalesce(TRY_CAST(round(payment_type) AS BIGINT), 0) AS payment_type,
       CASE coalesce(TRY_CAST(round(payment_type) AS BIGINT), 0) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            ELSE 'EMPTY' END AS payment_type_description
FROM green_trips"""


def round_to(spark: SparkSession, root: str) -> DataFrame:
    """Green totals rounded half away from zero to 1 and to 0 decimal places."""
    g = _raw(spark, root).green()
    m = to_money("total_amount")
    return g.select(round_half_up(m, 1).alias("total_1"), round_half_up(m, 0).alias("total_0"))


ROUND_TO_SQL = """SELECT CAST(round(TRY_CAST(total_amount AS DECIMAL(38,9)), 1) AS DECIMAL(38,1)) AS total_1,
       CAST(round(TRY_CAST(total_amount AS DECIMAL(38,9)), 0) AS DECIMAL(38,0)) AS total_0 FROM green_trips"""


def safe_divide(spark: SparkSession, root: str) -> DataFrame:
    """Tip over fare of every green trip, NULL when the fare is zero or NULL."""
    g = _raw(spark, root).green()
    return g.select(F.try_divide(F.col("tip_amount"), F.col("fare_amount")).alias("tip_per_fare"))


SAFE_DIVIDE_SQL = "SELECT tip_amount / nullif(fare_amount, 0) AS tip_per_fare FROM green_trips"


def growth_pct(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per pickup year and the percentage change from the previous
    year present, to 2 places."""
    y = _raw(spark, root).yellow()
    c = y.groupBy(F.year("tpep_pickup_datetime").cast("long").alias("year")).agg(F.count(F.lit(1)).alias("trips"))
    c = c.withColumn("prev", F.lag("trips").over(Window.orderBy("year")))
    ratio = F.try_divide(F.col("trips").cast(T.DecimalType(20, 0)), F.col("prev").cast(T.DecimalType(20, 0)))
    return c.select("year", "trips", round_half_up((ratio - F.lit(1)) * F.lit(100), 2).alias("growth_pct"))


GROWTH_PCT_SQL = f"""{_WITH_YELLOW},
c AS (SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS year, count(*) AS trips FROM yellow_raw GROUP BY 1),
l AS (SELECT *, lag(trips) OVER (ORDER BY year) AS prev FROM c)
SELECT year, trips, CAST(round((CAST(trips AS DECIMAL(38,18)) / prev - 1) * 100, 2) AS DECIMAL(38,2)) AS growth_pct
FROM l"""


def array_offset(spark: SparkSession, root: str) -> DataFrame:
    """The zero-based element 2 of each for-hire file name split on underscores (its month part)."""
    f = _raw(spark, root).table("fhv_trips")
    return f.select(F.get(F.split("source_file", "_"), 2).alias("name_part"))


ARRAY_OFFSET_SQL = "SELECT string_split(source_file, '_')[3] AS name_part FROM fhv_trips"


def surrogate_key_of(spark: SparkSession, root: str) -> DataFrame:
    """The trip id of every yellow row with a vendor: MD5 of the integer vendor and the pickup time."""
    y = _raw(spark, root).yellow().where(F.col("VendorID").isNotNull())
    v = safe_int("VendorID", T.DoubleType())
    return y.select(v.alias("vendorid"), "tpep_pickup_datetime",
                    surrogate_key(v, timestamp_text("tpep_pickup_datetime")).alias("tripid"))


SURROGATE_KEY_SQL = f"""{_WITH_YELLOW}
SELECT TRY_CAST(round(VendorID) AS BIGINT) AS vendorid, tpep_pickup_datetime,
       md5(concat_ws('-', coalesce(CAST(TRY_CAST(round(VendorID) AS BIGINT) AS VARCHAR), '_null_'),
                     strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'))) AS tripid
FROM yellow_raw WHERE VendorID IS NOT NULL"""
