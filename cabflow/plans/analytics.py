"""Analytic reports over the trip facts and the for-hire trips.

All reports group by a handful of low-cardinality keys (service, month,
zone, borough), so they aggregate map-side before the shuffle and move one
row per group and task.  Zone attributes come from the 265-row zone
dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import duration_seconds, round_half_up
from cabflow.operators.dimension import attach
from cabflow.operators.percentiles import approx_percentiles, continuous_percentiles
from cabflow.operators.ranking import top_k_per_group
from cabflow.plans.models import DIM_FHV_TRIPS_STEPS_SQL, FACT_TRIPS_STEPS_SQL, STAGE_FHV_STEPS_SQL
from cabflow.plans.reports import pickup_date_between
from cabflow.schemas import MONEY

AIRPORT_SERVICE_ZONES = ("Airports", "Portside")


def _ym(ts: str = "pickup_datetime") -> list[Column]:
    return [F.year(ts).cast("long").alias("year"), F.month(ts).cast("long").alias("month")]


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def airport_trip_share(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per service and pickup month: trips, trips starting or ending in an airport
    service zone, their share and their revenue (0 if none)."""
    z = dim.select("locationid", "service_zone")
    t = attach(facts, z, "pickup_locationid", "locationid", {"service_zone": "__psz"}, "left")
    t = attach(t, z, "dropoff_locationid", "locationid", {"service_zone": "__dsz"}, "left")
    airport = F.col("__psz").isin(*AIRPORT_SERVICE_ZONES) | F.col("__dsz").isin(*AIRPORT_SERVICE_ZONES)
    g = t.groupBy("service_type", *_ym()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(airport, F.lit(False))).alias("airport_trips"),
        F.sum(F.when(airport, F.col("total_amount"))).alias("__rev"),
    )
    return g.select("service_type", "year", "month", "trips", "airport_trips",
                    _ratio(F.col("airport_trips"), F.col("trips")).alias("airport_share"),
                    F.coalesce(F.col("__rev"), F.lit(0).cast(MONEY)).cast(MONEY).alias("airport_revenue"))


def busiest_routes_topk(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup/drop-off zone pairs with most trips per service and month;
    ties by pickup then drop-off id."""
    g = facts.groupBy("service_type", *_ym(), "pickup_locationid", "dropoff_locationid").agg(
        F.count(F.lit(1)).alias("trips"))
    top = top_k_per_group(g, ["service_type", "year", "month"],
                          [F.col("trips").desc(), F.col("pickup_locationid").asc(), F.col("dropoff_locationid").asc()],
                          k, "route_rank")
    return top.select("service_type", "year", "month", F.col("route_rank").cast("int"),
                      "pickup_locationid", "dropoff_locationid", "trips")


def longest_trips_topk(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k longest trips by distance per service and pickup month (ties by trip id)."""
    t = facts.select("service_type", *_ym(), "tripid", "trip_distance", "total_amount")
    top = top_k_per_group(t, ["service_type", "year", "month"],
                          [F.col("trip_distance").desc_nulls_last(), F.col("tripid").asc()], k, "position")
    return top.select("service_type", "year", "month", F.col("position").cast("int"), "tripid",
                      "trip_distance", "total_amount")


def monthly_trip_yoy_growth(facts: DataFrame, start: str = "2019-01-01", end: str = "2020-12-31") -> DataFrame:
    """Trips per service and month, the same month a year earlier, and the percentage change."""
    g = pickup_date_between(facts, start, end).groupBy("service_type", *_ym()).agg(
        F.count(F.lit(1)).alias("trips"))
    prev = g.select("service_type", (F.col("year") + 1).alias("year"), "month",
                    F.col("trips").alias("trips_prev_year"))
    j = g.join(prev, ["service_type", "year", "month"], "left")
    ratio = F.try_divide(F.col("trips").cast(T.DecimalType(20, 0)), F.col("trips_prev_year").cast(T.DecimalType(20, 0)))
    return j.select("service_type", "year", "month", "trips", "trips_prev_year",
                    round_half_up((ratio - F.lit(1)) * F.lit(100), 2).alias("growth_pct"))


def rolling_7day_revenue(facts: DataFrame, start: str = "2019-01-01", end: str = "2020-12-31",
                         services: tuple[str, ...] = ("Green", "Yellow")) -> DataFrame:
    """Daily revenue per service for every day from start to end (0 on days
    without trips) and the sum over that day and the six before it."""
    daily = pickup_date_between(facts, start, end).groupBy(
        "service_type", F.to_date("pickup_datetime").alias("pickup_date")
    ).agg(F.sum("total_amount").alias("__rev"))
    spine = daily.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in services])).alias("service_type"),
    ).select("service_type", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("pickup_date"))
    d = spine.join(daily, ["service_type", "pickup_date"], "left").withColumn(
        "revenue", F.coalesce(F.col("__rev"), F.lit(0).cast(MONEY)).cast(MONEY))
    w = Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(-6, 0)
    return d.select("service_type", "pickup_date", "revenue",
                    F.sum("revenue").over(w).cast(MONEY).alias("revenue_7d"))


def fhv_duration_stats(fhv_trips: DataFrame) -> DataFrame:
    """Per year, month and pickup borough: trips with a drop-off, mean, min and
    max duration in seconds, negative durations and the interpolated median."""
    t = fhv_trips.where(F.col("dropoff_datetime").isNotNull()).select(
        "year", "month", "pickup_borough",
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration"))
    keys = ["year", "month", "pickup_borough"]
    stats = continuous_percentiles(t, keys, "duration", {"median_seconds": 0.5}, also={
        "trips": lambda seconds, trips: F.sum(trips),
        "mean_seconds": lambda seconds, trips: F.sum(seconds * trips).cast("double") / F.sum(trips),
        "min_seconds": lambda seconds, trips: F.min(seconds),
        "max_seconds": lambda seconds, trips: F.max(seconds),
        "negative_trips": lambda seconds, trips: F.sum(F.when(seconds < 0, trips).otherwise(0)),
    })
    return stats.select(*keys, "trips", "mean_seconds", "min_seconds", "max_seconds", "negative_trips", "median_seconds")


def zone_service_mix(facts: DataFrame, fhv_trips: DataFrame) -> DataFrame:
    """Per pickup zone: yellow, green and for-hire trips, total and shares."""
    t = facts.select(F.col("pickup_locationid").alias("locationid"), "service_type").unionByName(
        fhv_trips.select(F.col("pulocationid").alias("locationid"), F.lit("FHV").alias("service_type")))
    g = t.groupBy("locationid").agg(
        F.count_if(F.col("service_type") == "Yellow").alias("yellow"),
        F.count_if(F.col("service_type") == "Green").alias("green"),
        F.count_if(F.col("service_type") == "FHV").alias("fhv"),
        F.count(F.lit(1)).alias("total"),
    )
    return g.select("locationid", "yellow", "green", "fhv", "total",
                    *[_ratio(F.col(c), F.col("total")).alias(f"{c}_share") for c in ("yellow", "green", "fhv")])


def tip_percentage_histogram(facts: DataFrame, width: int = 5, cap: int = 50) -> DataFrame:
    """Card-paid trips with a positive fare per service, month and tip-percentage
    bucket: bucket = width * floor(100 * tip / fare / width), from 0 to ``cap``
    (``cap`` meaning that much or more)."""
    t = facts.where((F.col("payment_type_description") == "Credit card") & (F.col("fare_amount") > 0))
    # Exact integral division of the decimals; truncation equals floor for the
    # non-negative values kept, and negative tips clamp to 0 either way.
    raw_bucket = F.expr(f"(tip_amount * 100) div (fare_amount * {int(width)})") * F.lit(int(width))
    bucket = (F.when(raw_bucket.isNull(), F.lit(None))
              .when(raw_bucket < 0, F.lit(0))
              .when(raw_bucket > cap, F.lit(cap))
              .otherwise(raw_bucket)).cast("int")
    return t.groupBy("service_type", *_ym(), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))


def hourly_zone_demand(facts: DataFrame) -> DataFrame:
    """Pickups, revenue and yellow pickups per pickup zone, date and hour."""
    return facts.groupBy(
        "pickup_locationid",
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.hour("pickup_datetime").cast("int").alias("pickup_hour"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.count_if(F.col("service_type") == "Yellow").alias("yellow_trips"),
    )


def borough_flow_matrix(facts: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per service, month and (pickup, drop-off) borough pair."""
    return facts.groupBy("service_type", *_ym(), "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
    )


def revenue_by_payment_type(facts: DataFrame) -> DataFrame:
    """Trips and fare, tip and total sums per service, month and payment description."""
    return facts.groupBy("service_type", *_ym(), "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fares"),
        F.sum("tip_amount").alias("tips"),
        F.sum("total_amount").alias("totals"),
    )


def average_speed_by_borough(facts: DataFrame, max_hours: int = 24) -> DataFrame:
    """Mean of trip speeds and overall speed (total miles over total hours) per
    service, pickup borough and month, over trips with a positive duration of at
    most ``max_hours`` and a positive distance."""
    secs = duration_seconds("pickup_datetime", "dropoff_datetime")
    t = facts.withColumn("__s", secs).where(
        (F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("__s") > 0)
        & (F.col("__s") <= max_hours * 3600) & (F.col("trip_distance") > 0))
    hours = F.col("__s").cast("double") / 3600.0
    dist = F.col("trip_distance").cast("double")
    g = t.groupBy("service_type", "pickup_borough", *_ym()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(dist / hours).alias("mean_mph"),
        F.sum(dist).alias("__d"),
        F.sum(hours).alias("__h"),
    )
    return g.select("service_type", "pickup_borough", "year", "month", "trips", "mean_mph",
                    (F.col("__d") / F.col("__h")).alias("overall_mph"))


def normalized_base(col: str = "dispatching_base_num") -> Column:
    """A base number with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def fhv_base_monthly_volume(staged_fhv: DataFrame) -> DataFrame:
    """Per normalized dispatching base and pickup month: trips, shared rides and
    trips with a pickup zone."""
    return staged_fhv.groupBy(normalized_base().alias("base"), *_ym()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_rides"),
        F.count_if(F.col("pulocationid").isNotNull()).alias("with_pickup_zone"),
    )


# -- approximate answers ----------------------------------------------------------

def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, drop-off) pairs per service and source month.

    Input: ``service``, ``source_month``, ``pu``, ``do``.  HyperLogLog++
    sketches merge map-side, so each task ships one small sketch per group.
    """
    r = trips.where(F.col("pu").isNotNull() & F.col("do").isNotNull())
    return r.groupBy("service", "source_month").agg(
        F.approx_count_distinct(F.struct("pu", "do"), rsd).cast("long").alias("routes"))


def approx_zone_median_fare(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and sketch-based median fare per service and pickup zone
    over trips with a positive fare."""
    t = facts.where(F.col("fare_amount") > 0)
    keys = ["service_type", "pickup_locationid"]
    med = approx_percentiles(t, keys, "fare_amount", {"median_fare": 0.5}, accuracy, count="trips")
    return med.select(*keys, "trips", F.col("median_fare").cast(MONEY))


def route_duration_percentiles(facts: DataFrame) -> DataFrame:
    """Per service, pickup month and (pickup, drop-off) zone pair: trips with a
    drop-off and the exact interpolated median and p90 duration in seconds.

    Durations come from whole seconds, so zero and negative ones count.  Values
    are counted per (route, duration) before any window runs, so a busy route
    never gathers its trips in one task.
    """
    t = facts.where(F.col("dropoff_datetime").isNotNull()).select(
        "service_type", *_ym(), "pickup_locationid", "dropoff_locationid",
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration"))
    keys = ["service_type", "year", "month", "pickup_locationid", "dropoff_locationid"]
    p = continuous_percentiles(t, keys, "duration", {"p50_seconds": 0.5, "p90_seconds": 0.9},
                               also={"trips": lambda seconds, trips: F.sum(trips)})
    return p.select(*keys, "trips", "p50_seconds", "p90_seconds")


# -- the exact reports in plain SQL over the raw tables (DuckDB dialect) -----------

_YM = "CAST(year(pickup_datetime) AS BIGINT) AS year, CAST(month(pickup_datetime) AS BIGINT) AS month"

AIRPORT_TRIP_SHARE_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
t AS (
    SELECT f.service_type, {_YM}, f.total_amount,
           coalesce(pz.service_zone IN ('Airports', 'Portside') OR dz.service_zone IN ('Airports', 'Portside'),
                    false) AS airport
    FROM fact_trips f
    LEFT JOIN dim_zones pz ON f.pickup_locationid = pz.locationid
    LEFT JOIN dim_zones dz ON f.dropoff_locationid = dz.locationid
)
SELECT service_type, year, month, count(*) AS trips, count(*) FILTER (WHERE airport) AS airport_trips,
       CAST(count(*) FILTER (WHERE airport) AS DOUBLE) / count(*) AS airport_share,
       CAST(coalesce(sum(total_amount) FILTER (WHERE airport), 0) AS DECIMAL(38,9)) AS airport_revenue
FROM t GROUP BY ALL"""

BUSIEST_ROUTES_TOPK_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
g AS (SELECT service_type, {_YM}, pickup_locationid, dropoff_locationid, count(*) AS trips
      FROM fact_trips GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY service_type, year, month
                                   ORDER BY trips DESC, pickup_locationid, dropoff_locationid) AS route_rank
      FROM g)
SELECT service_type, year, month, CAST(route_rank AS INTEGER) AS route_rank, pickup_locationid,
       dropoff_locationid, trips
FROM r WHERE route_rank <= 10"""

LONGEST_TRIPS_TOPK_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
r AS (SELECT service_type, {_YM}, tripid, trip_distance, total_amount,
             row_number() OVER (PARTITION BY service_type, year(pickup_datetime), month(pickup_datetime)
                                ORDER BY trip_distance DESC NULLS LAST, tripid) AS position
      FROM fact_trips)
SELECT service_type, year, month, CAST(position AS INTEGER) AS position, tripid, trip_distance, total_amount
FROM r WHERE position <= 10"""

MONTHLY_TRIP_YOY_GROWTH_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
g AS (SELECT service_type, {_YM}, count(*) AS trips FROM fact_trips
      WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
      GROUP BY ALL)
SELECT a.service_type, a.year, a.month, a.trips, b.trips AS trips_prev_year,
       CAST(round((CAST(a.trips AS DECIMAL(38,18)) / b.trips - 1) * 100, 2) AS DECIMAL(38,2)) AS growth_pct
FROM g a LEFT JOIN g b ON a.service_type = b.service_type AND a.month = b.month AND a.year = b.year + 1"""

ROLLING_7DAY_REVENUE_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
daily AS (SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, sum(total_amount) AS rev
          FROM fact_trips
          WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
          GROUP BY ALL),
spine AS (SELECT s.service_type, CAST(d.day AS DATE) AS pickup_date
          FROM (VALUES ('Green'), ('Yellow')) s(service_type),
               generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) d(day)),
j AS (SELECT spine.service_type, spine.pickup_date,
             CAST(coalesce(daily.rev, 0) AS DECIMAL(38,9)) AS revenue
      FROM spine LEFT JOIN daily USING (service_type, pickup_date))
SELECT service_type, pickup_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY service_type ORDER BY pickup_date
                               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,9)) AS revenue_7d
FROM j"""

FHV_DURATION_STATS_SQL = f"""
WITH {DIM_FHV_TRIPS_STEPS_SQL},
d AS (SELECT year, month, pickup_borough,
             date_diff('second', date_trunc('second', pickup_datetime),
                       date_trunc('second', dropoff_datetime)) AS duration
      FROM dim_fhv_trips WHERE dropoff_datetime IS NOT NULL)
SELECT year, month, pickup_borough, count(*) AS trips, avg(duration) AS mean_seconds,
       min(duration) AS min_seconds, max(duration) AS max_seconds,
       count(*) FILTER (WHERE duration < 0) AS negative_trips,
       quantile_cont(duration, 0.5) AS median_seconds
FROM d GROUP BY ALL"""

ZONE_SERVICE_MIX_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},{STAGE_FHV_STEPS_SQL},
fhv AS (SELECT f.pulocationid FROM stage_fhv f
        JOIN known_zones pz ON f.pulocationid = pz.locationid
        JOIN known_zones dz ON f.dolocationid = dz.locationid),
t AS (SELECT pickup_locationid AS locationid, service_type FROM fact_trips
      UNION ALL SELECT pulocationid, 'FHV' FROM fhv),
g AS (SELECT locationid, count(*) FILTER (WHERE service_type = 'Yellow') AS yellow,
             count(*) FILTER (WHERE service_type = 'Green') AS green,
             count(*) FILTER (WHERE service_type = 'FHV') AS fhv, count(*) AS total
      FROM t GROUP BY locationid)
SELECT *, CAST(yellow AS DOUBLE) / total AS yellow_share, CAST(green AS DOUBLE) / total AS green_share,
       CAST(fhv AS DOUBLE) / total AS fhv_share
FROM g"""

TIP_PERCENTAGE_HISTOGRAM_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
t AS (SELECT service_type, {_YM},
             (CAST(tip_amount * 1000000000 AS HUGEINT) * 100)
                 // (CAST(fare_amount * 1000000000 AS HUGEINT) * 5) * 5 AS b
      FROM fact_trips WHERE payment_type_description = 'Credit card' AND fare_amount > 0)
SELECT service_type, year, month,
       CAST(CASE WHEN b IS NULL THEN NULL WHEN b < 0 THEN 0 WHEN b > 50 THEN 50 ELSE b END AS INTEGER) AS bucket,
       count(*) AS trips
FROM t GROUP BY ALL"""

HOURLY_ZONE_DEMAND_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL}
SELECT pickup_locationid, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue,
       count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_trips
FROM fact_trips GROUP BY ALL"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL}
SELECT service_type, {_YM}, pickup_borough, dropoff_borough, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue, avg(CAST(trip_distance AS DOUBLE)) AS mean_distance
FROM fact_trips GROUP BY ALL"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL}
SELECT service_type, {_YM}, payment_type_description, count(*) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(38,9)) AS fares, CAST(sum(tip_amount) AS DECIMAL(38,9)) AS tips,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS totals
FROM fact_trips GROUP BY ALL"""

AVERAGE_SPEED_BY_BOROUGH_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
t AS (SELECT service_type, pickup_borough, {_YM}, CAST(trip_distance AS DOUBLE) AS dist,
             date_diff('second', date_trunc('second', pickup_datetime),
                       date_trunc('second', dropoff_datetime)) / 3600.0 AS hours
      FROM fact_trips
      WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0
        AND date_diff('second', date_trunc('second', pickup_datetime),
                      date_trunc('second', dropoff_datetime)) BETWEEN 1 AND 86400)
SELECT service_type, pickup_borough, year, month, count(*) AS trips, avg(dist / hours) AS mean_mph,
       sum(dist) / sum(hours) AS overall_mph
FROM t GROUP BY ALL"""

FHV_BASE_MONTHLY_VOLUME_SQL = f"""
WITH {STAGE_FHV_STEPS_SQL}
SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base, {_YM},
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = 1) AS shared_rides,
       count(*) FILTER (WHERE pulocationid IS NOT NULL) AS with_pickup_zone
FROM stage_fhv GROUP BY ALL"""


# -- zone flow graphs -----------------------------------------------------------------

def zone_flow_pagerank(facts: DataFrame, dim: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of known zones over the trip-weighted pickup-to-drop-off graph
    (self-loops included), with the position by rank (ties by id)."""
    from cabflow.operators.graph import pagerank
    from cabflow.plans.models import known_zones
    nodes = known_zones(dim).select(F.col("locationid").alias("id"))
    edges = facts.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))
    ranks = pagerank(nodes, edges, damping, tol)
    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return ranks.select(F.col("id").alias("locationid"), "rank",
                        F.row_number().over(w).cast("int").alias("position"))


def zone_flow_components(facts: DataFrame, dim: DataFrame, m: int = 1000) -> DataFrame:
    """Connected groups of known zones linked by at least ``m`` trips in either
    direction together; every zone is a node, linked or not."""
    from cabflow.operators.graph import connected_components
    from cabflow.plans.models import known_zones
    nodes = known_zones(dim).select(F.col("locationid").alias("id"))
    pairs = facts.where(F.col("pickup_locationid") != F.col("dropoff_locationid")).select(
        F.least("pickup_locationid", "dropoff_locationid").alias("a"),
        F.greatest("pickup_locationid", "dropoff_locationid").alias("b"))
    links = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("trips")).where(F.col("trips") >= m)
    comps = connected_components(nodes, links.select("a", "b"))
    return comps.select(F.col("id").alias("locationid"), "component", "component_size")

ROUTE_DURATION_PERCENTILES_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
d AS (SELECT service_type, {_YM}, pickup_locationid, dropoff_locationid,
             date_diff('second', date_trunc('second', pickup_datetime),
                       date_trunc('second', dropoff_datetime)) AS duration
      FROM fact_trips WHERE dropoff_datetime IS NOT NULL)
SELECT service_type, year, month, pickup_locationid, dropoff_locationid, count(*) AS trips,
       quantile_cont(duration, 0.5) AS p50_seconds, quantile_cont(duration, 0.9) AS p90_seconds
FROM d GROUP BY ALL"""
