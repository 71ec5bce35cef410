"""Serving reports over the trip facts and the raw yellow trips.

* ``quarterly_revenue``        -- revenue per service and quarter with year-over-year growth
* ``monthly_fare_percentiles`` -- p97, p95, p90 fares per service and month (approximate or exact)
* ``fhv_traveltime_p90``       -- destinations with the n-th longest p90 for-hire trip time
* ``tip_ratio_by_borough``     -- total tips over total fares per pickup borough
* ``tipped_share_by_borough``  -- share of trips with a tip per pickup borough

Dates are compared as dates, so an end date includes its whole day, and the
date filters reach the Parquet scan as timestamp bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import duration_seconds, round_half_up
from cabflow.operators.dimension import attach
from cabflow.operators.percentiles import approx_percentiles, continuous_percentiles, discrete_percentiles
from cabflow.operators.ranking import nth_rank_per_group, previous_present
from cabflow.plans.models import DIM_FHV_TRIPS_STEPS_SQL, FACT_TRIPS_STEPS_SQL

FARE_QUANTILES = {"p97": 0.97, "p95": 0.95, "p90": 0.90}
VALID_PAYMENTS = ("Cash", "Credit card")


# Column by which stored trips are partitioned: 201906 for June 2019.
PICKUP_MONTH = "pickup_month"


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """``trips`` with the column that partitions them when they are stored."""
    return trips.withColumn(PICKUP_MONTH, F.year("pickup_datetime") * 100 + F.month("pickup_datetime"))


def pickup_date_between(df: DataFrame, start: str, end: str, col: str = "pickup_datetime") -> DataFrame:
    """Rows whose pickup date lies in [start, end], both inclusive; of partitioned trips only those months are read."""
    if PICKUP_MONTH in df.columns:
        df = df.where(F.col(PICKUP_MONTH).between(*[int(day[:4] + day[5:7]) for day in (start, end)]))
    return df.where(F.to_date(F.col(col)).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def growth_percent(current, previous) -> "F.Column":
    """100 * (current / previous - 1) rounded half away from zero to 2 places.

    Both sides are decimal sums; dividing them as decimal(24,9) keeps 14
    places in the quotient, which is rounded to 9 before the final rounding.
    NULL when ``previous`` is NULL or zero.
    """
    ratio = F.try_divide(current.cast(T.DecimalType(24, 9)), previous.cast(T.DecimalType(24, 9)))
    return round_half_up((F.round(ratio, 9) - F.lit(1)) * F.lit(100), 2)


def quarterly_revenue(facts: DataFrame, start: str = "2019-01-01", end: str = "2020-12-31") -> DataFrame:
    """Revenue per year, quarter and service, with the same quarter's revenue in
    the nearest earlier year that has a row and the percentage growth."""
    f = pickup_date_between(facts, start, end)
    g = f.groupBy(
        F.year("pickup_datetime").cast("long").alias("year"),
        F.quarter("pickup_datetime").cast("long").alias("quarter"),
        "service_type",
    ).agg(F.sum("total_amount").alias("revenue"))
    g = previous_present(g, ["quarter", "service_type"], "year", "revenue", "revenue_last_q")
    return (g.withColumn("growth", growth_percent(F.col("revenue"), F.col("revenue_last_q")))
            .select("year", "quarter", "service_type", "revenue", "revenue_last_q", "growth")
            .orderBy("service_type", "year", "quarter"))


def monthly_fare_percentiles(
    facts: DataFrame,
    start: str = "2019-01-01",
    end: str = "2020-12-31",
    exact: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """p97, p95 and p90 of the fare per service and pickup month for trips with a
    positive fare and distance paid by cash or card.

    The default uses a quantile sketch; ``exact=True`` gives the discrete
    percentile (smallest fare with at least q of the group at or below it).
    """
    f = pickup_date_between(facts, start, end).where(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin(*VALID_PAYMENTS)
    ).select(
        "service_type",
        F.year("pickup_datetime").cast("long").alias("year"),
        F.month("pickup_datetime").cast("long").alias("month"),
        "fare_amount",
    )
    group = ["service_type", "year", "month"]
    if exact:
        out = discrete_percentiles(f, group, "fare_amount", FARE_QUANTILES)
    else:
        out = approx_percentiles(f, group, "fare_amount", FARE_QUANTILES, accuracy)
    return out.select(*group, *[F.col(n).cast("decimal(38,9)").alias(n) for n in FARE_QUANTILES]).orderBy(*group)


def fhv_traveltime_p90(
    fhv_trips: DataFrame,
    year: int = 2019,
    month: int = 11,
    pickup_zones: Sequence[str] = ("portside airfield", "lantern square", "côte landing"),
    n: int = 2,
) -> DataFrame:
    """For the chosen pickup zones in one month, the destinations ranked ``n``-th
    by the continuous p90 trip duration.

    p90 is computed per pickup and drop-off location id and rounded to 4
    places; distinct (pickup zone, drop-off zone, p90) rows are then ranked
    within each pickup zone, ties sharing a rank.  Zone names repeat across
    ids, so one name pair can keep several p90 values.  Only the chosen month
    and zones are read before the percentile is computed.
    """
    wanted = [z.lower() for z in pickup_zones]
    start = F.make_timestamp_ntz(*[F.lit(v) for v in (year, month, 1, 0, 0, 0)])
    in_month = (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < start + F.expr("INTERVAL 1 MONTH"))
    # The files hold no year or month, so the range is what reaches the scan.
    t = fhv_trips.where(in_month).where(
        (F.col("year") == year) & (F.col("month") == month) & F.lower("pickup_zone").isin(*wanted)
    ).withColumn("duration", duration_seconds("pickup_datetime", "dropoff_datetime"))
    keys = ["pulocationid", "dolocationid", "pickup_zone", "dropoff_zone"]
    # Routes whose drop-offs are all NULL keep a NULL p90.
    p = continuous_percentiles(t, keys, "duration", {"p90": 0.9}, null_groups=True).select(
        "pickup_zone", "dropoff_zone", F.round(F.col("p90"), 4).alias("p90")
    ).distinct()
    ranked = nth_rank_per_group(p, ["pickup_zone"], [F.col("p90").desc_nulls_last()], n)
    return ranked.select("pickup_zone", "dropoff_zone", "p90").orderBy("pickup_zone")


def _yellow_by_pickup_borough(yellow: DataFrame, zones: DataFrame, borough_col: str) -> DataFrame:
    z = zones.select("locationid", "borough")
    return attach(yellow, z, "PULocationID", "locationid", {"borough": borough_col}, "left")


def tip_ratio_by_borough(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum of tips over sum of fares of raw yellow trips by pickup borough.

    Unmatched pickups form a NULL borough.  Sums are exact decimals; the ratio
    is NULL when the fare sum is zero or NULL.  Sorted by the ratio, NULL first.
    """
    t = _yellow_by_pickup_borough(yellow, zones, "Borough")
    g = t.groupBy("Borough").agg(
        F.sum(F.col("tip_amount").cast("decimal(38,9)")).alias("tips"),
        F.sum(F.col("fare_amount").cast("decimal(38,9)")).alias("fares"),
        F.count(F.lit(1)).alias("nrows"),
    )
    ratio = F.try_divide(F.col("tips").cast(T.DecimalType(28, 9)), F.col("fares").cast(T.DecimalType(28, 9)))
    return (g.select("Borough", round_half_up(ratio, 4).alias("prop_tipped_amount"), "nrows")
            .orderBy(F.col("prop_tipped_amount").desc_nulls_first()))


def tipped_share_by_borough(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Share of raw yellow trips with a positive tip by pickup borough (NULL tip
    counts as no tip), with row counts.  Sorted by the share, NULL first."""
    t = _yellow_by_pickup_borough(yellow, zones, "pickup_borough")
    flag = F.when(F.col("tip_amount") > 0, 1).otherwise(0)
    g = t.groupBy("pickup_borough").agg(F.sum(flag).alias("tipped"), F.count(F.lit(1)).alias("nrows"))
    share = F.try_divide(F.col("tipped").cast(T.DecimalType(20, 0)), F.col("nrows").cast(T.DecimalType(20, 0)))
    return (g.select("pickup_borough", round_half_up(share, 4).alias("prop_trips_w_tips"), "nrows")
            .orderBy(F.col("prop_trips_w_tips").desc_nulls_first()))


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables (DuckDB dialect).

QUARTERLY_REVENUE_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
q AS (
    SELECT CAST(year(pickup_datetime) AS BIGINT) AS year,
           CAST(quarter(pickup_datetime) AS BIGINT) AS quarter,
           service_type, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
    FROM fact_trips
    WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
    GROUP BY ALL
),
l AS (
    SELECT *, lag(revenue) OVER (PARTITION BY quarter, service_type ORDER BY year) AS revenue_last_q
    FROM q
)
SELECT year, quarter, service_type, revenue, revenue_last_q,
       CAST(round((CAST(revenue / nullif(revenue_last_q, 0) AS DECIMAL(38,9)) - 1) * 100, 2)
            AS DECIMAL(38,2)) AS growth
FROM l ORDER BY service_type, year, quarter"""

_FARE_BASE_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
f AS (
    SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS year,
           CAST(month(pickup_datetime) AS BIGINT) AS month, fare_amount
    FROM fact_trips
    WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2020-12-31'
      AND fare_amount > 0 AND trip_distance > 0
      AND payment_type_description IN ('Cash', 'Credit card')
)"""

MONTHLY_FARE_PERCENTILES_EXACT_SQL = _FARE_BASE_SQL + """,
v AS (SELECT service_type, year, month, fare_amount, count(*) AS cnt FROM f GROUP BY ALL),
c AS (
    SELECT service_type, year, month, fare_amount,
           sum(cnt) OVER (PARTITION BY service_type, year, month ORDER BY fare_amount) AS cum,
           sum(cnt) OVER (PARTITION BY service_type, year, month) AS n
    FROM v
)
SELECT service_type, year, month,
       CAST(min(fare_amount) FILTER (WHERE cum * 100 >= 97 * n) AS DECIMAL(38,9)) AS p97,
       CAST(min(fare_amount) FILTER (WHERE cum * 100 >= 95 * n) AS DECIMAL(38,9)) AS p95,
       CAST(min(fare_amount) FILTER (WHERE cum * 100 >= 90 * n) AS DECIMAL(38,9)) AS p90
FROM c GROUP BY service_type, year, month ORDER BY service_type, year, month"""

FHV_TRAVELTIME_P90_SQL = f"""
WITH {DIM_FHV_TRIPS_STEPS_SQL},
d AS (
    SELECT year, month, pulocationid, dolocationid, pickup_zone, dropoff_zone,
           date_diff('second', date_trunc('second', pickup_datetime),
                     date_trunc('second', dropoff_datetime)) AS duration
    FROM dim_fhv_trips
    WHERE year = 2019 AND month = 11
      AND lower(pickup_zone) IN ('portside airfield', 'lantern square', 'côte landing')
),
p AS (
    SELECT DISTINCT pickup_zone, dropoff_zone,
           round(quantile_cont(duration, 0.9), 4) AS p90
    FROM d GROUP BY year, month, pulocationid, dolocationid, pickup_zone, dropoff_zone
),
r AS (
    SELECT *, rank() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC NULLS LAST) AS rn FROM p
)
SELECT pickup_zone, dropoff_zone, p90 FROM r WHERE rn = 2 ORDER BY pickup_zone"""

TIP_RATIO_BY_BOROUGH_SQL = """
SELECT z.borough AS Borough,
       CAST(round(CAST(sum(CAST(t.tip_amount AS DECIMAL(38,9))) AS DOUBLE)
                  / nullif(CAST(sum(CAST(t.fare_amount AS DECIMAL(38,9))) AS DOUBLE), 0), 4)
            AS DECIMAL(38,4)) AS prop_tipped_amount,
       count(*) AS nrows
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
GROUP BY z.borough ORDER BY prop_tipped_amount DESC NULLS FIRST"""

TIPPED_SHARE_BY_BOROUGH_SQL = """
SELECT z.borough AS pickup_borough,
       CAST(round(avg(CASE WHEN t.tip_amount > 0 THEN 1 ELSE 0 END), 4) AS DECIMAL(38,4))
           AS prop_trips_w_tips,
       count(*) AS nrows
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
GROUP BY z.borough ORDER BY prop_trips_w_tips DESC NULLS FIRST"""
