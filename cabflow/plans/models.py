"""Staging and core models: staged trips, the zone dimension and the trip facts.

Lineage::

    green_trips  -> stage_green  -+
    yellow_trips -> stage_yellow -+-> fact_trips
    taxi_zones   -> dim_zones ----+
    fhv_trips    -> stage_fhv ------> dim_fhv_trips (with dim_zones)

Staging keeps one row per (integer vendor, pickup time).  Which of several
rows survives is fixed by ordering on the drop-off time, locations, distance
and amounts and then every remaining staged column, so reruns pick the same row.
Deduplication runs per service, before the union and the zone joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import payment_description, safe_int, surrogate_key, to_money
from cabflow.functions.expressions import timestamp_text
from cabflow.operators.dedup import keep_first_per_key
from cabflow.operators.dimension import attach

_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]

# Last in both layouts and in no model: rows that differ only here give the same staged trip.
_NOT_STAGED = ("congestion_surcharge", "airport_fee")


def _stage_trips(raw: DataFrame, layout: T.StructType, pickup: str, dropoff: str, green: bool) -> DataFrame:
    layout_cols = [f.name for f in layout.fields if f.name not in _NOT_STAGED]
    order = [dropoff, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
             "tip_amount", "total_amount", "payment_type"]
    order += [c for c in layout_cols if c not in order]
    vendor = safe_int("VendorID", T.DoubleType())
    keyed = raw.where(F.col("VendorID").isNotNull()).withColumn("__vendor", vendor)
    kept = keep_first_per_key(keyed, ["__vendor", pickup], order)
    pay = F.coalesce(safe_int("payment_type"), F.lit(0).cast("long"))
    if green:
        trip_type = safe_int("trip_type")
        ehail = to_money("ehail_fee")
    else:
        trip_type = F.lit(1).cast("long")
        ehail = F.lit(0).cast(schemas.MONEY)
    return kept.select(
        surrogate_key(F.col("__vendor"), timestamp_text(pickup)).alias("tripid"),
        F.col("__vendor").alias("vendorid"),
        safe_int("RatecodeID").alias("ratecodeid"),
        safe_int("PULocationID").alias("pickup_locationid"),
        safe_int("DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        safe_int("passenger_count").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        *[to_money(c).alias(c) for c in _MONEY],
        ehail.alias("ehail_fee"),
        to_money("improvement_surcharge").alias("improvement_surcharge"),
        to_money("total_amount").alias("total_amount"),
        pay.alias("payment_type"),
        payment_description(pay).alias("payment_type_description"),
    )


def stage_yellow(raw_yellow: DataFrame) -> DataFrame:
    """Staged yellow trips from rows conformed to the 19-column yellow layout.

    Drops rows without a vendor, keeps one row per (vendor, pickup time), adds
    ``tripid``, types ids as integers and money as decimal(38,9), sets
    ``trip_type`` 1 and ``ehail_fee`` 0, and decodes the payment type.
    """
    return _stage_trips(raw_yellow, schemas.YELLOW, "tpep_pickup_datetime", "tpep_dropoff_datetime", green=False)


def stage_green(raw_green: DataFrame) -> DataFrame:
    """Staged green trips, as ``stage_yellow`` but from the ``lpep_`` columns,
    with ``trip_type`` and ``ehail_fee`` taken from the data."""
    return _stage_trips(raw_green, schemas.GREEN, "lpep_pickup_datetime", "lpep_dropoff_datetime", green=True)


def stage_fhv(raw_fhv: DataFrame) -> DataFrame:
    """For-hire trips with a dispatching base, seven columns with lower-case names.

    Nothing else is filtered, deduplicated or cleaned.
    """
    return raw_fhv.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pulocationid"),
        F.col("DOlocationID").alias("dolocationid"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Every zone of the lookup, with ``Boro`` in the service zone relabelled ``Green``.

    The strings ``NA``, ``NV`` and ``N/A`` are data, not missing values.
    """
    return zones.select(
        F.col("locationid").cast("long").alias("locationid"),
        "borough",
        "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones with a known borough; trips ending anywhere else are left out of the facts."""
    return dim.where(F.col("borough") != "Unknown")


def _attach_both_ends(trips: DataFrame, zones: DataFrame, pickup_key: str, dropoff_key: str) -> DataFrame:
    t = attach(trips, zones, pickup_key, "locationid",
               {"borough": "pickup_borough", "zone": "pickup_zone"}, "inner")
    return attach(t, zones, dropoff_key, "locationid",
                  {"borough": "dropoff_borough", "zone": "dropoff_zone"}, "inner")


def fact_trips(staged_green: DataFrame, staged_yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Green and yellow trips with borough and zone at both ends.

    All staged rows of both services are kept (a ``tripid`` may occur in both),
    and a trip survives only if both ends match a zone with a known borough.
    """
    trips = (staged_green.withColumn("service_type", F.lit("Green"))
             .unionByName(staged_yellow.withColumn("service_type", F.lit("Yellow"))))
    joined = _attach_both_ends(trips, known_zones(dim), "pickup_locationid", "dropoff_locationid")
    return joined.select(*schemas.FACT_COLUMNS)


def dim_fhv_trips(staged_fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """For-hire trips whose ends are both known zones, with names at both ends
    (NULL names become ``MISSING``) and pickup year, month and quarter."""
    joined = _attach_both_ends(staged_fhv, known_zones(dim), "pulocationid", "dolocationid")
    missing = F.lit("MISSING")
    return joined.select(
        *schemas.STAGED_FHV_COLUMNS,
        F.coalesce("pickup_borough", missing).alias("pickup_borough"),
        F.coalesce("pickup_zone", missing).alias("pickup_zone"),
        F.coalesce("dropoff_borough", missing).alias("dropoff_borough"),
        F.coalesce("dropoff_zone", missing).alias("dropoff_zone"),
        F.year("pickup_datetime").cast("long").alias("year"),
        F.month("pickup_datetime").cast("long").alias("month"),
        F.quarter("pickup_datetime").cast("long").alias("quarter"),
    )


def staged_sample(staged: DataFrame, n: int) -> DataFrame:
    """The ``n`` staged rows with the smallest ``tripid`` (a cheap smoke build)."""
    return staged.orderBy("tripid").limit(n)


# ---------------------------------------------------------------------------
# The same models in plain SQL over the raw tables (DuckDB dialect).  Tests run
# them beside the Spark plans; each constant is a list of WITH-clause steps.

YELLOW_CONFORMED_SQL = """
yellow_raw AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee, source_file
    FROM yellow_trips
    UNION ALL
    SELECT CAST(VendorID AS DOUBLE), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
           store_and_fwd_flag, CAST(PULocationID AS DOUBLE), CAST(DOLocationID AS DOUBLE),
           CAST(payment_type AS DOUBLE), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, CAST(NULL AS DOUBLE), Airport_fee, source_file
    FROM yellow_trips_v2
)"""


def _stage_sql(name: str, raw: str, pickup: str, dropoff: str, layout: list[str], green: bool) -> str:
    first = [dropoff, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
             "tip_amount", "total_amount", "payment_type"]
    order = first + [c for c in layout if c not in first]
    order_sql = ", ".join(f"{c} ASC NULLS LAST" for c in order)

    def i(c: str) -> str:
        return f"TRY_CAST(round({c}) AS BIGINT)"

    def m(c: str) -> str:
        return f"TRY_CAST({c} AS DECIMAL(38,9))"

    trip_type = i("trip_type") if green else "CAST(1 AS BIGINT)"
    ehail = m("ehail_fee") if green else "CAST(0 AS DECIMAL(38,9))"
    pay = f"coalesce({i('payment_type')}, 0)"
    return f"""
{name} AS (
    SELECT md5(concat_ws('-', coalesce(CAST(v AS VARCHAR), '_null_'),
                         strftime({pickup}, '%Y-%m-%d %H:%M:%S.%f'))) AS tripid,
           v AS vendorid, {i('RatecodeID')} AS ratecodeid,
           {i('PULocationID')} AS pickup_locationid, {i('DOLocationID')} AS dropoff_locationid,
           {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, store_and_fwd_flag,
           {i('passenger_count')} AS passenger_count, {m('trip_distance')} AS trip_distance,
           {trip_type} AS trip_type, {m('fare_amount')} AS fare_amount, {m('extra')} AS extra,
           {m('mta_tax')} AS mta_tax, {m('tip_amount')} AS tip_amount,
           {m('tolls_amount')} AS tolls_amount, {ehail} AS ehail_fee,
           {m('improvement_surcharge')} AS improvement_surcharge,
           {m('total_amount')} AS total_amount, {pay} AS payment_type,
           CASE {pay} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                ELSE 'EMPTY' END AS payment_type_description
    FROM (
        SELECT *, row_number() OVER (PARTITION BY v, {pickup} ORDER BY {order_sql}) AS rn
        FROM (SELECT *, {i('VendorID')} AS v FROM {raw} WHERE VendorID IS NOT NULL)
    )
    WHERE rn = 1
)"""


STAGE_YELLOW_STEPS_SQL = YELLOW_CONFORMED_SQL + "," + _stage_sql(
    "stage_yellow", "yellow_raw", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    [f.name for f in schemas.YELLOW.fields], green=False)

STAGE_GREEN_STEPS_SQL = _stage_sql(
    "stage_green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    [f.name for f in schemas.GREEN.fields], green=True)

STAGE_FHV_STEPS_SQL = """
stage_fhv AS (
    SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
           PUlocationID AS pulocationid, DOlocationID AS dolocationid, SR_Flag AS sr_flag,
           Affiliated_base_number AS affiliated_base_number
    FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
)"""

DIM_ZONES_STEPS_SQL = """
dim_zones AS (
    SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
           replace(service_zone, 'Boro', 'Green') AS service_zone
    FROM taxi_zones
),
known_zones AS (SELECT * FROM dim_zones WHERE borough <> 'Unknown')"""

FACT_TRIPS_STEPS_SQL = f"""{STAGE_YELLOW_STEPS_SQL},{STAGE_GREEN_STEPS_SQL},{DIM_ZONES_STEPS_SQL},
fact_trips AS (
    SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
           pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
           dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime,
           t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
           t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
           t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
           t.payment_type_description
    FROM (SELECT *, 'Green' AS service_type FROM stage_green
          UNION ALL BY NAME
          SELECT *, 'Yellow' AS service_type FROM stage_yellow) t
    JOIN known_zones pz ON t.pickup_locationid = pz.locationid
    JOIN known_zones dz ON t.dropoff_locationid = dz.locationid
)"""

DIM_FHV_TRIPS_STEPS_SQL = f"""{STAGE_FHV_STEPS_SQL},{DIM_ZONES_STEPS_SQL},
dim_fhv_trips AS (
    SELECT f.*, coalesce(pz.borough, 'MISSING') AS pickup_borough,
           coalesce(pz.zone, 'MISSING') AS pickup_zone,
           coalesce(dz.borough, 'MISSING') AS dropoff_borough,
           coalesce(dz.zone, 'MISSING') AS dropoff_zone,
           CAST(year(f.pickup_datetime) AS BIGINT) AS year,
           CAST(month(f.pickup_datetime) AS BIGINT) AS month,
           CAST(quarter(f.pickup_datetime) AS BIGINT) AS quarter
    FROM stage_fhv f
    JOIN known_zones pz ON f.pulocationid = pz.locationid
    JOIN known_zones dz ON f.dolocationid = dz.locationid
)"""

STAGE_YELLOW_SQL = f"WITH {STAGE_YELLOW_STEPS_SQL} SELECT * FROM stage_yellow"
STAGE_GREEN_SQL = f"WITH {STAGE_GREEN_STEPS_SQL} SELECT * FROM stage_green"
STAGE_FHV_SQL = f"WITH {STAGE_FHV_STEPS_SQL} SELECT * FROM stage_fhv"
DIM_ZONES_SQL = f"WITH {DIM_ZONES_STEPS_SQL} SELECT * FROM dim_zones"
FACT_TRIPS_SQL = f"WITH {FACT_TRIPS_STEPS_SQL} SELECT * FROM fact_trips"
DIM_FHV_TRIPS_SQL = f"WITH {DIM_FHV_TRIPS_STEPS_SQL} SELECT * FROM dim_fhv_trips"

# The newer yellow layout conformed to the 19 yellow columns.
CONFORM_SCHEMA_SQL = """
SELECT CAST(VendorID AS DOUBLE) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
       CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
       CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount,
       CAST(NULL AS DOUBLE) AS congestion_surcharge, Airport_fee AS airport_fee
FROM yellow_trips_v2"""

# The 100 staged rows with the smallest trip ids of each service.
STAGED_TEST_LIMIT_SQL = f"""
WITH {STAGE_YELLOW_STEPS_SQL},{STAGE_GREEN_STEPS_SQL}
SELECT * FROM (SELECT 'Green' AS service_type, tripid, vendorid, pickup_datetime, pickup_locationid,
                      dropoff_locationid, total_amount FROM stage_green ORDER BY tripid LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'Yellow' AS service_type, tripid, vendorid, pickup_datetime, pickup_locationid,
                      dropoff_locationid, total_amount FROM stage_yellow ORDER BY tripid LIMIT 100)"""
