"""Fixed schemas of the raw trip layouts, the zone lookup and the staged models.

The raw yellow and green layouts store every number as a double, ids and
counts included; for-hire ids are 64-bit integers.  These are the layouts that
monthly files are conformed to before landing.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

MONEY = T.DecimalType(38, 9)


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Yellow trips, 19 columns in declared order.
YELLOW = _schema([
    ("VendorID", _D), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _D), ("trip_distance", _D), ("RatecodeID", _D),
    ("store_and_fwd_flag", _S), ("PULocationID", _D), ("DOLocationID", _D),
    ("payment_type", _D), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D), ("airport_fee", _D),
])

# Green trips, 20 columns in declared order.
GREEN = _schema([
    ("VendorID", _D), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _D), ("PULocationID", _D),
    ("DOLocationID", _D), ("passenger_count", _D), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _D), ("trip_type", _D),
    ("congestion_surcharge", _D),
])

# For-hire dispatches, 7 columns in declared order (capitals as declared).
FHV = _schema([
    ("dispatching_base_num", _S), ("pickup_datetime", _TS), ("dropOff_datetime", _TS),
    ("PUlocationID", _L), ("DOlocationID", _L), ("SR_Flag", _L),
    ("Affiliated_base_number", _S),
])

ZONES = _schema([
    ("locationid", _L), ("borough", _S), ("zone", _S), ("service_zone", _S),
])

# The yellow CSV layout: the yellow columns without airport_fee, 18 in all.
YELLOW_CSV = T.StructType([f for f in YELLOW.fields if f.name != "airport_fee"])

# Schema of each service's landed files.
SERVICE_SCHEMAS = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}

# Pickup and drop-off columns of each raw layout.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropOff_datetime"}

# Columns of a staged green or yellow trip, in order.
STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

# Columns of the trip fact table, in order.
FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid",
    "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough",
    "dropoff_zone", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

STAGED_FHV_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pulocationid",
    "dolocationid", "sr_flag", "affiliated_base_number",
]
