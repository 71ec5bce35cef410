"""Queries over the yellow warehouse table and the landed lake.

The yellow warehouse table holds every row of both yellow layouts,
conformed to the 19-column layout, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.plans.models import YELLOW_CONFORMED_SQL


def trip_count(yellow: DataFrame) -> DataFrame:
    """Number of rows, repeats included."""
    return yellow.agg(F.count(F.lit(1)).alias("trips"))


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    """Rows whose fare equals zero (negative zero included, NULL not)."""
    return yellow.agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fares"))


def location_columns(yellow: DataFrame) -> DataFrame:
    """The pickup and drop-off location columns; only these two are read."""
    return yellow.select("PULocationID", "DOLocationID")


def distinct_pickups(table: DataFrame, kind: str) -> DataFrame:
    """Distinct non-NULL pickup ids of one table, tagged with the table kind."""
    return table.agg(F.count_distinct("PULocationID").alias("pickup_locations")).select(
        F.lit(kind).alias("table_kind"), "pickup_locations")


# -- the same queries in plain SQL over the raw tables (DuckDB dialect) -------

TRIP_COUNT_SQL = f"WITH {YELLOW_CONFORMED_SQL} SELECT count(*) AS trips FROM yellow_raw"

ZERO_FARE_COUNT_SQL = f"WITH {YELLOW_CONFORMED_SQL} SELECT count(*) FILTER (WHERE fare_amount = 0) AS zero_fares FROM yellow_raw"

LOCATION_COLUMNS_SQL = f"WITH {YELLOW_CONFORMED_SQL} SELECT PULocationID, DOLocationID FROM yellow_raw"

DISTINCT_PICKUP_LOCATIONS_SQL = f"""
WITH {YELLOW_CONFORMED_SQL}
SELECT 'external' AS table_kind, count(DISTINCT PULocationID) AS pickup_locations FROM yellow_raw
UNION ALL
SELECT 'managed', count(DISTINCT PULocationID) FROM yellow_raw"""

VENDORS_IN_RANGE_SQL = f"""
WITH {YELLOW_CONFORMED_SQL}
SELECT DISTINCT VendorID FROM yellow_raw
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-15 00:00:00'"""

EXTERNAL_TABLE_SQL = f"""
WITH {YELLOW_CONFORMED_SQL}
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, total_amount, regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS source_month
FROM yellow_raw"""

CTAS_REPLACE_SQL = EXTERNAL_TABLE_SQL

PARTITION_CLUSTER_SQL = f"""
WITH {YELLOW_CONFORMED_SQL}
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_raw"""

LOAD_OVERWRITE_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, total_amount, trip_type,
       regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS source_month
FROM green_trips"""

MONTHLY_BACKFILL_SQL = """
SELECT service, regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS source_month,
       count(*) AS row_count
FROM (SELECT 'yellow' AS service, source_file FROM yellow_trips
      UNION ALL SELECT 'yellow', source_file FROM yellow_trips_v2
      UNION ALL SELECT 'green', source_file FROM green_trips
      UNION ALL SELECT 'fhv', source_file FROM fhv_trips)
GROUP BY ALL"""

MONTH_REPLACE_SQL = MONTHLY_BACKFILL_SQL

