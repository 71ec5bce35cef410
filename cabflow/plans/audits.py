"""Data-quality reports over the raw trip files and the staged trips.

* ``source_audit``       -- rows and NULL count per column of each delivered file
* ``late_row_report``    -- rows whose pickup falls before, in or after the file's month
* ``duplicate_report``   -- rows staging deduplication removes, and how many were exact copies
* ``quality_quarantine`` -- plausibility rules on staged trips, with reasons per trip
* ``monthly_trip_volume``-- staged trips per month against the rows that reach the facts

Every report is a single pass of partially aggregated ``groupBy`` steps per
table; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import safe_int, source_month
from cabflow.operators.dimension import attach
from cabflow.plans.models import FACT_TRIPS_STEPS_SQL, STAGE_FHV_STEPS_SQL, YELLOW_CONFORMED_SQL, known_zones

# Pickup column of each raw trip table.
PICKUP_OF_TABLE = {
    "yellow_trips": "tpep_pickup_datetime",
    "yellow_trips_v2": "tpep_pickup_datetime",
    "green_trips": "lpep_pickup_datetime",
    "fhv_trips": "pickup_datetime",
}


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, source file and column (other than ``source_file``):
    the file's rows and how many of them are NULL in that column.  NaN is not NULL."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "source_file"]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
        g = df.groupBy("source_file").agg(*aggs)
        stacked = g.select(
            "source_file", "__rows",
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                for i, c in enumerate(cols)
            ])).alias("__c"),
        )
        parts.append(stacked.select(
            F.lit(name).alias("table_name"), "source_file", F.col("__c.column_name").alias("column_name"),
            F.col("__rows").alias("rows"), F.col("__c.nulls").alias("nulls"),
        ))
    return _stack(parts)


def late_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and source file: rows, and how many pick up in the file's month,
    before its first instant, or at or after the first instant of the next month."""
    parts = []
    for name, df in tables.items():
        pickup = F.col(PICKUP_OF_TABLE[name])
        start = F.to_date(F.concat(source_month("source_file"), F.lit("-01"))).cast("timestamp_ntz")
        nxt = F.add_months(F.to_date(F.concat(source_month("source_file"), F.lit("-01"))), 1).cast("timestamp_ntz")
        g = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if((pickup >= start) & (pickup < nxt)).alias("in_month"),
            F.count_if(pickup < start).alias("early"),
            F.count_if(pickup >= nxt).alias("late_after"),
        )
        parts.append(g.select(F.lit(name).alias("table_name"), "source_file", "rows", "in_month",
                              "early", "late_after"))
    return _stack(parts)


def duplicate_report(services: Mapping[str, tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Per service and source month: rows with a vendor, distinct staging keys,
    and exact copies (rows minus distinct rows over all layout columns).

    ``services`` maps a service name to (raw rows with ``source_file``, pickup
    column, layout columns).  Three chained aggregations: distinct rows with
    their multiplicity, then keys, then months; each step is smaller than the
    last and is combined map-side before it shuffles.
    """
    parts = []
    for service, (df, pickup, layout) in services.items():
        rows = (df.where(F.col("VendorID").isNotNull())
                .withColumn("__month", source_month("source_file"))
                .withColumn("__vendor", safe_int("VendorID", T.DoubleType())))
        others = [c for c in layout if c != pickup]
        distinct_rows = rows.groupBy("__month", "__vendor", pickup, *others).agg(F.count(F.lit(1)).alias("__copies"))
        keys = distinct_rows.groupBy("__month", "__vendor", pickup).agg(
            F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
        months = keys.groupBy("__month").agg(
            F.sum("__rows").alias("raw_rows"),
            F.count(F.lit(1)).alias("key_groups"),
            F.sum("__distinct").alias("__distinct_rows"),
        )
        parts.append(months.select(
            F.lit(service).alias("service"), F.col("__month").alias("source_month"),
            F.col("raw_rows").cast("long"), F.col("key_groups").cast("long"),
            (F.col("raw_rows") - F.col("__distinct_rows")).cast("long").alias("exact_copies"),
        ))
    return _stack(parts)


QUALITY_REASONS = ("bad_time", "out_of_span", "bad_distance", "bad_amount", "unknown_zone")


def quality_checks(
    staged: DataFrame,
    dim: DataFrame,
    span_start: str = "2019-01-01",
    span_end: str = "2021-07-01",
    max_hours: int = 24,
    max_distance: float = 500,
) -> DataFrame:
    """Staged trips (with ``service_type``) plus ``reasons`` (failing rule codes,
    in rule order) and ``valid`` (no reason).

    Rules: bad_time (drop-off not after pickup, or more than ``max_hours``
    later), out_of_span (pickup before ``span_start`` or from ``span_end``),
    bad_distance (<= 0 or > ``max_distance``), bad_amount (negative fare or
    total), unknown_zone (an end not among the zones of known borough).  A rule
    whose inputs are NULL does not fire.
    """
    zones = known_zones(dim).select(F.col("locationid"), F.lit(True).alias("known"))
    t = attach(staged, zones, "pickup_locationid", "locationid", {"known": "__pk"}, "left")
    t = attach(t, zones, "dropoff_locationid", "locationid", {"known": "__dk"}, "left")
    pu, do = F.col("pickup_datetime"), F.col("dropoff_datetime")
    rules = {
        "bad_time": (do <= pu) | (do > pu + F.expr(f"INTERVAL {int(max_hours)} HOURS")),
        "out_of_span": (pu < F.lit(span_start).cast("timestamp_ntz")) | (pu >= F.lit(span_end).cast("timestamp_ntz")),
        "bad_distance": (F.col("trip_distance") <= 0) | (F.col("trip_distance") > F.lit(max_distance)),
        "bad_amount": (F.col("fare_amount") < 0) | (F.col("total_amount") < 0),
        "unknown_zone": F.col("__pk").isNull() | F.col("__dk").isNull(),
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules.items()
    ]))
    return (t.withColumn("reasons", reasons)
             .withColumn("valid", F.size("reasons") == 0)
             .drop("__pk", "__dk"))


def monthly_trip_volume(staged: Mapping[str, DataFrame], facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per service and pickup month: staged rows and rows that reach the fact tables."""
    def per_month(df: DataFrame, service: str, out: str) -> DataFrame:
        return df.groupBy(
            F.year("pickup_datetime").cast("long").alias("year"),
            F.month("pickup_datetime").cast("long").alias("month"),
        ).agg(F.count(F.lit(1)).alias(out)).withColumn("service_type", F.lit(service))

    s = _stack([per_month(df, name, "staged_trips") for name, df in staged.items()])
    f = _stack([per_month(df, name, "fact_rows") for name, df in facts.items()])
    keys = ["service_type", "year", "month"]
    return (s.join(f, keys, "left")
             .select(*keys, "staged_trips", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")))


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables (DuckDB dialect).

# Columns of each raw trip table as delivered, source_file excluded.
RAW_TABLE_COLUMNS = {
    "yellow_trips": [f.name for f in schemas.YELLOW.fields],
    "yellow_trips_v2": [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "Airport_fee", "cbd_congestion_fee",
    ],
    "green_trips": [f.name for f in schemas.GREEN.fields],
    "fhv_trips": [f.name for f in schemas.FHV.fields],
}

SOURCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, source_file, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count(\"{c}\") AS nulls FROM {t} GROUP BY source_file"
    for t, cols in RAW_TABLE_COLUMNS.items() for c in cols
)

LATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, source_file, count(*) AS rows,
       count(*) FILTER (WHERE {p} >= m AND {p} < m + INTERVAL 1 MONTH) AS in_month,
       count(*) FILTER (WHERE {p} < m) AS early,
       count(*) FILTER (WHERE {p} >= m + INTERVAL 1 MONTH) AS late_after
FROM (SELECT *, CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) || '-01' AS TIMESTAMP) AS m
      FROM {t})
GROUP BY source_file"""
    for t, p in PICKUP_OF_TABLE.items()
)


def _duplicate_sql(service: str, raw: str, pickup: str, layout: list[str]) -> str:
    cols = ", ".join(layout)
    return f"""SELECT '{service}' AS service, month AS source_month, count(*) AS raw_rows,
       count(DISTINCT (v, {pickup})) AS key_groups,
       count(*) - count(DISTINCT ({cols})) AS exact_copies
FROM (SELECT *, regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS month,
             TRY_CAST(round(VendorID) AS BIGINT) AS v
      FROM {raw} WHERE VendorID IS NOT NULL)
GROUP BY month"""


def _layout(name: str) -> list[str]:
    return [f.name for f in getattr(schemas, name).fields]


DUPLICATE_TRIP_REPORT_SQL = (
    "WITH " + YELLOW_CONFORMED_SQL + "\n"
    + _duplicate_sql("yellow", "yellow_raw", "tpep_pickup_datetime", _layout("YELLOW"))
    + "\nUNION ALL\n"
    + _duplicate_sql("green", "green_trips", "lpep_pickup_datetime", _layout("GREEN"))
)

TRIP_QUALITY_QUARANTINE_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
staged AS (
    SELECT *, 'Green' AS service_type FROM stage_green
    UNION ALL BY NAME SELECT *, 'Yellow' AS service_type FROM stage_yellow
),
r AS (
    SELECT s.service_type, s.tripid,
           list_filter([
               CASE WHEN coalesce(s.dropoff_datetime <= s.pickup_datetime
                                  OR s.dropoff_datetime > s.pickup_datetime + INTERVAL 24 HOUR, false)
                    THEN 'bad_time' END,
               CASE WHEN coalesce(s.pickup_datetime < TIMESTAMP '2019-01-01 00:00:00'
                                  OR s.pickup_datetime >= TIMESTAMP '2021-07-01 00:00:00', false)
                    THEN 'out_of_span' END,
               CASE WHEN coalesce(s.trip_distance <= 0 OR s.trip_distance > 500, false)
                    THEN 'bad_distance' END,
               CASE WHEN coalesce(s.fare_amount < 0 OR s.total_amount < 0, false)
                    THEN 'bad_amount' END,
               CASE WHEN pz.locationid IS NULL OR dz.locationid IS NULL THEN 'unknown_zone' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM staged s
    LEFT JOIN known_zones pz ON s.pickup_locationid = pz.locationid
    LEFT JOIN known_zones dz ON s.dropoff_locationid = dz.locationid
)
SELECT service_type, tripid, len(reasons) = 0 AS valid, reasons FROM r"""

MONTHLY_TRIP_VOLUME_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},{STAGE_FHV_STEPS_SQL},
fhv_facts AS (
    SELECT f.pickup_datetime FROM stage_fhv f
    JOIN known_zones pz ON f.pulocationid = pz.locationid
    JOIN known_zones dz ON f.dolocationid = dz.locationid
),
s AS (
    SELECT 'Yellow' AS service_type, pickup_datetime FROM stage_yellow
    UNION ALL SELECT 'Green', pickup_datetime FROM stage_green
    UNION ALL SELECT 'FHV', pickup_datetime FROM stage_fhv
),
f AS (
    SELECT service_type, pickup_datetime FROM fact_trips
    UNION ALL SELECT 'FHV', pickup_datetime FROM fhv_facts
),
sc AS (SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS year,
              CAST(month(pickup_datetime) AS BIGINT) AS month, count(*) AS staged_trips
       FROM s GROUP BY ALL),
fc AS (SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS year,
              CAST(month(pickup_datetime) AS BIGINT) AS month, count(*) AS fact_rows
       FROM f GROUP BY ALL)
SELECT sc.service_type, sc.year, sc.month, sc.staged_trips, coalesce(fc.fact_rows, 0) AS fact_rows
FROM sc LEFT JOIN fc USING (service_type, year, month)"""
