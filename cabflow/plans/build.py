"""Build every model in dependency order, and merge new months into the facts.

``build_models`` stages the three services as views, stores the zone
dimension and the trip facts as tables (the facts are computed once and the
reports read the stored table), stores the three serving reports, and counts
each model.  Rebuilding replaces every table.

``merge_month`` upserts the fact rows that one newly landed month produces
into a stored fact table, keyed by (service_type, tripid).  The table is
bucketed on that key, so the merge shuffles only the incoming month; the
merged result is written to a new folder and the table is then pointed at
it in one catalog change, so a stopped merge leaves the previous version
in place and a repeated merge changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import safe_int, source_month
from cabflow.plans import models, reports
from cabflow.plans.storage import store_table, store_view
from cabflow.session import use_utc

MODEL_ORDER = (
    "stage_green", "stage_yellow", "stage_fhv", "dim_zones", "fact_trips", "dim_fhv_trips",
    "quarterly_revenue", "monthly_fare_percentiles", "fhv_traveltime_p90",
)


def build_models(
    spark: SparkSession,
    raw_green: DataFrame,
    raw_yellow: DataFrame,
    raw_fhv: DataFrame,
    zones: DataFrame,
    database: str,
    limit: int | None = None,
) -> DataFrame:
    """Build and store all nine models; one row per model with its row count."""
    use_utc(spark)
    green = models.stage_green(raw_green)
    yellow = models.stage_yellow(raw_yellow)
    if limit is not None:
        green = models.staged_sample(green, limit)
        yellow = models.staged_sample(yellow, limit)
    built = {
        "stage_green": store_view(green, f"{database}_stage_green"),
        "stage_yellow": store_view(yellow, f"{database}_stage_yellow"),
        "stage_fhv": store_view(models.stage_fhv(raw_fhv), f"{database}_stage_fhv"),
    }
    built["dim_zones"] = store_table(models.dim_zones(zones), f"{database}.dim_zones")
    built["fact_trips"] = store_table(
        models.fact_trips(built["stage_green"], built["stage_yellow"], built["dim_zones"]),
        f"{database}.fact_trips")
    built["dim_fhv_trips"] = store_view(
        models.dim_fhv_trips(built["stage_fhv"], built["dim_zones"]), f"{database}_dim_fhv_trips")
    built["quarterly_revenue"] = store_table(
        reports.quarterly_revenue(built["fact_trips"]), f"{database}.quarterly_revenue")
    built["monthly_fare_percentiles"] = store_table(
        reports.monthly_fare_percentiles(built["fact_trips"]), f"{database}.monthly_fare_percentiles")
    built["fhv_traveltime_p90"] = store_table(
        reports.fhv_traveltime_p90(built["dim_fhv_trips"]), f"{database}.fhv_traveltime_p90")
    # The staged views are counted by their keys, which spares deduplicating all columns again.
    keys = {"stage_green": (raw_green, "lpep_pickup_datetime"), "stage_yellow": (raw_yellow, "tpep_pickup_datetime")}
    staged = {name: raw.where("VendorID IS NOT NULL").select(safe_int("VendorID"), pickup).distinct()
              for name, (raw, pickup) in keys.items()}
    if limit is not None:
        staged = {name: rows.limit(limit) for name, rows in staged.items()}
    counts = [(name, (built | staged)[name].count()) for name in MODEL_ORDER]
    return spark.createDataFrame(counts, "model string, rows bigint")


def stored_models(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The models that ``build_models`` stored under ``database``, by name."""
    tables = {"dim_zones", "fact_trips", "quarterly_revenue", "monthly_fare_percentiles", "fhv_traveltime_p90"}
    return {name: spark.table(f"{database}.{name}" if name in tables else f"{database}_{name}") for name in MODEL_ORDER}


MERGE_KEYS = ["service_type", "tripid"]

# Raw trip files of this size fill one bucket; about a million trips.
BUCKET_BYTES = 32 * 1024 * 1024


def bucket_count(raw_bytes: int) -> int:
    """Buckets for the facts of raw files of ``raw_bytes``, so that a task that merges one fits in memory."""
    return max(8, -(-raw_bytes // BUCKET_BYTES))


def store_facts_bucketed(facts: DataFrame, table: str, location: str, buckets: int) -> DataFrame:
    """Store ``facts`` as ``table`` at ``location``, bucketed and sorted on the merge key."""
    spark = facts.sparkSession
    (facts.write.mode("overwrite").format("parquet")
        .option("path", location)
        .bucketBy(buckets, *MERGE_KEYS).sortBy(*MERGE_KEYS)
        .saveAsTable(table))
    return spark.table(table)


def merge_month(spark: SparkSession, table: str, incoming: DataFrame, location_root: str,
                buckets: int) -> DataFrame:
    """Upsert ``incoming`` fact rows into ``table`` on (service_type, tripid).

    A matched row is replaced by the incoming row, a new key is inserted, and
    every other row is kept unchanged.
    """
    current = spark.table(table)
    incoming = incoming.select(*current.columns)
    incoming_keys = incoming.select(*MERGE_KEYS)
    kept = current.join(incoming_keys, MERGE_KEYS, "left_anti")
    merged = kept.unionByName(incoming)
    staging = f"{table}__merge_{uuid.uuid4().hex[:8]}"
    location = f"{location_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    store_facts_bucketed(merged, staging, location, buckets)
    # Point the table at the new files in one catalog change; the old version
    # stays intact until then.
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return spark.table(table)


def month_of_files(df: DataFrame, month: str, keep: bool) -> DataFrame:
    """Rows whose delivering file names ``month`` (or, with keep=False, every other row)."""
    cond = F.coalesce(source_month("source_file") == F.lit(month), F.lit(False))
    return df.where(cond if keep else ~cond)


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS model, (SELECT count(*) FROM ({sql})) AS rows"


def _build_models_sql() -> str:
    from cabflow.plans.models import (DIM_FHV_TRIPS_SQL, DIM_ZONES_SQL, FACT_TRIPS_SQL, STAGE_FHV_SQL,
                                      STAGE_GREEN_SQL, STAGE_YELLOW_SQL)
    from cabflow.plans.reports import (FHV_TRAVELTIME_P90_SQL, MONTHLY_FARE_PERCENTILES_EXACT_SQL,
                                       QUARTERLY_REVENUE_SQL)
    parts = {
        "stage_green": STAGE_GREEN_SQL, "stage_yellow": STAGE_YELLOW_SQL, "stage_fhv": STAGE_FHV_SQL,
        "dim_zones": DIM_ZONES_SQL, "fact_trips": FACT_TRIPS_SQL, "dim_fhv_trips": DIM_FHV_TRIPS_SQL,
        "quarterly_revenue": QUARTERLY_REVENUE_SQL,
        # The sketch-based report has one row per group, as the exact one does.
        "monthly_fare_percentiles": MONTHLY_FARE_PERCENTILES_EXACT_SQL,
        "fhv_traveltime_p90": FHV_TRAVELTIME_P90_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(n, q) for n, q in parts.items())


# Row count of each model, in plain SQL over the raw tables (DuckDB dialect).
BUILD_MODELS_SQL = _build_models_sql()
