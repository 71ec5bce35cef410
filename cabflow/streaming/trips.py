"""Structured Streaming jobs over trip streams.

* ``ingest``      -- conform each arriving row to the yellow layout and append it to a
                     Parquet sink partitioned by ``source_month``.  The file sink's log and
                     the checkpoint give exactly-once output across restarts.
* ``dedup``       -- emit each (service, vendor, pickup time) key once, keeping the first
                     row to arrive.  With no lateness limit every key stays in state; use
                     the RocksDB state store for large inputs.
* ``zone_counts`` -- pickups and revenue per zone in 15-minute event-time windows.  With a
                     finite lateness the query uses a watermark and appends each window once
                     it is final; with unbounded lateness it keeps the (zone x window) table
                     in state and rewrites the sink with the complete result on each batch.

Event-time operators need zoned timestamps, so pickups are cast to ``timestamp``
under the UTC session zone, which keeps their wall-clock values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions import safe_int, source_month
from cabflow.operators.conform import conform
from cabflow import schemas

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def conformed_yellow(streams: Sequence[DataFrame]) -> DataFrame:
    """Yellow rows from streams of either layout, conformed, with ``source_month``."""
    parts = [conform(s, schemas.YELLOW, keep=["source_file"]) for s in streams]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("source_month", source_month("source_file")).drop("source_file")


def ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append conformed rows to a Parquet sink partitioned by ``source_month``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink)
              .partitionBy("source_month"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def trip_keys(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Rows with a vendor from both services, keyed by service, integer vendor and pickup time."""
    def keyed(df: DataFrame, service: str, pickup: str, dropoff: str) -> DataFrame:
        return df.where(F.col("VendorID").isNotNull()).select(
            F.lit(service).alias("service_type"),
            safe_int("VendorID", T.DoubleType()).alias("vendorid"),
            F.col(pickup).alias("pickup_datetime"),
            F.col(dropoff).alias("dropoff_datetime"),
            F.col("total_amount").cast("double").alias("total_amount"),
        )
    return (keyed(yellow, "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
            .unionByName(keyed(green, "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime")))


def dedup(keyed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the first row of each (service, vendor, pickup) key to a Parquet sink."""
    first = keyed.dropDuplicates(["service_type", "vendorid", "pickup_datetime"])
    writer = (first.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _windowed(stream: DataFrame, minutes: int, lateness: str | None) -> DataFrame:
    t = stream.withColumn("__event", F.col("tpep_pickup_datetime").cast("timestamp"))
    if lateness is not None:
        t = t.withWatermark("__event", lateness)
    g = t.groupBy(F.window("__event", f"{minutes} minutes"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    return g.select(
        "PULocationID",
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "trips", "revenue",
    )


def zone_counts(stream: DataFrame, sink: str, checkpoint: str, minutes: int = 15,
                lateness: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Pickups and revenue per zone and window, written to a Parquet sink.

    With ``lateness``, a watermark delay such as ``"2 hours"``, finished windows
    are appended once.  With ``None`` rows count however late they arrive, and no
    window is ever finished: each batch then writes the new values of the windows
    that its rows touch, and ``current_zone_counts`` reads the latest of each.
    """
    windowed = _windowed(stream, minutes, lateness)
    if lateness is not None:
        writer = (windowed.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint).option("path", sink))
    else:
        def write_changes(batch: DataFrame, epoch_id: int) -> None:
            # A repeated batch replaces its own folder.
            batch.write.mode("overwrite").parquet(f"{sink}/batch={epoch_id}")

        writer = (windowed.writeStream.outputMode("update").foreachBatch(write_changes)
                  .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_zone_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest values of every window that ``zone_counts`` wrote without a lateness."""
    changes = spark.read.parquet(sink)
    latest = changes.groupBy("PULocationID", "window_start", "window_end").agg(
        F.max_by(F.struct("trips", "revenue"), "batch").alias("latest"))
    return latest.select("PULocationID", "window_start", "window_end", "latest.trips", "latest.revenue")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


# The final results of the streams in plain SQL over the raw tables (DuckDB dialect).
_YELLOW_ROWS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       source_file FROM yellow_trips
UNION ALL
SELECT CAST(VendorID AS DOUBLE), tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS DOUBLE),
       CAST(DOLocationID AS DOUBLE), total_amount, source_file FROM yellow_trips_v2"""

STREAMING_TRIP_INGEST_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
       regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS source_month
FROM ({_YELLOW_ROWS_SQL})"""

STREAMING_ZONE_COUNTS_SQL = f"""
SELECT PULocationID, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue
FROM ({_YELLOW_ROWS_SQL})
GROUP BY ALL"""
