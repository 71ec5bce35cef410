"""Read the raw tables of a data folder.

A data folder holds one Parquet dataset per raw table: ``taxi_zones``,
``yellow_trips`` (2019-2020 layout), ``yellow_trips_v2`` (2021 layout),
``green_trips``, ``fhv_trips`` and ``trip_csv_lines``.  The trip tables carry
``source_file``, the monthly file that delivered each row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabflow import schemas
from cabflow.operators.conform import conform

RAW_TABLES = ("taxi_zones", "yellow_trips", "yellow_trips_v2", "green_trips", "fhv_trips", "trip_csv_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class RawTrips:
    """Lazily read raw tables of one data folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def zones(self) -> DataFrame:
        return conform(self.table("taxi_zones"), schemas.ZONES)

    def yellow(self) -> DataFrame:
        """Both yellow layouts conformed to the 19 yellow columns, plus ``source_file``."""
        old = conform(self.table("yellow_trips"), schemas.YELLOW, keep=["source_file"])
        new = conform(self.table("yellow_trips_v2"), schemas.YELLOW, keep=["source_file"])
        return old.unionByName(new)

    def green(self) -> DataFrame:
        return conform(self.table("green_trips"), schemas.GREEN, keep=["source_file"])

    def fhv(self) -> DataFrame:
        return conform(self.table("fhv_trips"), schemas.FHV, keep=["source_file"])

    def csv_lines(self) -> DataFrame:
        return self.table("trip_csv_lines")
