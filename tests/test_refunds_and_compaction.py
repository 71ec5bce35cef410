"""Refunds matched with charges by hand-made trips, and landed months merged, also after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.plans import compaction, refunds
from cabflow.sources import lake

T = dt.datetime
START = T(2019, 3, 31, 23, 50)


def yellow(spark, trips):
    """Trips as (vendor, pickup, total, tip); all else is equal."""
    rows = [(v, p, START, 1.0, None, total, tip) for v, p, total, tip in trips]
    short = spark.createDataFrame(rows, "VendorID double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                        "PULocationID double, DOLocationID double, total_amount double, tip_amount double")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.YELLOW.fields if f.name not in short.columns}
    return short.withColumns(missing)


def test_each_charge_is_reversed_once(spark):
    nan, later = float("nan"), T(2019, 4, 1)
    trips = yellow(spark, [
        (1.0, START, -10.1, 0.0), (1.0, START, 10.1, 1.0), (1.0, START, 10.1, 2.0),  # one of two charges goes
        (None, START, -5.0, 0.0), (None, START, -5.0, 0.0), (None, START, 5.0, 0.0),  # one of two refunds stays
        (1.0, later, -7.125, 0.0), (2.0, later, 7.125, 0.0), (1.0, START, 7.125, 0.0),  # other vendor, other time
        (1.0, START, nan, 0.0), (1.0, START, float("-inf"), 0.0), (1.0, START, float("inf"), 0.0), (1.0, START, None, 0.0), (1.0, START, 0.0, 0.0)])
    folder = tempfile.mkdtemp()
    found = refunds.settle_refunds({"yellow": trips}, folder).collect()
    assert {tuple(r) for r in found} == {("yellow", 2019, 3, 3, 2, Decimal("-5.00")), ("yellow", 2019, 4, 1, 0, Decimal("-7.13"))}
    kept = spark.read.parquet(f"{folder}/trips/yellow")
    assert kept.columns == trips.columns
    assert Counter((r.VendorID, str(r.total_amount), r.tip_amount) for r in kept.collect()) == Counter([
        (1.0, "10.1", 2.0), (None, "-5.0", 0.0), (1.0, "-7.125", 0.0), (2.0, "7.125", 0.0), (1.0, "7.125", 0.0),
        (1.0, "nan", 0.0), (1.0, "-inf", 0.0), (1.0, "inf", 0.0), (1.0, "None", 0.0), (1.0, "0.0", 0.0)])


def test_without_refunds_all_trips_stay(spark):
    folder = tempfile.mkdtemp()
    assert refunds.settle_refunds({"yellow": yellow(spark, [(1.0, START, 3.0, 0.0)] * 2)}, folder).count() == 0
    assert spark.read.parquet(f"{folder}/trips/yellow").count() == 2


@pytest.fixture
def landed(spark):
    """A lake with two months in four deliveries, one of them with repeated rows, and a month in one file."""
    root = tempfile.mkdtemp()
    for delivery in range(4):
        trips = spark.range(3_000).select(
            F.concat(F.lit("B"), F.col("id") % 7 if delivery else F.lit(1)).alias("dispatching_base_num"),
            F.lit(START).cast("timestamp_ntz").alias("pickup_datetime"), (F.xxhash64("id", F.lit(delivery))).alias("SR_Flag"))
        months = {f.name: F.lit(None).cast(f.dataType) for f in schemas.FHV.fields if f.name not in trips.columns}
        trips = trips.withColumns(months).select(*[f.name for f in schemas.FHV.fields])
        for month in ("2019-01", "2019-02") if delivery else ("2019-01", "2019-02", "2019-03"):
            (trips.unionAll(trips.limit(50)).coalesce(1).withColumn("source_month", F.lit(month))
             .write.mode("append").partitionBy("source_month").parquet(lake.service_path(root, "fhv")))
    return root


def rows(spark, root):
    return Counter(tuple(r) for r in lake.read_landed(spark, root, "fhv").withColumn("source_month", F.col("source_month").cast("string")).collect())


def test_months_keep_their_rows_and_a_second_run_leaves_them_alone(spark, landed):
    before = rows(spark, landed)
    found = {r.source_month: tuple(r)[2:] for r in compaction.compact_landed(spark, landed, ["fhv"]).collect()}
    assert found == {"2019-01": (12_200, 4, 1, 1), "2019-02": (12_200, 4, 1, 1), "2019-03": (3_050, 1, 1, 1)}
    assert rows(spark, landed) == before
    files = lake.read_landed(spark, landed, "fhv").inputFiles()
    assert all(r.files_before == r.files_after for r in compaction.compact_landed(spark, landed, ["fhv"]).collect())
    assert lake.read_landed(spark, landed, "fhv").inputFiles() == files


@pytest.mark.parametrize("target", [30_000, 60_000, 70_000, 100_000])
def test_larger_months_get_several_files_of_about_the_target(spark, landed, target):
    before = rows(spark, landed)
    for r in compaction.compact_landed(spark, landed, ["fhv"], target).collect():
        assert r.small_files <= 1 <= r.files_after <= r.files_before
    assert rows(spark, landed) == before


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_a_stopped_run_is_finished_by_the_next(spark, landed, monkeypatch, renames):
    before, swap, done = rows(spark, landed), compaction._swap, []

    def stop_midway(spark, raw, run, month):
        if len(done) == renames // 2:
            if renames % 2:
                fs, place = compaction._fs(spark, f"{raw}/source_month={month}")
                old = compaction._fs(spark, f"{run}/old/source_month={month}")[1]
                fs.mkdirs(old.getParent())
                assert fs.rename(place, old)
            raise KeyboardInterrupt
        swap(spark, raw, run, month)
        done.append(month)

    monkeypatch.setattr(compaction, "_swap", stop_midway)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact_landed(spark, landed, ["fhv"])
    monkeypatch.undo()
    found = compaction.compact_landed(spark, landed, ["fhv"]).collect()
    assert {r.source_month: r.files_after for r in found} == {"2019-01": 1, "2019-02": 1, "2019-03": 1}
    assert rows(spark, landed) == before
