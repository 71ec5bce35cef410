"""Hand-made trips for the fleet reports, the model checks and the demand forecast."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from decimal import Decimal

import pytest

from cabflow.plans import model_checks

T = dt.datetime
DAY = dt.timedelta(days=1)


def facts(spark, trips):
    """Trips as (service, pickup, drop-off, pickup zone, drop-off zone, fare, distance)."""
    rows = [(s, i, f"t{i}", a, b, pu, do, Decimal(str(fare)), Decimal(str(miles)), "Cash")
            for i, (s, a, b, pu, do, fare, miles) in enumerate(trips)]
    return spark.createDataFrame(rows, "service_type string, vendorid long, tripid string, pickup_datetime timestamp_ntz, "
                                       "dropoff_datetime timestamp_ntz, pickup_locationid long, dropoff_locationid long, "
                                       "fare_amount decimal(38,9), trip_distance decimal(38,9), payment_type_description string")


def ride(a, b, service="Yellow", pu=1, do=2, fare=10, miles=2):
    return service, a, b, pu, do, fare, miles


def test_fares_on_a_bound_are_no_outliers(spark):
    # Quartiles of the fares per mile 1, 2, 3, 4 and x are 2 and 4: the bounds are -4 and 10.
    def group(x, pu):
        return [ride(T(2019, 1, 1, 8), T(2019, 1, 1, 9), pu=pu, fare=f, miles=1) for f in (1, 2, 3, 4, x)]
    found = model_checks.fare_outlier_report(facts(spark, group(10, 1) + group("10.0001", 2) + [
        ride(T(2019, 1, 1), T(2019, 1, 1), pu=3, fare=5, miles=3)])).collect()
    row, = found
    assert (row.pickup_locationid, row.fare_per_mile, row.mile_outlier) == (2, Decimal("10.0001"), True)
    # Over an hour the quartiles are 0.0333 and 0.0667, which puts the upper bound at 0.1669.
    assert row.fare_per_minute == Decimal("0.1667") and row.minute_outlier is False


def test_each_test_counts_its_failing_rows(spark):
    tables = {"zones": spark.createDataFrame([(1,), (2,), (None,)], "id long"),
              "trips": spark.createDataFrame([("a", "x", 1, 1), ("a", "x", 9, 0), ("a", "y", None, None), (None, "y", 2, 7), (None, "y", 2, 1)],
                                             "key string, service string, zone long, code long"),
              "none": spark.createDataFrame([], "key string")}
    tests = [model_checks.ModelTest("trips", "key", "unique"), model_checks.ModelTest("trips", "key", "unique", within=("service",)),
             model_checks.ModelTest("trips", "key", "not_null"), model_checks.ModelTest("trips", "code", "accepted_values", values=(1, 2)),
             model_checks.ModelTest("trips", "zone", "relationships", to=("zones", "id")),
             model_checks.ModelTest("none", "key", "unique"), model_checks.ModelTest("none", "key", "not_null"),
             model_checks.ModelTest("zones", "id", "not_null")]
    found = [(r.model, r.column_name, r.test, r.failing_rows) for r in model_checks.run_tests(tables, tests).collect()]
    assert sorted(found) == sorted([
        ("trips", "key", "unique", 3), ("trips", "key", "unique", 2), ("trips", "key", "not_null", 2), ("trips", "code", "accepted_values", 2),
        ("trips", "zone", "relationships", 1), ("none", "key", "unique", 0), ("none", "key", "not_null", 0), ("zones", "id", "not_null", 1)])


def test_totals_are_compared_in_exact_cents(spark):
    columns = ("source_file string, total_amount double, fare_amount double, extra double, mta_tax double, tip_amount double, "
               "tolls_amount double, improvement_surcharge double, Airport_Fee double, other double")
    rows = [("f_2019-01.parquet", 1.005, 1.01, None, 0.0, 0.0, 0.0, 0.0, None, 99.0), ("f_2019-01.parquet", 0.3, 0.1, 0.2, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
            ("f_2019-01.parquet", 5.0, 1.0, math.nan, math.inf, 0.0, 0.0, 0.0, 2.5, 1.0), ("f_2019-01.parquet", -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
            ("f_2019-01.parquet", math.nan, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0), ("f_2019-02.parquet", None, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0)]
    found = model_checks.total_amount_reconciliation({"yellow": [spark.createDataFrame(rows, columns)]}).orderBy("source_month").collect()
    assert [tuple(r) for r in found] == [("yellow", "2019-01", 5, 1, 2, 1, 1, Decimal("-3.50")), ("yellow", "2019-02", 1, 1, 0, 0, 0, Decimal("0.00"))]


def test_base_numbers_are_compared_without_case_and_space(spark):
    day = T(2019, 5, 1)
    staged = spark.createDataFrame(
        [("B1", " b1", day), ("b1 ", "B2", day), ("B1", None, day), ("B1", " ", day), (" ", "B1", day)],
        "dispatching_base_num string, affiliated_base_number string, pickup_datetime timestamp_ntz")
    found = model_checks.base_affiliation_mismatch(staged).collect()
    assert sorted(map(tuple, found)) == [("", 2019, 5, 1, 1, 1), ("B1", 2019, 5, 4, 2, 1)]


@pytest.fixture(scope="module")
def demand(spark):
    """Two zones whose pickups follow the hour, from March to August, and one seen only after the split."""
    pick = random.Random(8)
    rows = []
    for day in range(180):
        for hour in range(24):
            for zone, mean in ((1, 3 if 7 <= hour < 20 else 0.3), (2, 0.5)):
                n = sum(pick.random() < mean / 6 for _ in range(6))
                rows += [(zone, T(2020, 3, 1, hour) + day * DAY)] * n
    rows += [(3, T(2020, 8, 1))]
    return spark.createDataFrame(rows, "pickup_locationid long, pickup_datetime timestamp_ntz").cache()
