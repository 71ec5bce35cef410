"""Hand-built inputs for the semantic corner cases of the models and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.functions import duration_seconds, payment_description, safe_int
from cabflow.operators.conform import LossyCastError, conform
from cabflow.operators.percentiles import continuous_percentiles, discrete_percentiles
from cabflow.plans import models, reports

TS = dt.datetime


def yellow_rows(spark, rows):
    """Yellow raw rows from dicts; unspecified columns are NULL."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in schemas.YELLOW.fields))
    return spark.createDataFrame(full, schemas.YELLOW)


def green_rows(spark, rows):
    full = [tuple(r.get(f.name) for f in schemas.GREEN.fields) for r in rows]
    return spark.createDataFrame(full, schemas.GREEN)


def zones(spark, rows=None):
    rows = rows or [(1, "Centrum", "Alpha", "Yellow Zone"), (2, "Oakvale", "Beta", "Boro Zone"),
                    (3, "Riverton", None, "Boro Zone"), (264, "Unknown", "NV", "N/A"),
                    (265, "Unknown", "NA", "N/A")]
    return spark.createDataFrame(rows, schemas.ZONES)


def trip(vendor, pickup, dropoff, pu=1.0, do=2.0, **kw):
    base = {"VendorID": vendor, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff,
            "PULocationID": pu, "DOLocationID": do, "fare_amount": 10.0, "total_amount": 12.0,
            "trip_distance": 1.0, "payment_type": 1.0}
    base.update(kw)
    return base


def test_dedup_keeps_earlier_dropoff(spark):
    t0 = TS(2019, 1, 1, 8)
    raw = yellow_rows(spark, [trip(1.0, t0, TS(2019, 1, 1, 9)), trip(1.0, t0, TS(2019, 1, 1, 8, 30))])
    out = models.stage_yellow(raw).collect()
    assert len(out) == 1 and out[0]["dropoff_datetime"] == TS(2019, 1, 1, 8, 30)


def test_vendor_rounds_into_one_key(spark):
    t0 = TS(2019, 1, 1, 8)
    raw = yellow_rows(spark, [trip(1.0, t0, TS(2019, 1, 1, 9)), trip(1.4, t0, TS(2019, 1, 1, 9)),
                              trip(None, t0, TS(2019, 1, 1, 9))])
    out = models.stage_yellow(raw).collect()
    assert len(out) == 1 and out[0]["vendorid"] == 1


def test_safe_int_rounds_half_away_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (float("nan"),), (1e30,), (None,)], "x double")
    got = [r[0] for r in df.select(safe_int("x", T.DoubleType())).collect()]
    assert got == [3, -3, None, None, None]


def test_payment_codes(spark):
    df = spark.createDataFrame([(None,), (7,), (1,), (6,)], "p long")
    got = [tuple(r) for r in df.select(F.coalesce("p", F.lit(0)), payment_description(F.coalesce("p", F.lit(0)))).collect()]
    assert got == [(0, "EMPTY"), (7, "EMPTY"), (1, "Credit card"), (6, "Voided trip")]


def test_same_key_in_two_services_gives_two_facts(spark):
    t0 = TS(2019, 5, 1, 8)
    y = models.stage_yellow(yellow_rows(spark, [trip(2.0, t0, TS(2019, 5, 1, 9))]))
    g_raw = green_rows(spark, [{"VendorID": 2.0, "lpep_pickup_datetime": t0, "lpep_dropoff_datetime": TS(2019, 5, 1, 9),
                               "PULocationID": 1.0, "DOLocationID": 2.0, "trip_type": 1.0}])
    g = models.stage_green(g_raw)
    facts = models.fact_trips(g, y, models.dim_zones(zones(spark))).collect()
    assert len(facts) == 2
    assert facts[0]["tripid"] == facts[1]["tripid"]
    assert {f["service_type"] for f in facts} == {"Green", "Yellow"}


def test_fact_join_drops_unknown_and_unmatched_ends(spark):
    t = [TS(2019, 5, 1, h) for h in range(6)]
    raw = yellow_rows(spark, [
        trip(1.0, t[0], t[1], 1.0, 2.0),      # kept
        trip(1.0, t[1], t[2], 264.0, 2.0),    # Unknown pickup
        trip(1.0, t[2], t[3], 1.0, 99.0),     # unmatched drop-off
        trip(1.0, t[3], t[4], None, 2.0),     # NULL pickup
        trip(1.0, t[4], t[5], 3.0, 1.0),      # zone without name: kept with NULL name
    ])
    facts = models.fact_trips(models.stage_green(green_rows(spark, [])), models.stage_yellow(raw),
                              models.dim_zones(zones(spark))).orderBy("pickup_datetime").collect()
    assert [f["pickup_locationid"] for f in facts] == [1, 3]
    assert facts[1]["pickup_zone"] is None


def test_fhv_missing_names(spark):
    fhv = spark.createDataFrame([("B1", TS(2019, 1, 1), TS(2019, 1, 1, 0, 5), 3, 1, None, None)], schemas.FHV)
    out = models.dim_fhv_trips(models.stage_fhv(fhv), models.dim_zones(zones(spark))).collect()
    assert out[0]["pickup_zone"] == "MISSING" and out[0]["dropoff_zone"] == "Alpha"


def test_dim_zones_relabels_and_keeps_text_na(spark):
    out = {r["locationid"]: r for r in models.dim_zones(zones(spark)).collect()}
    assert out[2]["service_zone"] == "Green Zone"
    assert out[265]["zone"] == "NA" and out[265]["service_zone"] == "N/A"


def test_growth_keeps_small_ratios_and_nulls_zero_base(spark):
    facts = spark.createDataFrame([
        ("Yellow", TS(2019, 1, 5), Decimal("100000.000000000")),
        ("Yellow", TS(2020, 1, 5), Decimal("100004.960000000")),
        ("Green", TS(2019, 1, 5), Decimal("0E-9")),
        ("Green", TS(2020, 1, 5), Decimal("5.000000000")),
    ], "service_type string, pickup_datetime timestamp_ntz, total_amount decimal(38,9)")
    out = {(r["service_type"], r["year"]): r for r in reports.quarterly_revenue(facts).collect()}
    assert out[("Yellow", 2020)]["growth"] == Decimal("0.00")
    assert out[("Yellow", 2019)]["growth"] is None
    assert out[("Green", 2020)]["growth"] is None


def test_prior_year_reaches_over_a_missing_year(spark):
    facts = spark.createDataFrame([
        ("Yellow", TS(2019, 2, 1), Decimal("10")), ("Yellow", TS(2021, 2, 1), Decimal("20")),
    ], "service_type string, pickup_datetime timestamp_ntz, total_amount decimal(38,9)")
    out = {r["year"]: r for r in reports.quarterly_revenue(facts, "2019-01-01", "2021-12-31").collect()}
    assert out[2021]["revenue_last_q"] == Decimal("10.000000000")
    assert out[2021]["growth"] == Decimal("100.00")


def test_discrete_percentiles_of_one_to_hundred(spark):
    df = spark.createDataFrame([("g", float(i)) for i in range(1, 101)], "g string, v double")
    r = discrete_percentiles(df, ["g"], "v", {"p97": 0.97, "p95": 0.95, "p90": 0.90}).collect()[0]
    assert (r["p97"], r["p95"], r["p90"]) == (97.0, 95.0, 90.0)


def test_continuous_percentile_interpolates(spark):
    df = spark.createDataFrame([("g", i) for i in range(1, 11)], "g string, v long")
    r = continuous_percentiles(df, ["g"], "v", {"p90": 0.9}).collect()[0]
    assert r["p90"] == pytest.approx(9.1)


def _fhv_dim(spark, durations_by_dest):
    rows = []
    for (pu_zone, do_id), durs in durations_by_dest.items():
        for d in durs:
            p = TS(2019, 11, 3, 10)
            rows.append(("B1", p, p + dt.timedelta(seconds=d), 1, do_id, None, None))
    fhv = spark.createDataFrame(rows, schemas.FHV)
    z = zones(spark, [(1, "Centrum", "Start", "Boro Zone"), (2, "Oakvale", "D2", "Boro Zone"),
                      (3, "Oakvale", "D3", "Boro Zone"), (4, "Oakvale", "D4", "Boro Zone")])
    return models.dim_fhv_trips(models.stage_fhv(fhv), models.dim_zones(z))


def test_rank_two_missing_after_a_tie_for_first(spark):
    dim = _fhv_dim(spark, {("Start", 2): [9], ("Start", 3): [9], ("Start", 4): [5]})
    assert reports.fhv_traveltime_p90(dim, 2019, 11, ["start"], 2).count() == 0


def test_tie_for_second_returns_both(spark):
    dim = _fhv_dim(spark, {("Start", 2): [9], ("Start", 3): [5], ("Start", 4): [5]})
    out = reports.fhv_traveltime_p90(dim, 2019, 11, ["start"], 2).collect()
    assert sorted(r["dropoff_zone"] for r in out) == ["D3", "D4"]


def test_duration_counts_whole_seconds(spark):
    df = spark.createDataFrame([(TS(2019, 1, 1, 0, 0, 0, 900000), TS(2019, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(duration_seconds("a", "b")).collect()[0][0] == 1


def test_duration_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(TS(2019, 3, 10, 2, 30), TS(2019, 3, 10, 3, 10))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(duration_seconds("a", "b")).collect()[0][0] == 2400
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_conform_handles_drift(spark):
    src = spark.createDataFrame([(1, 2.5, "x", 7.0)], "vendorid long, AIRPORT_FEE double, extra_col string, fare_amount double")
    out = conform(src, schemas.YELLOW)
    assert out.columns == [f.name for f in schemas.YELLOW.fields]
    r = out.collect()[0]
    assert r["VendorID"] == 1.0 and r["airport_fee"] == 2.5 and r["fare_amount"] == 7.0
    assert r["congestion_surcharge"] is None


def test_conform_refuses_fractional_ids(spark):
    src = spark.createDataFrame([(1.5,)], "PUlocationID double")
    with pytest.raises(Exception, match="lossy"):
        conform(src, schemas.FHV).collect()


def test_conform_refuses_text_to_number(spark):
    src = spark.createDataFrame([("1",)], "VendorID string")
    with pytest.raises(LossyCastError):
        conform(src, schemas.YELLOW)


def test_tip_ratio_null_for_zero_fares_sorted_first(spark):
    y = yellow_rows(spark, [trip(1.0, TS(2019, 1, 1), TS(2019, 1, 1, 1), 1.0, fare_amount=0.0, tip_amount=1.0),
                            trip(1.0, TS(2019, 1, 2), TS(2019, 1, 2, 1), 2.0, fare_amount=10.0, tip_amount=1.0)])
    out = reports.tip_ratio_by_borough(y, zones(spark)).collect()
    assert out[0]["Borough"] == "Centrum" and out[0]["prop_tipped_amount"] is None
    assert out[1]["prop_tipped_amount"] == Decimal("0.1000")


def test_staged_sample_takes_lowest_ids(spark):
    rows = [trip(1.0, TS(2019, 1, 1) + dt.timedelta(minutes=i), TS(2019, 1, 2)) for i in range(150)]
    staged = models.stage_yellow(yellow_rows(spark, rows))
    ids = sorted(r[0] for r in staged.select("tripid").collect())
    assert staged.count() == 150
    assert sorted(r[0] for r in models.staged_sample(staged, 100).select("tripid").collect()) == ids[:100]


def test_trip_id_ignores_session_zone(spark):
    from cabflow.functions.expressions import timestamp_text
    df = spark.createDataFrame([(TS(2019, 3, 10, 2, 30, 5, 120000),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        texts = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            texts.append(df.select(timestamp_text("t")).collect()[0][0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert texts == ["2019-03-10 02:30:05.120000"] * 2
