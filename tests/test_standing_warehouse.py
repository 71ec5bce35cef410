"""The standing warehouse against a whole build, through deliveries, repeats, corrections and a stop midway."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cabflow.functions import month_label, source_month
from cabflow.plans import models, reports, standing
from cabflow.sources.lake import SERVICE_TABLES
from cabflow.sources.tables import RawTrips
from conftest import assert_same_rows, rows_of_spark

MONTH = "2019-06"


@pytest.fixture(scope="module")
def raw(spark, tiny):
    return RawTrips(spark, tiny)


@pytest.fixture(scope="module")
def files(raw):
    """The raw trips of a few delivered months; pickups lie in many more."""
    kept = ["2019-05", MONTH, "2019-07", "2019-11", "2021-02"]
    return {service: [raw.table(name).where(source_month("source_file").isin(kept)) for name in names]
            for service, names in SERVICE_TABLES.items()}


@pytest.fixture(scope="module")
def standing_root(spark, raw, files):
    root = tempfile.mkdtemp(prefix="cabflow-standing-")
    standing.deliver(spark, root, files, raw.zones(), ["2019-05", "2019-07", "2019-11", "2021-02"])
    return root


def whole_build(raw, files, without: str | None = None):
    from cabflow.sources.lake import conform_service
    yellow, green, fhv = (conform_service(files[s], s).where(F.col("source_month") != F.lit(without or "")) for s in ("yellow", "green", "fhv"))
    dim = models.dim_zones(raw.zones())
    return {"fact_trips": models.fact_trips(models.stage_green(green), models.stage_yellow(yellow), dim),
            "dim_fhv_trips": models.dim_fhv_trips(models.stage_fhv(fhv), dim)}


def assert_equals_build(spark, root, built):
    for name, trips in built.items():
        assert_same_rows(rows_of_spark(standing.read(spark, root, name)), rows_of_spark(trips))
    assert_same_rows(rows_of_spark(standing.read(spark, root, "quarterly_revenue")),
                     rows_of_spark(reports.quarterly_revenue(built["fact_trips"])))
    assert_same_rows(rows_of_spark(standing.read(spark, root, "fhv_traveltime_p90")),
                     rows_of_spark(reports.fhv_traveltime_p90(built["dim_fhv_trips"])))


def test_deliveries_keep_the_warehouse_equal_to_a_whole_build(spark, raw, files, standing_root):
    before = standing.current_parts(spark, standing_root)
    assert_equals_build(spark, standing_root, whole_build(raw, files, without=MONTH))

    touched = standing.deliver(spark, standing_root, files, raw.zones(), [MONTH])
    built = whole_build(raw, files)
    assert_equals_build(spark, standing_root, built)
    after = standing.current_parts(spark, standing_root)
    trip_parts = {part for part in before | after if part[0] in built}
    assert {part for part in trip_parts if before.get(part) != after.get(part)} == touched
    assert ("fact_trips", f"Yellow/{MONTH}") in touched and ("fact_trips", "Yellow/2019-11") not in touched

    months = standing.stored_months(spark, standing_root, touched)
    stored = {(r.service, f"{r.year}-{r.month:02d}"): (r.trips, r.touched) for r in months.collect()}
    counts = built["fact_trips"].groupBy("service_type", month_label("pickup_datetime").alias("m")).count().collect()
    assert {key: n for key, (n, _) in stored.items() if key[0] != "FHV"} == {(r.service_type, r.m): r["count"] for r in counts}
    assert {f"{s}/{m}" for (s, m), (_, flag) in stored.items() if flag} == {key for _, key in touched}

    # The same month again, from what could be another session: nothing is added.
    assert standing.deliver(spark, standing_root, files, raw.zones(), [MONTH]) == touched
    assert rows_of_spark(standing.stored_months(spark, standing_root, touched).orderBy("service", "year", "month")) == \
        rows_of_spark(months.orderBy("service", "year", "month"))

    # A corrected delivery without rows takes the month's trips out again.
    nothing = {service: [table.limit(0) for table in tables] for service, tables in files.items()}
    assert standing.deliver(spark, standing_root, nothing, raw.zones(), [MONTH]) == set()
    assert_equals_build(spark, standing_root, whole_build(raw, files, without=MONTH))


def test_a_stop_before_the_end_changes_nothing(spark, raw, files, standing_root, monkeypatch):
    before = standing.current_parts(spark, standing_root)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(standing, "make_current", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        standing.deliver(spark, standing_root, files, raw.zones(), [MONTH])
    assert standing.current_parts(spark, standing_root) == before
