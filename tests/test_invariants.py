"""Properties that hold for any input: unique keys, and results that do not
depend on how the input is split into partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.plans import models, reports
from cabflow.sources.tables import RawTrips
from conftest import rows_of_spark


def test_staged_trip_ids_are_unique_per_service(spark, odd):
    raw = RawTrips(spark, odd)
    for staged in (models.stage_yellow(raw.yellow()), models.stage_green(raw.green())):
        assert staged.count() == staged.select("tripid").distinct().count()
        assert staged.count() == staged.select("vendorid", "pickup_datetime").distinct().count()


def test_fact_keys_are_unique_by_service(spark, odd):
    raw = RawTrips(spark, odd)
    facts = models.fact_trips(models.stage_green(raw.green()), models.stage_yellow(raw.yellow()),
                              models.dim_zones(raw.zones()))
    assert facts.count() == facts.select("service_type", "tripid").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    raw = RawTrips(spark, odd)
    dim = models.dim_zones(raw.zones())

    def facts(split):
        y = raw.yellow().repartition(split, F.rand(split)) if split else raw.yellow()
        g = raw.green().repartition(split, F.rand(split)) if split else raw.green()
        return models.fact_trips(models.stage_green(g), models.stage_yellow(y), dim)

    base = sorted(rows_of_spark(facts(None)), key=str)
    for split in (3, 17):
        assert sorted(rows_of_spark(facts(split)), key=str) == base
        q = sorted(rows_of_spark(reports.quarterly_revenue(facts(split))), key=str)
        assert q == sorted(rows_of_spark(reports.quarterly_revenue(facts(None))), key=str)


def test_recommended_settings_scale_with_input(spark, tiny):
    from cabflow.session import recommended_settings
    from cabflow.sources.tables import table_path
    small = recommended_settings(spark, [table_path(tiny, "yellow_trips")])
    assert int(small["spark.sql.shuffle.partitions"]) == spark.sparkContext.defaultParallelism
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_build_counts_match_the_models(spark, tiny):
    import uuid

    from cabflow.plans import build
    raw = RawTrips(spark, tiny)
    for limit in (None, 100):
        db = f"b_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {db}")
        counts = {r["model"]: r["rows"] for r in
                  build.build_models(spark, raw.green(), raw.yellow(), raw.fhv(), raw.zones(), db, limit).collect()}
        green = models.stage_green(raw.green())
        expected = green.count() if limit is None else min(limit, green.count())
        assert counts["stage_green"] == expected
        assert counts["fact_trips"] == spark.table(f"{db}.fact_trips").count()
        assert list(counts) == list(build.MODEL_ORDER)
