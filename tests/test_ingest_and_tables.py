"""Round trips and reruns of the writers: lake landing, CSV conversion, warehouse tables, JDBC."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import jobs, schemas
from cabflow.sources import  lake, warehouse
from cabflow.sources.tables import RawTrips


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"cabflow-{prefix}-")


def counts(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_backfill_then_month_rerun_changes_nothing(spark, tiny):
    raw = RawTrips(spark, tiny)
    root = fresh("lake")
    sources = {s: [raw.table(t) for t in ts] for s, ts in lake.SERVICE_TABLES.items()}
    lake.land_services(sources, root)
    first = counts(lake.landed_counts(spark, root, lake.SERVICE_TABLES))
    lake.land_month(sources["yellow"], "yellow", "2019-03", root)
    lake.land_month(sources["yellow"], "yellow", "2019-03", root)
    assert counts(lake.landed_counts(spark, root, lake.SERVICE_TABLES)) == first
    lake.land_services(sources, root)
    assert counts(lake.landed_counts(spark, root, lake.SERVICE_TABLES)) == first


def test_landed_files_keep_the_service_schema(spark, tiny):
    raw = RawTrips(spark, tiny)
    root = fresh("lake")
    lake.land_services({"yellow": [raw.table("yellow_trips"), raw.table("yellow_trips_v2")]}, root)
    landed = lake.read_landed(spark, root, "yellow")
    assert [f.name for f in landed.schema.fields][:19] == [f.name for f in schemas.YELLOW.fields]
    assert landed.count() == raw.table("yellow_trips").count() + raw.table("yellow_trips_v2").count()


def test_files_and_months_delivered_without_rows_replace_their_old_ones(spark, tiny):
    # Lines made up for the test: a file arrives with one good and one short line, then with one of them only.
    header = ",".join(f.name for f in schemas.YELLOW_CSV.fields)
    good = "1,2019-01-01 00:10:00,2019-01-01 00:20:00,1,2.5,1,N,100,200,1,9.5,0.5,0.5,2,0,0.3,12.8,"
    out, bad = fresh("csv"), fresh("csv")

    def deliver(name, *texts):
        rows = [(name, i, text) for i, text in enumerate((header, *texts), 1)]
        lake.csv_to_parquet(spark.createDataFrame(rows, "file_name string, line_no long, line string"), out, quarantine=bad)
        return [{r[0] for r in spark.read.parquet(path).select("file_name").collect()} for path in (out, bad)]

    assert deliver("a=1.csv.gz", good, "1,2") == [{"a=1.csv.gz"}] * 2
    assert deliver("b.csv.gz", good, "1,2") == [{"a=1.csv.gz", "b.csv.gz"}] * 2
    assert deliver("a=1.csv.gz", good) == [{"a=1.csv.gz", "b.csv.gz"}, {"b.csv.gz"}]
    assert deliver("a=1.csv.gz", "1,2") == [{"b.csv.gz"}, {"a=1.csv.gz", "b.csv.gz"}]

    trips, root = RawTrips(spark, tiny).table("green_trips"), fresh("lake")
    lake.land_services({"green": [trips]}, root)
    before = counts(lake.landed_counts(spark, root, ["green"]))
    lake.land_month([trips.limit(0)], "green", "2019-03", root)
    after = counts(lake.landed_counts(spark, root, ["green"]))
    assert len(after) == len(before) - 1 and set(after) < set(before)


def test_external_table_sees_new_months_and_ctas_replaces(spark, tiny):
    raw = RawTrips(spark, tiny)
    root = fresh("lake")
    yellow_v1 = raw.table("yellow_trips")
    lake.land_services({"yellow": [yellow_v1]}, root)
    schema = T.StructType(schemas.YELLOW.fields + [T.StructField("source_month", T.StringType())])
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh('db')}'")
    ext = warehouse.register_growing(spark, f"{db}.ext", lake.service_path(root, "yellow"), schema)
    assert ext.schema == schema
    n1 = ext.count()
    lake.land_services({"yellow": [raw.table("yellow_trips_v2")]}, root)
    assert spark.table(f"{db}.ext").count() == n1 + raw.table("yellow_trips_v2").count()
    warehouse.register_growing(spark, f"{db}.ext", lake.service_path(root, "yellow"), schema)
    m1 = warehouse.replace_managed(spark, f"{db}.managed", spark.table(f"{db}.ext")).count()
    m2 = warehouse.replace_managed(spark, f"{db}.managed", spark.table(f"{db}.ext")).count()
    assert m1 == m2 == spark.table(f"{db}.ext").count()
    with pytest.raises(ValueError):
        warehouse.replace_managed(spark, f"{db}.managed", spark.table(f"{db}.managed"))


def test_stopped_backfill_goes_on_and_tables_are_replaced(spark, tiny, monkeypatch):
    raw = RawTrips(spark, tiny)
    root = fresh("lake")
    fhv = raw.table("fhv_trips")
    early = fhv.where(F.col("source_file") < "fhv_tripdata_2019-05")
    lake.land_missing({"fhv": [early]}, root)
    before = {f for f in lake.read_landed(spark, root, "fhv").inputFiles()}
    lake.land_missing({"fhv": [fhv]}, root)
    assert before < set(lake.read_landed(spark, root, "fhv").inputFiles())
    assert lake.read_landed(spark, root, "fhv").count() == fhv.count()

    def never(*_):
        raise AssertionError("nothing is left to land")

    monkeypatch.setattr(lake, "write_months", never)
    lake.land_missing({"fhv": [fhv]}, root)
    monkeypatch.undo()

    # The same jobs again find their tables and replace the contents.
    name = raw.csv_lines().select("file_name").first()[0]
    for job in (jobs.ctas_replace, jobs.load_overwrite, jobs.ingest_csv_to_warehouse, jobs.monthly_backfill):
        assert job(spark, tiny).count() == job(spark, tiny).count() > 0
    assert jobs.load_overwrite(spark, tiny, "source_month=2019-0*").count() < jobs.load_overwrite(spark, tiny).count()
    assert jobs.ingest_csv_to_warehouse(spark, tiny, [name]).count() == jobs.csv_scan(spark, tiny).count()


def test_date_partitions_prune_and_bound_midnight(spark, tiny):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh('db')}'")
    rows = [(1.0, "2019-03-15 00:00:00"), (2.0, "2019-03-15 00:00:01"), (4.0, "2019-03-01 00:00:00"),
            (5.0, "2019-02-28 23:59:59")]
    df = spark.createDataFrame(rows, "VendorID double, t string").select(
        "VendorID", F.col("t").cast("timestamp_ntz").alias("tpep_dropoff_datetime"))
    table = warehouse.partition_by_date(df, f"{db}.p", "tpep_dropoff_datetime", "dropoff_date", "VendorID")
    picked = warehouse.read_time_range(table, "tpep_dropoff_datetime", "dropoff_date", "2019-03-01", "2019-03-15")
    assert sorted(r[0] for r in picked.select("VendorID").collect()) == [1.0, 4.0]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dropoff_date" in plan


def test_stored_table_follows_its_inputs(spark):
    from cabflow.plans import materialize
    src = fresh("inputs")
    spark.range(5).write.parquet(f"{src}/t")
    built = []

    def make():
        built.append(1)
        return spark.read.parquet(f"{src}/t").selectExpr("id * 2 AS v")

    a = materialize.reuse_or_build(spark, "doubled", [f"{src}/t"], make)
    b = materialize.reuse_or_build(spark, "doubled", [f"{src}/t"], make)
    assert len(built) == 1 and sorted(r[0] for r in b.collect()) == [0, 2, 4, 6, 8]
    assert a.inputFiles() == b.inputFiles()
    spark.range(5, 7).write.mode("append").parquet(f"{src}/t")
    c = materialize.reuse_or_build(spark, "doubled", [f"{src}/t"], make)
    assert len(built) == 2 and sorted(r[0] for r in c.collect()) == [0, 2, 4, 6, 8, 10, 12]
