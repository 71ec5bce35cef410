"""The physical plans have the shape that scales: pruned scans, pushed filters,
broadcast dimension joins, map-side trimming of repeated keys, and no Python in
the row path of the SQL jobs."""

from __future__ import annotations

from cabflow import jobs
from cabflow.plans import build, reports
from cabflow.sources.tables import RawTrips


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_projection_reads_only_its_columns(spark, tiny):
    plan = plan_of(jobs.location_columns(spark, tiny))
    schemas_read = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas_read
    for line in schemas_read:
        read = line.split("ReadSchema: ")[1]
        assert "PULocationID" in read and "DOLocationID" in read
        assert "fare_amount" not in read and "tpep_pickup_datetime" not in read


def test_report_date_range_reaches_the_scan(spark, tiny):
    plan = plan_of(reports.quarterly_revenue(jobs.compute_facts(RawTrips(spark, tiny))))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "pickup_datetime" in line]
    assert scans and all("PushedFilters" in s and "pickup_datetime" in s.split("PushedFilters")[1] for s in scans)


def test_zone_joins_are_broadcast_and_dedup_trims_before_the_shuffle(spark, tiny):
    plan = plan_of(jobs.compute_facts(RawTrips(spark, tiny)))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    # One window group limit on each side of the shuffle, per service.
    assert plan.count("WindowGroupLimit") == 4


def test_stored_facts_move_each_trip_once(spark, tiny):
    raw = RawTrips(spark, tiny)
    written = spark.read.parquet(jobs.stored_facts_path(raw))
    plan = plan_of(jobs.facts_by_time(raw))
    # One exchange per service serves both the deduplication and the folders by month.
    assert plan.count("Exchange rangepartitioning") == 2 and "Exchange hashpartitioning" not in plan
    # A month's trips lie in the files of few tasks, not in one file of every task.
    ranges = 2 * spark.sparkContext.defaultParallelism
    assert len(written.inputFiles()) <= 2 * written.select("pickup_month").distinct().count() + ranges
    expected = jobs.compute_facts(raw)
    stored = written.select(*expected.columns)
    assert stored.count() == expected.count() and stored.exceptAll(expected).isEmpty()


def test_stored_facts_move_no_column_that_they_lack(spark, tiny):
    scans = [line for line in plan_of(jobs.facts_by_time(RawTrips(spark, tiny))).split("\n") if "ReadSchema" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: ")[1].lower()
        assert "congestion_surcharge" not in read and "airport_fee" not in read


def test_outlier_report_moves_its_trips_once_for_the_quartiles(spark, tiny):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.fare_outlier_report(spark, tiny))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # The other exchange brings the trips to the bounds of their group.
    assert plan.count("Exchange hashpartitioning") == 2


def test_sql_jobs_run_no_python(spark, tiny):
    for job in (jobs.fact_trips, jobs.quarterly_revenue, jobs.monthly_fare_percentiles, jobs.csv_scan,
                jobs.tip_ratio_by_borough, jobs.duplicate_trip_report, jobs.source_audit):
        plan = plan_of(job(spark, tiny))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exact_percentiles_aggregate_before_the_window(spark, tiny):
    plan = plan_of(jobs.monthly_fare_percentiles_exact(spark, tiny))
    # Values are counted per (group, fare) with a partial aggregate before any window runs.
    assert "partial_count" in plan
    assert plan.index("Window") < plan.rindex("partial_count")


def test_sketch_percentiles_merge_partial_sketches(spark, tiny):
    plan = plan_of(reports.monthly_fare_percentiles(jobs.compute_facts(RawTrips(spark, tiny))))
    assert "partial_percentile_approx" in plan


def test_reports_read_the_stored_facts_pruned(spark, tiny):
    raw = RawTrips(spark, tiny)
    first = jobs.build_facts(raw)
    again = jobs.build_facts(raw)
    assert first.inputFiles() == again.inputFiles()
    plan = plan_of(reports.quarterly_revenue(again))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1
    read = scans[0].split("ReadSchema: ")[1]
    assert "total_amount" in read and "fare_amount" not in read and "tripid" not in read
    assert "pickup_datetime" in scans[0].split("PushedFilters")[1]
    partitions = scans[0].split("PartitionFilters: ")[1].split("]")[0]
    assert "201901" in partitions and "202012" in partitions


def test_drop_off_range_reads_only_matching_dates(spark, tiny):
    plan = plan_of(jobs.vendors_in_range(spark, tiny))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1 and "PartitionFilters" in scans[0]
    filters = scans[0].split("PartitionFilters: ")[1].split("]")[0]
    assert "dropoff_date" in filters and "2019-03-01" in filters and "2019-03-15" in filters


def test_merge_shuffles_only_the_incoming_month(spark, tiny):
    import tempfile
    import uuid

    from cabflow.plans import build
    raw = RawTrips(spark, tiny)
    facts = jobs.compute_facts(raw)
    db = f"p_{uuid.uuid4().hex[:8]}"
    root = tempfile.mkdtemp(prefix="cabflow-bucketed-")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    stored = build.store_facts_bucketed(facts, f"{db}.f", f"{root}/v0", 8)
    incoming = facts.where("service_type = 'Green'").select(*build.MERGE_KEYS)
    plan = plan_of(stored.join(incoming, build.MERGE_KEYS, "left_anti"))
    stored_side = plan.split("SortMergeJoin")[1].split("+- Sort")[0]
    assert "Exchange" not in stored_side and f"{db}.f" in stored_side


def test_merge_buckets_follow_the_size_of_the_input(spark, tiny, monkeypatch):
    assert build.bucket_count(0) == 8 and build.bucket_count(4 * 1024**3) == 128
    monkeypatch.setattr(build, "BUCKET_BYTES", 8_000)
    used = []
    monkeypatch.setattr(build, "store_facts_bucketed", lambda facts, table, location, buckets: used.append(buckets))
    monkeypatch.setattr(build, "merge_month", lambda spark, table, incoming, root, buckets: used.append(buckets) or incoming)
    jobs.fact_trips_merge(spark, tiny)
    assert used[0] == used[1] > 8
