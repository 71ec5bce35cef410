"""Approximate, sampled, iterative, streaming and learned jobs, checked against
brute-force answers or the error bounds they promise."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cabflow import jobs, schemas
from cabflow.operators import sketches
from cabflow.operators.graph import component_labels
from cabflow.plans import analytics, blocks, build, models, reports
from cabflow.sources.tables import RawTrips
from cabflow.streaming import trips as stream_trips
from cabflow.streaming.sources import stream_table


def test_heavy_hitters_meet_their_bounds(spark, small):
    staged = models.stage_fhv(RawTrips(spark, small).fhv()).select(analytics.normalized_base().alias("base"))
    exact = {r[0]: r[1] for r in staged.groupBy("base").count().collect()}
    n = sum(exact.values())
    phi, eps = 0.05, 0.01
    got = {r["base"]: r["est_count"] for r in sketches.heavy_hitters(staged, "base", phi, eps).collect()}
    for base, c in exact.items():
        if c >= phi * n:
            assert base in got
    for base, est in got.items():
        assert exact[base] >= (phi - eps) * n
        assert abs(est - exact[base]) <= eps * n


def test_heavy_hitters_of_skewed_rows(spark):
    # One item holds a third of the rows; the rest are spread thin.
    values = ["hot"] * 3000 + [f"k{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    got = {r[0]: r[1] for r in sketches.heavy_hitters(df, "v", 0.2, 0.01).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 90


def test_sampled_interval_collapses_with_full_sample(spark, tiny):
    facts = jobs.build_facts(RawTrips(spark, tiny))
    exact = {(r[0], r[1]): float(r[2]) for r in facts.groupBy("service_type", F.month("pickup_datetime"))
             .agg(F.sum("total_amount")).collect()}
    est = sketches.sampled_sum(facts.withColumn("m", F.month("pickup_datetime")), ["service_type", "m"],
                               "total_amount", 1.0, 3).collect()
    for r in est:
        assert abs(r["estimate"] - exact[(r["service_type"], r["m"])]) < 1e-6
        assert abs(r["high"] - r["low"]) < 1e-6


def test_sampled_interval_covers_exact_revenue(spark, small):
    facts = jobs.build_facts(RawTrips(spark, small)).withColumn("y", F.year("pickup_datetime")).withColumn(
        "m", F.month("pickup_datetime"))
    exact = {(r[0], r[1], r[2]): float(r[3]) for r in facts.groupBy("service_type", "y", "m")
             .agg(F.sum("total_amount")).collect()}
    # A single run has only a couple of dozen qualifying groups, so coverage is
    # pooled over several independent samples.
    covered = []
    for seed in range(5):
        est = sketches.sampled_sum(facts, ["service_type", "y", "m"], "total_amount", 0.3, seed)
        covered += [r["low"] <= exact[(r["service_type"], r["y"], r["m"])] <= r["high"]
                    for r in est.where("sampled >= 100").collect()]
    assert len(covered) > 50
    assert sum(covered) >= 0.9 * len(covered)


def test_approx_routes_within_five_percent(spark, small):
    got = jobs.approx_distinct_routes(spark, small).collect()
    raw = RawTrips(spark, small)
    t = (raw.yellow().select(F.lit("yellow").alias("s"), "source_file", "PULocationID", "DOLocationID")
         .unionByName(raw.green().select(F.lit("green").alias("s"), "source_file", "PULocationID", "DOLocationID"))
         .unionByName(raw.fhv().select(F.lit("fhv").alias("s"), "source_file",
                                       F.col("PUlocationID").alias("PULocationID"),
                                       F.col("DOlocationID").alias("DOLocationID"))))
    t = t.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).withColumn(
        "sm", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
    exact = {(r[0], r[1]): r[2] for r in t.groupBy("s", "sm").agg(F.count_distinct("PULocationID", "DOLocationID")).collect()}
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["service"], r["source_month"])]
        assert abs(r["routes"] - e) <= 0.05 * e


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_sketch_fare_percentiles_within_rank_bounds(spark, small):
    facts = jobs.build_facts(RawTrips(spark, small))
    got = reports.monthly_fare_percentiles(facts).collect()
    f = reports.pickup_date_between(facts, "2019-01-01", "2020-12-31").where(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin("Cash", "Credit card"))
    groups = {}
    for r in f.select("service_type", F.year("pickup_datetime"), F.month("pickup_datetime"), "fare_amount").collect():
        groups.setdefault((r[0], r[1], r[2]), []).append(r[3])
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["service_type"], r["year"], r["month"])]
        assert r["p90"] <= r["p95"] <= r["p97"]
        for name, q in (("p97", 0.97), ("p95", 0.95), ("p90", 0.90)):
            assert _rank_ok(vals, r[name], q, 0.01)


def test_sketch_median_within_rank_bounds(spark, tiny):
    got = jobs.approx_zone_median_fare(spark, tiny).collect()
    facts = jobs.build_facts(RawTrips(spark, tiny)).where("fare_amount > 0")
    groups = {}
    for r in facts.select("service_type", "pickup_locationid", "fare_amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        vals = groups[(r["service_type"], r["pickup_locationid"])]
        assert r["trips"] == len(vals) and _rank_ok(vals, r["median_fare"], 0.5, 0.01)


def test_pagerank_matches_power_iteration(spark, tiny):
    got = {r["locationid"]: (r["rank"], r["position"]) for r in jobs.zone_flow_pagerank(spark, tiny).collect()}
    facts, dim = jobs._facts_and_dim(spark, tiny)
    nodes = sorted(r[0] for r in models.known_zones(dim).select("locationid").collect())
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in facts.groupBy("pickup_locationid", "dropoff_locationid").count().collect():
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        nr = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        if np.abs(nr - r).max() <= 1e-12:
            r = nr
            break
        r = nr
    assert set(got) == set(nodes)
    assert max(abs(got[v][0] - r[idx[v]]) for v in nodes) < 1e-9
    order = sorted(nodes, key=lambda v: (-got[v][0], v))
    assert [got[v][1] for v in order] == list(range(1, n + 1))


def test_components_of_a_long_chain(spark):
    edges = spark.range(1500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert component_labels(edges).where("label = 0").count() == 1501


def test_components_match_union_find(spark, small):
    m = 15
    got = {r["locationid"]: (r["component"], r["component_size"]) for r in jobs.zone_flow_components(spark, small, m).collect()}
    facts, dim = jobs._facts_and_dim(spark, small)
    nodes = [r[0] for r in models.known_zones(dim).select("locationid").collect()]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    pair = {}
    for a, b, c in facts.groupBy("pickup_locationid", "dropoff_locationid").count().collect():
        if a != b:
            k = (min(a, b), max(a, b))
            pair[k] = pair.get(k, 0) + c
    for (a, b), c in pair.items():
        if c >= m:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in nodes}
    sizes = {}
    for v, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    smallest = {}
    for v, c in comp.items():
        smallest[c] = min(smallest.get(c, v), v)
    assert got == {v: (smallest[comp[v]], sizes[comp[v]]) for v in nodes}


def test_merge_month_matches_full_build_and_is_idempotent(spark, tiny):
    merged = jobs.fact_trips_merge(spark, tiny)
    full = jobs.build_facts(RawTrips(spark, tiny)).select("service_type", "tripid")
    keys = merged.select("service_type", "tripid")
    assert keys.exceptAll(full).count() == 0 and full.exceptAll(keys).count() == 0
    assert keys.count() == keys.distinct().count()


def test_merge_twice_changes_nothing(spark, tiny):
    raw = RawTrips(spark, tiny)
    dim = models.dim_zones(raw.zones())
    month = "2020-06"

    def facts_of(keep):
        return models.fact_trips(models.stage_green(build.month_of_files(raw.green(), month, keep)),
                                 models.stage_yellow(build.month_of_files(raw.yellow(), month, keep)), dim)

    db = f"m_{os.getpid()}_{np.random.randint(1 << 30)}"
    root = tempfile.mkdtemp(prefix="cabflow-merge-")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    build.store_facts_bucketed(facts_of(False), f"{db}.f", f"{root}/v0", 4)
    old = spark.table(f"{db}.f").collect()
    once = build.merge_month(spark, f"{db}.f", facts_of(True), root, 4).collect()
    twice = build.merge_month(spark, f"{db}.f", facts_of(True), root, 4).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    incoming = {(r["service_type"], r["tripid"]) for r in facts_of(True).collect()}
    unmatched_old = sorted(tuple(r) for r in old if (r["service_type"], r["tripid"]) not in incoming)
    unmatched_new = sorted(tuple(r) for r in once if (r["service_type"], r["tripid"]) not in incoming)
    assert unmatched_old == unmatched_new


def test_streaming_ingest_survives_restarts(spark, tiny):
    raw = RawTrips(spark, tiny).table("yellow_trips")
    inbox = tempfile.mkdtemp(prefix="cabflow-inbox-")
    work = tempfile.mkdtemp(prefix="cabflow-stream-")
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    half = len(files) // 2

    def drop(names, tag):
        raw.where(F.col("source_file").isin(names)).write.parquet(f"{inbox}/{tag}")

    def run():
        s = stream_table(spark, f"{inbox}/*/*.parquet", raw.schema)
        stream_trips.ingest(stream_trips.conformed_yellow([s]), f"{work}/sink", f"{work}/ck").awaitTermination()
        return spark.read.parquet(f"{work}/sink").count()

    drop(files[:half], "a")
    assert run() == raw.where(F.col("source_file").isin(files[:half])).count()
    drop(files[half:], "b")
    assert run() == raw.count()
    assert run() == raw.count()


def test_streaming_dedup_emits_each_key_once(spark, tiny):
    out = jobs.streaming_trip_dedup(spark, tiny)
    keys = out.select("service_type", "vendorid", "pickup_datetime")
    assert keys.count() == keys.distinct().count()
    raw = RawTrips(spark, tiny)
    staged = (models.stage_yellow(raw.yellow()).select(F.lit("Yellow").alias("service_type"), "vendorid", "pickup_datetime")
              .unionByName(models.stage_green(raw.green()).select(F.lit("Green").alias("service_type"), "vendorid",
                                                                   "pickup_datetime")))
    assert keys.exceptAll(staged).count() == 0 and staged.exceptAll(keys).count() == 0


def test_streaming_windows_with_a_watermark_only_drop_rows(spark, tiny):
    unbounded = {(r[0], r[1]): r[3] for r in jobs.streaming_zone_counts(spark, tiny).collect()}
    late = jobs.streaming_zone_counts(spark, tiny, lateness="30 days").collect()
    for r in late:
        assert r["trips"] <= unbounded[(r["PULocationID"], r["window_start"])]


def test_each_stream_batch_writes_only_the_windows_it_touches(spark, tmp_path):
    source = str(tmp_path / "in")
    schema = "PULocationID double, tpep_pickup_datetime timestamp_ntz, total_amount double"

    def arrive(*rows):
        spark.createDataFrame([(zone, dt.datetime(2019, 1, 1, 8, minute), total) for zone, minute, total in rows], schema).coalesce(1) \
            .write.mode("append").parquet(source)
        stream_trips.zone_counts(stream_table(spark, source, spark.read.parquet(source).schema),
                                 str(tmp_path / "sink"), str(tmp_path / "state")).awaitTermination()

    arrive((1.0, 1, 5.0), (1.0, 20, 1.0), (2.0, 1, None))
    arrive((1.0, 14, 2.5))
    changes = spark.read.parquet(str(tmp_path / "sink"))
    assert sorted(r["count"] for r in changes.groupBy("batch").count().collect() if r["count"]) == [1, 3]
    current = stream_trips.current_zone_counts(spark, str(tmp_path / "sink")).collect()
    assert {(r.PULocationID, r.window_start.minute): (r.trips, r.revenue) for r in current} == {
        (1.0, 0): (2, 7.5), (1.0, 15): (1, 1.0), (2.0, 0): (1, None)}


def test_small_files_share_a_stream_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    rows = spark.range(60).selectExpr("cast(id % 3 as double) PULocationID", "timestamp_ntz'2019-01-01 08:00:00' tpep_pickup_datetime",
                                      "1D total_amount")
    rows.repartition(6).write.parquet(source)
    stream = stream_table(spark, source, spark.read.parquet(source).schema)
    query = stream_trips.zone_counts(stream, str(tmp_path / "sink"), str(tmp_path / "state"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [60]
    assert {r.trips for r in stream_trips.current_zone_counts(spark, str(tmp_path / "sink")).collect()} == {20}


def test_small_files_share_a_deduplication_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(60).selectExpr("'Green' service_type", "id % 7 vendorid", "timestamp_ntz'2019-01-01 08:00:00' pickup_datetime") \
        .repartition(6).write.parquet(source)
    stream = stream_table(spark, source, spark.read.parquet(source).schema)
    query = stream_trips.dedup(stream, str(tmp_path / "sink"), str(tmp_path / "state"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [60]
    assert sorted(r.vendorid for r in spark.read.parquet(str(tmp_path / "sink")).collect()) == list(range(7))


def test_learned_models_beat_their_bars(spark, small):
    fare = jobs.fare_estimate_model(spark, small).collect()[0]
    assert fare["test_trips"] > 0 and fare["mae"] <= 0.5 * fare["baseline_mae"]
    tip = jobs.tip_likelihood_model(spark, small).collect()[0]
    assert tip["test_trips"] > 0 and tip["auc"] >= 0.5 and 0 < tip["positive_share"] < 1


def test_conformed_streams_keep_the_layout(spark, tiny):
    raw = RawTrips(spark, tiny)
    s = stream_table(spark, f"{tiny}/yellow_trips_v2.parquet", raw.table("yellow_trips_v2").schema)
    conformed = stream_trips.conformed_yellow([s])
    assert conformed.columns == [f.name for f in schemas.YELLOW.fields] + ["source_month"]


def test_block_quantiles_within_rank_bounds(spark, tiny):
    got = blocks.approx_quantiles(spark, tiny).collect()
    y = RawTrips(spark, tiny).yellow().withColumn("m", F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
    groups = {}
    for r in y.where(F.col("fare_amount").isNotNull()).select("m", "fare_amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert len(got) == len(groups)
    for r in got:
        for name, q in (("p97", 0.97), ("p95", 0.95), ("p90", 0.90)):
            assert _rank_ok(groups[r["source_month"]], r[name], q, 0.01)


def test_streaming_dedup_remembers_keys_across_restarts(spark, tiny):
    raw = RawTrips(spark, tiny).table("green_trips")
    inbox = tempfile.mkdtemp(prefix="cabflow-inbox-")
    work = tempfile.mkdtemp(prefix="cabflow-dedup-")
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    yellow_dir = tempfile.mkdtemp(prefix="cabflow-noyellow-")
    spark.createDataFrame([], schemas.YELLOW).write.parquet(f"{yellow_dir}/y")

    def run():
        green = stream_table(spark, f"{inbox}/*/*.parquet", raw.schema)
        yellow = stream_table(spark, f"{yellow_dir}/y", schemas.YELLOW)
        keyed = stream_trips.trip_keys(yellow, green)
        stream_trips.dedup(keyed, f"{work}/sink", f"{work}/ck").awaitTermination()
        return spark.read.parquet(f"{work}/sink")

    # Every file is delivered twice, in two runs, so the second run sees only known keys.
    raw.write.parquet(f"{inbox}/first")
    once = run().count()
    raw.write.parquet(f"{inbox}/again")
    out = run()
    keys = out.select("service_type", "vendorid", "pickup_datetime")
    assert out.count() == once == keys.distinct().count()
    assert once == models.stage_green(RawTrips(spark, tiny).green()).count()
    assert files
