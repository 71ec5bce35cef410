"""Report requests and travel times on hand-made trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cabflow.plans import requests, travel_times

START = dt.datetime(2019, 6, 3, 8)


def fhv(spark, trips):
    """For-hire trips as (pickup zone, drop-off zone, seconds), with zones named by their ids."""
    rows = [(START, None if s is None else START + dt.timedelta(seconds=s), a, b, f"Zone {a}", f"Zone {b}", 2019, 6) for a, b, s in trips]
    return spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid long, "
                                       "dolocationid long, pickup_zone string, dropoff_zone string, year long, month long")


def test_travel_times_match_shortest_paths(spark):
    pick = random.Random(3)
    direct = {(a, b): pick.randrange(100, 2000, 2) for a in range(14) for b in range(14) if a != b and pick.random() < 0.2}
    trips = [(a, b, s + shift) for (a, b), s in direct.items() for shift in (-50, -1, 1, 90)]
    odd = [(0, 0, 60), (1, 20, 60), (1, 20, 70), (1, 20, 0), (1, 20, -5), (1, 20, None)]
    best = {pair: (s, 1) for pair, s in direct.items()}
    for via in range(14):
        for a in range(14):
            for b in range(14):
                if a != b and (a, via) in best and (via, b) in best:
                    chain = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
                    best[a, b] = min(best.get((a, b), chain), chain)
    found = travel_times.zone_travel_times(fhv(spark, trips + odd)).collect()
    assert {(r.pulocationid, r.dolocationid): (r.seconds, r.legs) for r in found} == best
    assert all(r.direct_seconds == direct.get((r.pulocationid, r.dolocationid)) for r in found)
    assert travel_times.zone_travel_times(fhv(spark, odd)).collect() == []


def test_requests_set_period_zones_and_rank(spark):
    trips = fhv(spark, [(1, 2, 60), (1, 3, 90), (1, 4, 30), (5, 2, 10)])
    june = {"year": 2019, "month": 6, "pickup_zones": ["zone 1"]}
    name = "fhv_traveltime_p90"
    found = requests.answer_requests(trips, trips, [(name, june | {"n": 1}), (name, june), (name, june), (name, {}), (name, june | {"month": 7})])
    assert sorted((r.request, r.period, r.dropoff_zone, r.measure, r.value) for r in found.collect()) == [
        (1, 6, "Zone 3", "p90", 90), (2, 6, "Zone 2", "p90", 60), (3, 6, "Zone 2", "p90", 60)]
    with pytest.raises(ValueError, match="unknown report"):
        requests.answer_requests(trips, trips, [("another", {})])
