"""Fastest usual for-hire travel times between zones, through other zones where few trips go directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds
from cabflow.operators.percentiles import continuous_percentiles
from cabflow.plans.models import DIM_FHV_TRIPS_STEPS_SQL
from cabflow.session import checkpoint_root

ENDS = ["pulocationid", "dolocationid"]


def direct_times(fhv_trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Median seconds of the trips between two different zones, where there are at least ``min_trips``.

    Trips count if they end later than they start, both cut to the second.
    """
    trips = (fhv_trips.where("pulocationid <> dolocationid")
             .select(*ENDS, duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration")).where("duration > 0"))
    usual = trips.groupBy(*ENDS).agg(F.count("duration").alias("trips")).where(F.col("trips") >= min_trips).drop("trips")
    return usual.join(continuous_percentiles(trips, ENDS, "duration", {"seconds": 0.5}), ENDS).select(*ENDS, "seconds")


def zone_travel_times(fhv_trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """The fastest chain of direct times between every two zones that one connects.

    ``legs`` is the number of direct times in it, the fewest where several are equally fast;
    ``direct_seconds`` is NULL where too few trips go directly.  Every step joins the best chains
    with each other, which doubles the legs they can have, until none gets faster.  The tables
    hold at most one row per pair of zones, however many trips there are.
    """
    checkpoint_root(fhv_trips.sparkSession)
    direct = direct_times(fhv_trips, min_trips).checkpoint()
    best = direct.select(*ENDS, F.struct("seconds", F.lit(1).cast("long").alias("legs")).alias("chain"))
    state = None
    while (new_state := tuple(best.agg(F.count("chain"), F.sum("chain.seconds"), F.sum("chain.legs")).first())) != state:
        state = new_state
        onward = best.select(F.col("pulocationid").alias("via"), F.col("dolocationid").alias("to"), F.col("chain").alias("rest"))
        joined = (best.join(onward, (F.col("dolocationid") == F.col("via")) & (F.col("pulocationid") != F.col("to")))
                  .select("pulocationid", F.col("to").alias("dolocationid"), F.struct(
                      (F.col("chain.seconds") + F.col("rest.seconds")).alias("seconds"),
                      (F.col("chain.legs") + F.col("rest.legs")).alias("legs")).alias("chain")))
        best = best.unionByName(joined).groupBy(*ENDS).agg(F.min("chain").alias("chain")).checkpoint()
    return (best.join(direct.withColumnRenamed("seconds", "direct_seconds"), ENDS, "left")
            .select(*ENDS, "chain.seconds", "direct_seconds", "chain.legs"))


# ---------------------------------------------------------------------------
# The same in plain SQL (DuckDB dialect).  Chains grow by one direct time per step, and only while
# they are faster than any that is known between their ends.

ZONE_TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE {DIM_FHV_TRIPS_STEPS_SQL},
trips AS (
    SELECT pulocationid AS a, dolocationid AS b,
           date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) AS duration
    FROM dim_fhv_trips WHERE pulocationid <> dolocationid
),
direct AS (
    SELECT a, b, median(duration) AS seconds FROM trips WHERE duration > 0 GROUP BY a, b HAVING count(*) >= 3
),
chains(a, b, seconds, legs) USING KEY (a, b) AS (
    SELECT a, b, seconds, CAST(1 AS BIGINT) FROM direct
    UNION
    SELECT n.a, n.b, n.best.seconds, n.best.legs
    FROM (
        SELECT c.a, d.b, min({{'seconds': c.seconds + d.seconds, 'legs': c.legs + 1}}) AS best
        FROM chains c JOIN direct d ON c.b = d.a WHERE c.a <> d.b GROUP BY c.a, d.b
    ) n LEFT JOIN recurring.chains k ON n.a = k.a AND n.b = k.b
    WHERE k.a IS NULL OR n.best < {{'seconds': k.seconds, 'legs': k.legs}}
)
SELECT c.a AS pulocationid, c.b AS dolocationid, c.seconds, d.seconds AS direct_seconds, c.legs
FROM chains c LEFT JOIN direct d ON c.a = d.a AND c.b = d.b"""
