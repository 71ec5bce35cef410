"""Match refunds with the charges that they reverse, and set both aside.

A taxi vendor cancels a trip by delivering it a second time with a negative total.  Left in
place, both rows count as trips, and the fare of one offsets the other's.

Refunds are few, so they are counted first, per trip and amount, and the charges are looked up
by those counts: no shuffle moves the bulk of the trips when the refunds fit a broadcast join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.schemas import DROPOFF_COLUMN, PICKUP_COLUMN


def _with_trip(trips: DataFrame, service: str) -> DataFrame:
    """Trips with what a refund has in common with its charge; in a struct, NULL equals NULL."""
    same = [F.col("VendorID").alias("vendor"), F.col(PICKUP_COLUMN[service]).alias("pickup"), F.col(DROPOFF_COLUMN[service]).alias("dropoff"),
            F.col("PULocationID").alias("from"), F.col("DOLocationID").alias("to"), F.abs("total_amount").alias("amount")]
    return trips.withColumn("trip", F.struct(*same))


def match_refunds(trips: DataFrame, service: str) -> DataFrame:
    """Per trip and amount with a refund: its refunds, and how many of them reverse a charge.

    A refund is a row with a finite total below 0.  It reverses a charge of the same vendor, times
    and zones with exactly the opposite total; a charge is reversed once, so of unequal numbers
    the smaller one is matched.
    """
    known = _with_trip(trips, service)
    refunds = (known.where((F.col("total_amount") < 0) & (F.col("total_amount") > float("-inf")))
               .groupBy("trip").agg(F.count(F.lit(1)).alias("refunds")))
    charges = (known.where("total_amount > 0").join(refunds, "trip", "left_semi")
               .groupBy("trip").agg(F.count(F.lit(1)).alias("charges")))
    return refunds.join(charges, "trip", "left").select(
        "trip", "refunds", F.least("refunds", F.coalesce("charges", F.lit(0))).alias("matched"))


def without_cancelled(trips: DataFrame, matches: DataFrame, service: str) -> DataFrame:
    """Trips without the matched refunds and their charges.

    Where a trip has more charges than refunds, or the reverse, the first ones by all their columns go.
    Only rows of cancelled trips are sorted for that.
    """
    known = _with_trip(trips, service)
    cancelled = matches.where("matched > 0").select("trip", "matched")
    order = Window.partitionBy("trip", F.col("total_amount") < 0).orderBy(*[F.col(f"`{c}`") for c in trips.columns])
    left_over = known.join(cancelled, "trip").withColumn("place", F.row_number().over(order)).where("place > matched")
    return known.join(cancelled, "trip", "left_anti").select(*trips.columns).unionByName(left_over.select(*trips.columns))


def settle_refunds(services: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each service's trips without cancelled ones to ``folder``; refunds per service and pickup month.

    ``services`` has the trips of yellow and green taxis in their fixed schemas; the trips go to
    ``trips/<service>`` and the matches to ``matches/<service>``, both new.  ``unmatched_amount`` adds up
    the refunds without a charge, each rounded to cents.
    """
    reports = []
    for service, trips in services.items():
        spark = trips.sparkSession
        match_refunds(trips, service).write.parquet(f"{folder}/matches/{service}")
        matches = spark.read.parquet(f"{folder}/matches/{service}")
        without_cancelled(trips, matches, service).write.parquet(f"{folder}/trips/{service}")
        open_amount = F.col("trip.amount").try_cast("decimal(38,2)") * (F.col("matched") - F.col("refunds"))
        reports.append(matches.groupBy(
            F.lit(service).alias("service"), F.year("trip.pickup").cast("long").alias("year"), F.month("trip.pickup").cast("long").alias("month"),
        ).agg(F.sum("refunds").alias("refunds"), F.sum("matched").alias("matched"),
              F.coalesce(F.sum(open_amount), F.lit(0)).cast("decimal(38,2)").alias("unmatched_amount")))
    return reduce(DataFrame.unionByName, reports)
