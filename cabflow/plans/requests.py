"""Answers to a list of report requests, each for its own period, zones or rank.

A request names a report and any of the report's parameters; those left out keep the report's
defaults.  All answers come in one table, a row per value, so that any mix of reports fits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.plans import reports

DEFAULT_REQUESTS = (
    ("quarterly_revenue", {"start": "2019-04-01", "end": "2020-06-30"}),
    ("monthly_fare_percentiles_exact", {"start": "2020-04-01", "end": "2020-04-30"}),
    ("fhv_traveltime_p90", {"year": 2019, "month": 6, "n": 1,
                            "pickup_zones": ("heron field airport", "copper bay airport")}),
)


def _travel_times(fhv_trips: DataFrame, year: int = 2019, month: int = 11, **others: Any) -> DataFrame:
    """Travel times with the month they were asked for."""
    return (reports.fhv_traveltime_p90(fhv_trips, year=year, month=month, **others)
            .withColumns({"year": F.lit(year), "month": F.lit(month)}))


# Per report: the trips it reads, the report, the column that holds the period, and its values.
REPORTS = {
    "quarterly_revenue": ("facts", reports.quarterly_revenue, "quarter", ("revenue", "revenue_last_q", "growth")),
    "monthly_fare_percentiles_exact": ("facts", lambda facts, **asked: reports.monthly_fare_percentiles(facts, exact=True, **asked),
                                       "month", ("p97", "p95", "p90")),
    "fhv_traveltime_p90": ("fhv", _travel_times, "month", ("p90",)),
}


def answer_requests(facts: DataFrame, fhv_trips: DataFrame, requests: Sequence[tuple[str, Mapping[str, Any]]] = DEFAULT_REQUESTS) -> DataFrame:
    """One row per request, report row and value.

    ``request`` is the place in the list, from 1; a repeated request is answered again.  Columns
    that a report doesn't have are NULL.  An unknown report or parameter is an error, and an
    empty list gives no rows.
    """
    trips = {"facts": facts, "fhv": fhv_trips}

    def answer(number: int, name: str, asked: Mapping[str, Any]) -> DataFrame:
        if name not in REPORTS:
            raise ValueError(f"unknown report {name!r}; known are {', '.join(REPORTS)}")
        source, report, period, measures = REPORTS[name]
        rows = report(trips[source], **asked)

        def text(column: str) -> "F.Column":
            return (F.col(column) if column in rows.columns else F.lit(None)).cast("string").alias(column)

        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,9)").alias("value")) for m in measures])
        return rows.select(F.lit(number).cast("long").alias("request"), F.lit(name).alias("report"), text("service_type"),
                           F.col("year").cast("long").alias("year"), F.col(period).cast("long").alias("period"),
                           text("pickup_zone"), text("dropoff_zone"), F.inline(values))

    answers = [answer(i, name, asked) for i, (name, asked) in enumerate(requests or DEFAULT_REQUESTS[:1], 1)]
    return reduce(DataFrame.unionByName, answers).where(F.lit(bool(requests)))


# ---------------------------------------------------------------------------
# The default requests in plain SQL (DuckDB dialect): each report's statement with its own dates and zones.

def _asked(sql: str, changes: Mapping[str, str]) -> str:
    for default, asked in changes.items():
        sql = sql.replace(default, asked)
    return sql


_REVENUE_SQL = _asked(reports.QUARTERLY_REVENUE_SQL, {"2019-01-01": "2019-04-01", "2020-12-31": "2020-06-30"})
_FARES_SQL = _asked(reports.MONTHLY_FARE_PERCENTILES_EXACT_SQL, {"2019-01-01": "2020-04-01", "2020-12-31": "2020-04-30"})
_TIMES_SQL = _asked(reports.FHV_TRAVELTIME_P90_SQL, {
    "month = 11": "month = 6", "rn = 2": "rn = 1",
    "'portside airfield', 'lantern square', 'côte landing'": "'heron field airport', 'copper bay airport'"})


def _values_sql(number: int, name: str, sql: str, keys: str, measures: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT CAST({number} AS BIGINT) AS request, '{name}' AS report, {keys}, '{m}' AS measure, "
        f"CAST({m} AS DECIMAL(38,9)) AS value FROM ({sql})" for m in measures)


REPORT_REQUESTS_SQL = "\nUNION ALL\n".join([
    _values_sql(1, "quarterly_revenue", _REVENUE_SQL,
                "service_type, year, quarter AS period, NULL AS pickup_zone, NULL AS dropoff_zone", REPORTS["quarterly_revenue"][3]),
    _values_sql(2, "monthly_fare_percentiles_exact", _FARES_SQL,
                "service_type, year, month AS period, NULL AS pickup_zone, NULL AS dropoff_zone", ("p97", "p95", "p90")),
    _values_sql(3, "fhv_traveltime_p90", _TIMES_SQL,
                "NULL AS service_type, CAST(2019 AS BIGINT) AS year, CAST(6 AS BIGINT) AS period, pickup_zone, dropoff_zone", ("p90",)),
])
