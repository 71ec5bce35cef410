"""Each query's Spark result equals its plain-SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cabflow import jobs
from cabflow.plans import  reports
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

# The odd tables carry NULLs, repeated rows and repeated keys; sf0.001 is a plain small scale.
SCALES = ("sf0.001", "odd")


def test_report_order(spark, odd):
    """Reports that promise an order deliver it."""
    con = duck(odd)
    for job, sql in (
        (jobs.quarterly_revenue, reports.QUARTERLY_REVENUE_SQL),
        (jobs.monthly_fare_percentiles_exact, reports.MONTHLY_FARE_PERCENTILES_EXACT_SQL),
        (jobs.tip_ratio_by_borough, reports.TIP_RATIO_BY_BOROUGH_SQL),
        (jobs.tipped_share_by_borough, reports.TIPPED_SHARE_BY_BOROUGH_SQL),
    ):
        assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(con, sql), ordered=True)
