"""Ranked selections within groups: top-k, n-th rank, previous period.

Filters on ``row_number``/``rank`` placed right after the window let Spark
plan a window group limit, which trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``position_col``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)


def nth_rank_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Rows whose ``rank()`` within the group is exactly ``n`` (ties share a rank, gaps follow)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) == n).drop(rank_col)


def previous_present(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the nearest earlier row of the group by ``order_col``.

    Used on already aggregated, small results (one row per period).
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_col))
    return df.withColumn(out_col, F.lag(value_col).over(w))
