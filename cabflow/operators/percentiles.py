"""Exact and approximate percentiles per group.

Exact percentiles never gather a group's rows in one place.  The values are
first counted per (group, value) with a partially aggregated ``groupBy``, so a
group holding a third of all rows shrinks to its number of distinct values
before it is shuffled.  A running count over those distinct values, ordered by
value, then locates the percentile positions; the window operator spills to
disk if a group has very many distinct values.

Approximate percentiles use Spark's mergeable quantile sketch
(``percentile_approx``), which has fixed memory per group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CNT = "__cnt"
_CUM = "__cum"
_N = "__n"


def _value_counts(df: DataFrame, group: Sequence[str], value: str, null_groups: bool = False) -> DataFrame:
    """Counts of each value, running and in total; with ``null_groups`` NULL stays as a value that counts 0."""
    counts = (df if null_groups else df.where(F.col(value).isNotNull())).groupBy(*group, value).agg(F.count(value).alias(_CNT))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    return (counts.withColumn(_CUM, F.sum(_CNT).over(running))
            .withColumn(_N, F.sum(_CNT).over(whole)))


def _exact_fraction(q: float) -> Column:
    return F.lit(Decimal(str(q))).cast("decimal(20,18)")


def discrete_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """For each output name and fraction q: the smallest value v of the group
    with at least q*n of its n non-NULL values <= v."""
    c = _value_counts(df, group, value)
    aggs = [F.min(F.when(F.col(_CUM) >= _exact_fraction(q) * F.col(_N), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return c.groupBy(*group).agg(*aggs)


def continuous_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    null_groups: bool = False,
    also: Mapping[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Linear interpolation between the sorted values at positions floor(p) and
    ceil(p), p = q*(n-1) (0-based), for each output name and fraction q.

    Groups whose values are all NULL get no row, or with ``null_groups`` one of NULLs.
    ``also`` names more aggregates of the same pass, each made from the column of distinct
    values and the column that says how many rows have the value.
    """
    c = _value_counts(df, group, value, null_groups)
    aggs = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col(_N) - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value at 0-based position i is the smallest v whose running count exceeds i.
        aggs += [
            F.min(F.when(F.col(_CUM) > lo, F.col(value))).alias(f"__{name}_lo"),
            F.min(F.when(F.col(_CUM) > hi, F.col(value))).alias(f"__{name}_hi"),
            F.first(pos - lo).alias(f"__{name}_frac"),
        ]
    aggs += [make(F.col(value), F.col(_CNT)).alias(name) for name, make in (also or {}).items()]
    out = c.groupBy(*group).agg(*aggs)
    for name in quantiles:
        lo_v = F.col(f"__{name}_lo").cast("double")
        hi_v = F.col(f"__{name}_hi").cast("double")
        out = out.withColumn(name, lo_v + F.col(f"__{name}_frac") * (hi_v - lo_v))
        out = out.drop(f"__{name}_lo", f"__{name}_hi", f"__{name}_frac")
    return out


def quartile_fences(df: DataFrame, group: Sequence[str], value: str, reach: int) -> DataFrame:
    """Exact bounds ``reach`` times the distance between the quartiles beyond them, per group.

    Quartiles are interpolated as in ``continuous_percentiles``, which can end on quarters of a
    value's last place; ``low4`` and ``high4`` are therefore four times the bounds, so that
    decimals stay exact.  Groups whose values are all NULL get no row.
    """
    c = _value_counts(df, group, value)
    parts = []
    for quarter in (1, 3):
        position = F.col(_N) * quarter - quarter
        at = F.floor(position / 4)
        parts += [F.min(F.when(F.col(_CUM) > at, F.col(value))).alias(f"__at{quarter}"),
                  F.min(F.when(F.col(_CUM) > F.least(at + 1, F.col(_N) - 1), F.col(value))).alias(f"__next{quarter}"),
                  F.first(position % 4).cast("decimal(1,0)").alias(f"__part{quarter}")]
    first4, third4 = (F.col(f"__at{q}") * 4 + (F.col(f"__next{q}") - F.col(f"__at{q}")) * F.col(f"__part{q}") for q in (1, 3))
    return c.groupBy(*group).agg(*parts).select(
        *group, (first4 - (third4 - first4) * reach).alias("low4"), (third4 + (third4 - first4) * reach).alias("high4"))


def approx_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10_000,
    count: str | None = None,
) -> DataFrame:
    """Sketch-based percentiles: rank error about 1/accuracy of the group size.

    All fractions share one sketch per group.  ``count`` names a column for the number of values.
    """
    names = list(quantiles)
    arr = F.percentile_approx(F.col(value), [float(quantiles[n]) for n in names], accuracy).alias("__q")
    counts = [F.count(value).alias(count)] if count else []
    out = df.where(F.col(value).isNotNull()).groupBy(*group).agg(arr, *counts)
    return out.select(*group, *([count] if count else []), *[F.get(F.col("__q"), i).alias(n) for i, n in enumerate(names)])
