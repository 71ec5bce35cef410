"""Mergeable one-pass summaries: frequent items and sampled totals.

``heavy_hitters`` keeps a frequent-items sketch per task and merges the sketches,
so what is shuffled doesn't grow with the number of distinct items.

``sampled_sum`` estimates group totals from a Bernoulli sample with a normal
confidence interval (Horvitz-Thompson estimator).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, item: str, phi: float, eps: float = 0.01) -> DataFrame:
    """Items with at least ``phi`` of all rows, none below ``phi - eps``, each
    estimate within ``eps`` of the total of its true count.

    The sketch tracks enough items for an error of at most eps/2 * N, and items
    whose estimate reaches (phi - eps/2) * N are reported.  NULL is no item, but
    its rows count towards the total.
    """
    most = math.ceil(1 / (phi - eps)) + 1
    tracked = max(most, math.ceil(7 / eps))
    found = df.select(F.col(item).cast("string").alias("item")).agg(
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top").alias("item", "est"))
            .where(F.col("item").isNotNull() & (F.col("est") >= F.lit(phi - eps / 2) * F.col("total")))
            .select(F.col("item").alias(item), F.col("est").alias("est_count")))


def sampled_sum(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    fraction: float,
    seed: int,
    z: float = 1.959963984540054,
) -> DataFrame:
    """Estimate per-group sums of ``value`` from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``.  The
    estimate is the sampled sum over ``fraction``; its variance is estimated by
    (1 - f) / f^2 times the sampled sum of squares, giving ``low`` and
    ``high`` at ``estimate -/+ z * sqrt(variance)``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    s = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    v = F.col(value).cast("double")
    g = s.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sampled"),
        F.sum(v).alias("__s"),
        F.sum(v * v).alias("__ss"),
    )
    est = F.coalesce(F.col("__s"), F.lit(0.0)) / fraction
    half = F.lit(z) * F.sqrt(F.coalesce(F.col("__ss"), F.lit(0.0)) * (1 - fraction) / (fraction * fraction))
    return g.select(*group, "sampled", est.alias("estimate"), (est - half).alias("low"), (est + half).alias("high"))
