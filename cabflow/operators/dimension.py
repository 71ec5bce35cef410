"""Attach a small dimension to a fact table.

A dimension such as the zone lookup is joined on each side of a trip.  Spark
broadcasts it when its size in bytes allows, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` on ``fact_key = dim_key`` and add ``columns`` (dim name -> new name).

    The dimension's columns are renamed before the join so that the same
    dimension can be attached several times (pickup and drop-off ends).
    """
    k = f"__{dim_key}_{fact_key}"
    side = dim.select(F.col(dim_key).alias(k), *[F.col(s).alias(t) for s, t in columns.items()])
    joined = fact.join(side, fact[fact_key] == side[k], how)
    return joined.drop(k)
