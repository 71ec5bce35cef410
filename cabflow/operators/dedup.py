"""Keep one row per key.

``keep_first_per_key`` numbers the rows of each key in a fixed order and keeps
the first.  Spark plans the ``row_number() = 1`` filter as a window group
limit, which it also applies before the shuffle, so each map task forwards at
most one row per key: a hot key shrinks to one row per input split before it
moves, however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    rank_col: str = "_row_in_key",
) -> DataFrame:
    """Rows of ``df`` that come first within their key by ``order``.

    ``order`` should be total over the columns that matter, so the kept row is
    the same on every run whatever the partitioning.
    """
    ordering = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
