"""Force a DataFrame into a fixed schema.

Files of one feed drift over the years: ids change from double to bigint,
columns are renamed with other capitals, new columns appear and old ones go.
``conform`` maps any such layout onto the fixed schema with one ``select``:

* a target column takes the input column with the same name (ignoring case
  by default), cast to the target type;
* a target column with no input column becomes a typed NULL;
* input columns with no target are dropped, except those named in ``keep``;
* a cast that would lose information is an error, never a silent change:
  text to number is refused when the plan is built, and a fractional value
  bound for an integer column fails the job when it is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)
_NUMERIC = _INTEGRAL + _FLOATING + (T.DecimalType,)


class LossyCastError(ValueError):
    """A column cannot be converted to its target type without losing information."""


def _lossless_cast(c: Column, name: str, src: T.DataType, dst: T.DataType) -> Column:
    if src == dst:
        return c
    if isinstance(dst, T.StringType):
        if isinstance(src, T.StringType):
            return c
        raise LossyCastError(f"column {name}: refusing to turn {src.simpleString()} into text")
    if isinstance(dst, _NUMERIC) and isinstance(src, T.StringType):
        raise LossyCastError(f"column {name}: refusing to cast text to {dst.simpleString()}")
    if isinstance(dst, _INTEGRAL) and isinstance(src, _FLOATING + (T.DecimalType,)):
        # Whole values pass; a fraction, NaN or overflow stops the job.
        converted = c.try_cast(dst)
        bad = c.isNotNull() & (converted.isNull() | (converted.cast("double") != c.cast("double")))
        return F.when(bad, F.raise_error(
            F.concat(F.lit(f"lossy cast of column {name} to {dst.simpleString()}: "), c.cast("string"))
        )).otherwise(converted).cast(dst)
    if isinstance(dst, _FLOATING) and isinstance(src, _INTEGRAL):
        # Exact for magnitudes below 2**53; larger ids do not occur in trip data
        # but would fail rather than round.
        converted = c.cast(dst)
        bad = c.isNotNull() & (F.abs(c) > F.lit(2 ** 53))
        return F.when(bad, F.raise_error(F.lit(f"lossy cast of column {name} to double"))).otherwise(converted)
    if isinstance(dst, (T.TimestampNTZType, T.TimestampType)) and isinstance(
        src, (T.TimestampNTZType, T.TimestampType, T.DateType)
    ):
        return c.cast(dst)
    if isinstance(dst, _NUMERIC) and isinstance(src, _NUMERIC):
        converted = c.try_cast(dst)
        bad = c.isNotNull() & (converted.isNull() | (converted.try_cast(src) != c))
        return F.when(bad, F.raise_error(
            F.concat(F.lit(f"lossy cast of column {name} to {dst.simpleString()}: "), c.cast("string"))
        )).otherwise(converted)
    raise LossyCastError(
        f"column {name}: no lossless cast from {src.simpleString()} to {dst.simpleString()}"
    )


def conform(
    df: DataFrame,
    schema: T.StructType,
    *,
    case_sensitive: bool = False,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema`` (plus ``keep``), in order."""
    def norm(n: str) -> str:
        return n if case_sensitive else n.lower()

    by_name: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        by_name.setdefault(norm(f.name), f)
    cols = []
    for target in schema.fields:
        src = by_name.get(norm(target.name))
        if src is None:
            cols.append(F.lit(None).cast(target.dataType).alias(target.name))
        else:
            c = _lossless_cast(F.col(f"`{src.name}`"), target.name, src.dataType, target.dataType)
            cols.append(c.alias(target.name))
    wanted = {norm(f.name) for f in schema.fields}
    for extra in keep:
        src = by_name.get(norm(extra))
        if src is not None and norm(extra) not in wanted:
            cols.append(F.col(f"`{src.name}`").alias(extra))
    return df.select(*cols)
