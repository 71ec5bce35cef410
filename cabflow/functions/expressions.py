"""Scalar column expressions.

Each function maps Columns to a Column, so Catalyst sees through it: no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schemas import MONEY

# Payment type codes and their descriptions; any other code, NULL included, is EMPTY.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"

# Text written for a NULL part of a surrogate key.
NULL_KEY_PART = "_null_"


def safe_int(col: Column | str, source_type: T.DataType | None = None) -> Column:
    """Cast to a 64-bit integer, NULL when the value cannot be represented.

    Floating input is rounded half away from zero first (2.5 -> 3, -2.5 -> -3);
    NaN, infinities and out-of-range values become NULL.  Integer input is
    passed through, and strings use a plain ``try_cast``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(source_type, T.StringType):
        return c.try_cast("long")
    return F.round(c.cast("double")).try_cast("long")


def to_money(col: Column | str) -> Column:
    """Exact decimal(38,9) of a double amount; NULL for NaN, infinities and
    magnitudes beyond decimal(38,9), so one corrupt value cannot stop a job."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def round_half_up(col: Column, scale: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero to ``scale`` places as decimal(precision, scale)."""
    return F.round(col, scale).cast(T.DecimalType(precision, scale))


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the parts joined by '-', NULL parts written as a sentinel.

    Timestamps are written with microseconds so that equal keys, and only
    equal keys, hash alike.
    """
    parts = []
    for col in cols:
        c = F.col(col) if isinstance(col, str) else col
        parts.append(F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)))
    return F.md5(F.concat_ws("-", *parts))


def timestamp_text(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a zone-less timestamp.

    Built from calendar fields, so it does not pass through the session time
    zone (a wall-clock time in a daylight-saving gap keeps its text).
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.to_date(c).cast("string"), F.lit(" "), two(F.hour(c)), F.lit(":"), two(F.minute(c)), F.lit(":"),
        two(F.floor(micros / 1_000_000)), F.lit("."), F.lpad((micros % 1_000_000).cast("string"), 6, "0"))


def payment_description(code: Column | str) -> Column:
    """Description of an integer payment type code."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, label in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when(c == k, F.lit(label)) if expr is None
                else expr.when(c == k, F.lit(label)))
    return expr.otherwise(F.lit(PAYMENT_OTHER))


def date_of(col: Column | str) -> Column:
    """Calendar date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``, both truncated to the second.

    Computed from calendar fields so the result does not depend on the session
    time zone: a trip from 02:30 to 03:10 lasts 2,400 seconds on any date.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end

    def second_of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    return (F.datediff(e.cast("date"), s.cast("date")).cast("long") * 86400
            + second_of_day(e) - second_of_day(s)).cast("long")


def month_label(col: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp or date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def source_month(file_col: Column | str = "source_file") -> Column:
    """``YYYY-MM`` named in a monthly file name such as ``yellow_tripdata_2019-03.parquet``."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.nullif(F.regexp_extract(c, r"(\d{4}-\d{2})", 1), F.lit(""))
