"""Checks of stored models and of delivered amounts, each counting what fails.

``run_tests`` runs a list of declared tests over tables: keys unique, values present, codes
accepted, references known.  All tests of a table share one pass over it, grouped by its key.
The other functions look for trips worth a second look: fares far outside their route's usual
range, totals that differ from the sum of their charges, and for-hire trips sent out by another
base than the one that they belong to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import source_month
from cabflow.operators.percentiles import quartile_fences
from cabflow.plans.analytics import normalized_base
from cabflow.plans.models import FACT_TRIPS_STEPS_SQL, STAGE_FHV_STEPS_SQL
from cabflow.plans.reports import VALID_PAYMENTS


@dataclass(frozen=True)
class ModelTest:
    """One test of a column: ``unique`` (within the columns ``within``), ``not_null``,
    ``accepted_values`` (one of ``values``) or ``relationships`` (in column ``to[1]`` of table ``to[0]``)."""

    model: str
    column: str
    test: str
    within: tuple[str, ...] = ()
    values: tuple = ()
    to: tuple[str, str] = field(default=("", ""))


_STAGED = ("stage_yellow", "stage_green")

MODEL_TESTS = (
    *[ModelTest(m, "tripid", test) for m in _STAGED for test in ("unique", "not_null")],
    ModelTest("fact_trips", "tripid", "unique", within=("service_type",)), ModelTest("fact_trips", "tripid", "not_null"),
    *[ModelTest("dim_zones", "locationid", test) for test in ("unique", "not_null")],
    *[ModelTest(m, "payment_type", "accepted_values", values=(1, 2, 3, 4, 5, 6)) for m in _STAGED],
    *[ModelTest(m, c, "relationships", to=("dim_zones", "locationid"))
      for m in _STAGED for c in ("pickup_locationid", "dropoff_locationid")],
)


def _test_model(tables: Mapping[str, DataFrame], model: str, tests: Sequence[ModelTest]) -> DataFrame:
    """Failing rows of each test of one table."""
    rows, failing = tables[model], {}
    for i, t in enumerate(tests):
        value = F.col(t.column)
        if t.test == "not_null":
            failing[i] = value.isNull()
        elif t.test == "accepted_values":
            failing[i] = value.isNotNull() & ~value.isin(*t.values)
        elif t.test == "relationships":
            known = tables[t.to[0]].select(F.col(t.to[1]).alias(f"__known{i}")).where(f"__known{i} is not null").distinct()
            rows = rows.join(known, value == F.col(f"__known{i}"), "left")
            failing[i] = value.isNotNull() & F.col(f"__known{i}").isNull()
    unique = {i: t for i, t in enumerate(tests) if t.test == "unique"}
    rows = rows.select("*", *[F.coalesce(c, F.lit(False)).cast("long").alias(f"__fails{i}") for i, c in failing.items()])
    # The first key's groups carry the counts of all tests of single rows.
    passes, counted = [], {i: F.sum(f"__fails{i}").alias(f"__fails{i}") for i in failing}
    for i, t in unique.items() or {-1: None}.items():
        keys = [] if t is None else [*t.within, t.column]
        groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *counted.values())
        sums = [F.sum(f"__fails{j}").alias(str(j)) for j in counted]
        if t is not None:
            sums.append(F.sum(F.when((F.col("__n") > 1) & F.col(t.column).isNotNull(), F.col("__n")).otherwise(0)).alias(str(i)))
        passes.append((groups.agg(*sums), [*counted, *([] if t is None else [i])]))
        counted = {}
    return reduce(DataFrame.unionByName, [
        totals.select(F.inline(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(tests[j].column).alias("column_name"), F.lit(tests[j].test).alias("test"),
                     F.coalesce(F.col(f"`{j}`"), F.lit(0)).cast("long").alias("failing_rows")) for j in numbers])))
        for totals, numbers in passes])


def run_tests(tables: Mapping[str, DataFrame], tests: Sequence[ModelTest] = MODEL_TESTS) -> DataFrame:
    """One row per test with the number of rows that fail it, also when none does."""
    by_model: dict[str, list[ModelTest]] = {}
    for t in tests:
        by_model.setdefault(t.model, []).append(t)
    return reduce(DataFrame.unionByName, [_test_model(tables, m, of) for m, of in by_model.items()])


# -- fares outside their route's range -------------------------------------------------

RATE = T.DecimalType(38, 4)
_GROUP = ["service_type", "year", "month", "pickup_locationid", "dropoff_locationid"]


def _rate(amount: Column, units: Column) -> Column:
    """Amount per unit to 4 places, rounded half away from zero; NULL unless ``units`` is positive.

    Dividing decimal(24,9) keeps 14 places, enough to tell a quotient of trip amounts from a half.
    """
    operand = T.DecimalType(24, 9)
    return F.round(F.when(units > 0, F.try_divide(amount.try_cast(operand), units.try_cast(operand))), 4).cast(RATE)


def fare_outlier_report(facts: DataFrame, reach: int = 3) -> DataFrame:
    """Cash and card trips whose fare per mile or per minute lies far outside that of their route and month.

    Far outside is more than ``reach`` times the distance between the quartiles below the first
    or above the third; quartiles are interpolated and compared exactly.
    """
    microseconds = F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    trips = facts.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                        & F.col("payment_type_description").isin(*VALID_PAYMENTS)).select(
        "service_type", "vendorid", "pickup_datetime", "tripid", F.year("pickup_datetime").cast("long").alias("year"),
        F.month("pickup_datetime").cast("long").alias("month"), "pickup_locationid", "dropoff_locationid", "fare_amount",
        _rate(F.col("fare_amount"), F.col("trip_distance")).alias("fare_per_mile"),
        _rate(F.col("fare_amount") * 60, microseconds.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).alias("fare_per_minute"))
    # Dealt by group once, before each trip becomes two rates, the rows needn't move again for the quartiles.
    rates = trips.select(*_GROUP, "fare_per_mile", "fare_per_minute").repartition(*_GROUP).select(*_GROUP, F.inline(F.array(
        F.struct(F.lit(True).alias("by_mile"), F.col("fare_per_mile").alias("rate")),
        F.struct(F.lit(False).alias("by_mile"), F.col("fare_per_minute").alias("rate")))))
    fences = quartile_fences(rates, [*_GROUP, "by_mile"], "rate", reach)
    fences = fences.groupBy(*_GROUP).agg(*[
        F.max(F.when(F.col("by_mile") == mile, F.col(side))).alias(f"__{side}_{name}")
        for name, mile in (("mile", True), ("minute", False)) for side in ("low4", "high4")])

    def outside(name: str) -> Column:
        four = F.col(f"fare_per_{name}") * 4
        return F.coalesce((four < F.col(f"__low4_{name}")) | (four > F.col(f"__high4_{name}")), F.lit(False))

    judged = trips.join(fences, _GROUP).select(*trips.columns, outside("mile").alias("mile_outlier"), outside("minute").alias("minute_outlier"))
    return judged.where("mile_outlier OR minute_outlier")


# -- totals against charges --------------------------------------------------------------

CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee", "cbd_congestion_fee", "ehail_fee")


def _cents(col: str) -> Column:
    """An amount in exact cents, rounded half away from zero; NULL for NULL, NaN and infinities."""
    return F.col(f"`{col}`").try_cast("decimal(38,2)")


def total_amount_reconciliation(tables: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Per service and delivered month: rows whose total equals, exceeds or falls short of the sum of
    their charges, and the sum of the differences.

    ``tables`` has the raw trips of each service; of the known charges, each table adds up those
    that it has, whatever the case of their names.  A missing charge counts as 0; rows without a
    total are counted apart.
    """
    parts = []
    for service, raws in tables.items():
        for raw in raws:
            charges = [F.coalesce(_cents(c), F.lit(0).cast("decimal(38,2)")) for c in raw.columns if c.lower() in CHARGES]
            parts.append(raw.select(F.lit(service).alias("service"), source_month("source_file").alias("source_month"),
                                    (_cents("total_amount") - reduce(Column.__add__, charges)).cast("decimal(38,2)").alias("over")))
    return reduce(DataFrame.unionByName, parts).groupBy("service", "source_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("over").isNull()).alias("no_total"),
        F.count_if(F.col("over") == 0).alias("matching"), F.count_if(F.col("over") > 0).alias("above"),
        F.count_if(F.col("over") < 0).alias("below"),
        F.coalesce(F.sum("over"), F.lit(0)).cast("decimal(38,2)").alias("difference"))


# -- bases --------------------------------------------------------------------------------

def base_affiliation_mismatch(staged_fhv: DataFrame) -> DataFrame:
    """Per dispatching base and pickup month: trips, those with a known affiliated base, and those where it is another one."""
    affiliated = F.nullif(normalized_base("affiliated_base_number"), F.lit(""))
    trips = staged_fhv.select(normalized_base().alias("base"), F.year("pickup_datetime").cast("long").alias("year"),
                              F.month("pickup_datetime").cast("long").alias("month"), affiliated.alias("affiliated"))
    return trips.groupBy("base", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.count("affiliated").alias("affiliated_trips"),
        F.count_if(F.col("affiliated") != F.col("base")).alias("mismatched_trips"))


# The same checks in plain SQL over the raw tables (DuckDB dialect).

def _test_sql(t: ModelTest) -> str:
    fails = {
        "unique": f"{t.column} IS NOT NULL AND count(*) OVER (PARTITION BY {', '.join([*t.within, t.column])}) > 1",
        "not_null": f"{t.column} IS NULL",
        "accepted_values": f"{t.column} NOT IN ({', '.join(map(str, t.values))})",
        "relationships": f"{t.column} NOT IN (SELECT {t.to[1]} FROM {t.to[0]} WHERE {t.to[1]} IS NOT NULL)",
    }[t.test]
    return (f"SELECT '{t.model}' AS model, '{t.column}' AS column_name, '{t.test}' AS test, "
            f"count(*) FILTER (WHERE fails) AS failing_rows FROM (SELECT {fails} AS fails FROM {t.model})")


MODEL_TESTS_SQL = f"WITH {FACT_TRIPS_STEPS_SQL}\n" + "\nUNION ALL\n".join(map(_test_sql, MODEL_TESTS))

FARE_OUTLIER_REPORT_SQL = f"""
WITH {FACT_TRIPS_STEPS_SQL},
t AS (
    SELECT service_type, vendorid, pickup_datetime, tripid, year(pickup_datetime) AS year, month(pickup_datetime) AS month,
           pickup_locationid, dropoff_locationid, fare_amount,
           CAST(round(CAST(fare_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE), 4) AS DECIMAL(38,4)) AS fare_per_mile,
           CASE WHEN dropoff_datetime > pickup_datetime THEN CAST(round(CAST(fare_amount AS DOUBLE) * 60000000
               / date_diff('microsecond', pickup_datetime, dropoff_datetime), 4) AS DECIMAL(38,4)) END AS fare_per_minute
    FROM fact_trips
    WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
),
q AS (
    SELECT *, quantile_cont(CAST(fare_per_mile AS DOUBLE), [0.25, 0.75]) OVER g AS m,
           quantile_cont(CAST(fare_per_minute AS DOUBLE), [0.25, 0.75]) OVER g AS n
    FROM t WINDOW g AS (PARTITION BY service_type, year, month, pickup_locationid, dropoff_locationid)
),
o AS (
    SELECT * EXCLUDE (m, n),
           coalesce(fare_per_mile < m[1] - 3 * (m[2] - m[1]) - 1e-7 OR fare_per_mile > m[2] + 3 * (m[2] - m[1]) + 1e-7, false) AS mile_outlier,
           coalesce(fare_per_minute < n[1] - 3 * (n[2] - n[1]) - 1e-7 OR fare_per_minute > n[2] + 3 * (n[2] - n[1]) + 1e-7, false) AS minute_outlier
    FROM q
)
SELECT * FROM o WHERE mile_outlier OR minute_outlier"""


def _over_sql(table: str, service: str, charges: Sequence[str]) -> str:
    def cents(c: str) -> str:
        return f"CASE WHEN isfinite({c}) THEN CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,2)) END"
    total = " + ".join(f"coalesce({cents(c)}, 0)" for c in charges)
    return (f"SELECT '{service}' AS service, regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1) AS source_month, "
            f"{cents('total_amount')} - ({total}) AS over_charges FROM {table}")


TOTAL_AMOUNT_RECONCILIATION_SQL = f"""
WITH o AS (
    {_over_sql('yellow_trips', 'yellow', CHARGES[:8])}
    UNION ALL {_over_sql('yellow_trips_v2', 'yellow', (*CHARGES[:6], *CHARGES[7:9]))}
    UNION ALL {_over_sql('green_trips', 'green', (*CHARGES[:7], CHARGES[9]))}
)
SELECT service, source_month, count(*) AS row_count, count(*) - count(over_charges) AS no_total,
       count(*) FILTER (WHERE over_charges = 0) AS matching, count(*) FILTER (WHERE over_charges > 0) AS above,
       count(*) FILTER (WHERE over_charges < 0) AS below, coalesce(sum(over_charges), 0) AS difference
FROM o GROUP BY ALL"""

BASE_AFFILIATION_MISMATCH_SQL = f"""
WITH {STAGE_FHV_STEPS_SQL},
b AS (
    SELECT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base, pickup_datetime,
           nullif(upper(regexp_replace(affiliated_base_number, '^\\s+|\\s+$', '', 'g')), '') AS affiliated
    FROM stage_fhv
)
SELECT base, year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS trips,
       count(affiliated) AS affiliated_trips, count(*) FILTER (WHERE affiliated <> base) AS mismatched_trips
FROM b GROUP BY ALL"""
