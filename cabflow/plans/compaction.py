"""Merge the small files that frequent deliveries leave in the landed trips.

Every small file costs a task and a request to the file system, so months that came in many
deliveries get slow to read.  Months with more than one small file are written anew beside the
raw zone, all months of a service in one job, and then take the place of the old folders.

Taking a month's place means two renames: the old folder goes aside, the new one comes in.  A
run that stops before them has changed nothing; one that stops between them is finished by the
next run, before it looks at any file.  The old folders stay under ``compaction`` for readers that
still use them; whoever runs the lake removes them.  Renaming a folder must be one step of the
file system, as it is in HDFS, and no month may be landed while it is compacted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import schemas
from cabflow.plans.materialize import _fs
from cabflow.sources import lake

TARGET_BYTES = 128 * 1024 * 1024


def _read(spark: SparkSession, folder: str, service: str, months: Iterable[str] = ()) -> DataFrame:
    """Trips below ``folder``, of all months or of the given ones."""
    schema = T.StructType([*schemas.SERVICE_SCHEMAS[service].fields, T.StructField("source_month", T.StringType())])
    paths = [f"{folder}/source_month={month}" for month in months] or [folder]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def _months(trips: DataFrame, target_bytes: int) -> dict[str, Row]:
    """Rows, files, files below half the target, and bytes of each month, from the files that hold rows."""
    files = (trips.where("source_month is not null").groupBy("source_month", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
             .agg(F.count(F.lit(1)).alias("rows")))
    months = files.groupBy("source_month").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size") < target_bytes / 2).alias("small"), F.sum("size").alias("bytes"))
    return {row.source_month: row for row in months.collect()}


def _merge(trips: DataFrame, files: Mapping[str, int], folder: str) -> None:
    """Write the trips of each month into at most as many files as ``files`` says."""
    wanted = F.element_at(F.create_map(*[F.lit(x) for item in files.items() for x in item]), F.col("source_month"))
    share = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in trips.columns]), wanted)
    # Ranges spread the files evenly over the tasks; by hash, one task could get several.
    (trips.repartitionByRange(sum(files.values()), "source_month", share)
     .write.partitionBy("source_month").parquet(folder))


def _swap(spark: SparkSession, raw: str, run: str, month: str) -> None:
    """Let the new folder of a month take the old one's place; also goes on where an earlier call stopped."""
    fs, place = _fs(spark, f"{raw}/source_month={month}")
    new, old = (_fs(spark, f"{run}/{side}/source_month={month}")[1] for side in ("new", "old"))
    fs.mkdirs(old.getParent())
    if not fs.exists(old) and not fs.rename(place, old) or not fs.rename(new, place):
        raise OSError(f"could not replace {place}")


def finish_stopped(spark: SparkSession, root: str, service: str) -> None:
    """Bring in the new folder of every month whose old one an earlier run had just put aside."""
    fs, runs = _fs(spark, f"{root}/compaction/{service}")
    raw = lake.service_path(root, service)
    for run in fs.listStatus(runs) if fs.exists(runs) else []:
        path = run.getPath().toString()
        old = _fs(spark, f"{path}/old")[1]
        for status in fs.listStatus(old) if fs.exists(old) else []:
            name = status.getPath().getName()
            if fs.exists(_fs(spark, f"{path}/new/{name}")[1]) and not fs.exists(_fs(spark, f"{raw}/{name}")[1]):
                _swap(spark, raw, path, name.partition("=")[2])


def compact_service(spark: SparkSession, root: str, service: str, target_bytes: int = TARGET_BYTES) -> list[tuple]:
    """Merge the small files of one service's months in the lake at ``root`` into files of about ``target_bytes``.

    Returns service, source month, rows, files before, files after and small files after.  Months with
    at most one file below half the target are left alone.
    """
    root = root.rstrip("/")
    finish_stopped(spark, root, service)
    raw = lake.service_path(root, service)
    before = _months(_read(spark, raw, service), target_bytes)
    after = dict(before)
    open_months = {m: max(1, min(s.files, s.bytes // target_bytes)) for m, s in before.items() if s.small > 1}
    while open_months:
        run = f"{root}/compaction/{service}/{uuid.uuid4().hex[:12]}"
        _merge(_read(spark, raw, service, open_months), open_months, f"{run}/new")
        merged = _months(_read(spark, f"{run}/new", service), target_bytes)
        again = {}
        for month, files in open_months.items():
            state = merged[month]
            if state.rows != before[month].rows:
                raise RuntimeError(f"{service} {month}: {state.rows} rows after merging, {before[month].rows} before")
            if state.small > 1:
                # Merged rows compress better, so fewer files than the old sizes called for are enough.
                again[month] = max(1, min(files - 1, state.bytes // target_bytes))
            else:
                _swap(spark, raw, run, month)
                after[month] = state
        open_months = again
    return [(service, m, before[m].rows, before[m].files, after[m].files, after[m].small) for m in before]


def compact_landed(spark: SparkSession, root: str, services: Iterable[str] = tuple(lake.SERVICE_TABLES),
                   target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact all months of the lake at ``root``; rows and files per service and source month."""
    rows = [row for service in services for row in compact_service(spark, root, service, target_bytes)]
    return spark.createDataFrame(rows, "service string, source_month string, row_count long, files_before long, "
                                       "files_after long, small_files long")
