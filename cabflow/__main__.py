"""Run one cabflow job from the command line.

    python -m cabflow JOB DATA_FOLDER [--output PATH] [--show N]

JOB is the name of a function in ``cabflow.jobs`` or ``cabflow.plans.blocks``
(for example ``quarterly_revenue`` or ``build_models``); DATA_FOLDER holds the
raw tables.  The result is written as Parquet to ``--output`` or, without it,
its first rows are printed.  Shuffle partitions and scan split size are sized
to the input (about 256 MB each), with adaptive execution merging small
partitions and splitting skewed ones.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cabflow import jobs
from cabflow.plans import blocks
from cabflow.session import apply_settings, recommended_settings
from cabflow.sources.tables import RAW_TABLES, table_path


def available() -> dict:
    found = {}
    for module in (blocks, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    table = available()
    parser = argparse.ArgumentParser(prog="python -m cabflow", description="Run a cabflow job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_folder")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--keep-settings", action="store_true",
                        help="keep the session's shuffle settings instead of sizing them to the input")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cabflow-{args.job}").getOrCreate()
    if not args.keep_settings:
        apply_settings(spark, recommended_settings(spark, [table_path(args.data_folder, t) for t in RAW_TABLES]))
    result = table[args.job](spark, args.data_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
