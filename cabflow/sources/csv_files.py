"""Load delivered yellow CSV files, plain or gzipped, from a folder.

The first line of each file names its columns, so files may order them differently.  Lines are
judged and typed as in ``csv_lines``.  A large plain file is read by several tasks, of which
only one sees the header; headers are therefore gathered first, one line per file, and joined
to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import schemas
from cabflow.sources.csv_lines import judge_data_lines, parse_once

FILES = "*.{csv,csv.gz}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of the CSV files in ``folder``: path, start (of the part of the file), line."""
    # Lines end at a line feed only; a carriage return before it belongs to the line.
    text = spark.read.option("pathGlobFilter", FILES).option("lineSep", "\n").text(folder)
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                       F.col("value").alias("line"))


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each file: path, line."""
    # A task reads the start of a file from top to bottom, and the ids that it gives rise.
    return (lines.where("start = 0").withColumn("at", F.monotonically_increasing_id())
            .groupBy("path").agg(F.min_by("line", "at").alias("line")))


def load_folder(spark: SparkSession, folder: str, work: str, quarantine: str) -> DataFrame:
    """Typed records of all ``.csv`` and ``.csv.gz`` files in ``folder``, with the name of their file.

    Each line is parsed once, into the new folder ``work``.  Data lines that are not valid go to
    the folder ``quarantine`` with their ``file_name``, replacing what it held.  Repeated lines
    are kept; a line equal to its file's header is never data.
    """
    lines = read_lines(spark, folder)
    headers = first_lines(lines).select(F.col("path").alias("file_name"), "line")
    judged = judge_data_lines(lines.select(F.col("path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "line"), headers)
    stored = parse_once(judged.withColumn("file_name", F.url_decode(F.substring_index("file_name", "/", -1))), work)
    stored.where("NOT valid").select("file_name", "line").write.mode("overwrite").parquet(quarantine)
    return stored.where("valid").select("file_name", *[field.name for field in schemas.YELLOW_CSV.fields])
