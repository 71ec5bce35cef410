"""Turn raw documents into token ids: language, repeated lines, near copies, leaks, encoding.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run``
writes each result as Parquet and hands it to the next stage.  All but the last return
the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import bpe, decontamination, jobs, language_id, line_runs, ngram_join
from cabflow.session import fresh_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be determined: without text, or without a letter.

    The languages are learned from the labels in ``lang``; without any label, all stay.
    """
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs
    return docs.where(language_id.language_of(profiles)("text")["lang"] != language_id.UNDETERMINED)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long lines and runs of two lines that occurred before; documents that had nothing else go."""
    kept = line_runs.delete_repeated_runs(docs, lines=2).where("kept is null or n_removed = 0 or trim(kept) != ''")
    row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType))
    return kept.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked as near copies (80 % of 5-word shingles), keep the one with the smallest id.

    Documents without id stay, and so do differing texts under one id.
    """
    groups = (ngram_join.similar_components(docs, words=5, percent=80).where("doc_id is not null")
              .groupBy(F.col("doc_id").alias("id")).agg(F.min("component_id").alias("first"), F.count("doc_id").alias("rows")))
    rows = docs.select(F.struct("*").alias("row")).join(groups, F.col("row.doc_id") == F.col("id"), "left")
    kept = rows.where("first is null or first = id")
    single = kept.where("rows is null or rows = 1")
    repeated = kept.where("rows > 1").withColumn("text", F.col("row.text")).dropDuplicates(["id", "text"])
    return single.select("row.*").unionByName(repeated.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    leaks = decontamination.leaks_from(spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.where(F.size(leaks("text")) == 0)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return bpe.encode_texts(docs, bpe.read_tokenizer(jobs.tokenizer_path()))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = fresh_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
