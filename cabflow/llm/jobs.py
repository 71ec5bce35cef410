"""Training-data jobs over a folder of tables; each takes a Spark session and the folder.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (bpe, decontamination, fill_in_middle, language_id, language_model, line_runs, ngram_join,
                         repeated_text, secrets, source_mixing, token_alignment, vector_search, warc)
from cabflow.session import fresh_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the component of near copies (85 % of 4-word shingles) that they belong to."""
    return ngram_join.similar_components(_table(spark, root, "documents"), words=4, percent=85)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; one fold of five is held out from learning."""
    return language_model.score_texts(_table(spark, root, "documents"), fold(5) == 1)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts by known format, a digest of their spans, and all spans."""
    def of(kind: str) -> Column:
        return F.filter("found", lambda s: s["kind"] == kind)

    found = secrets.find_secrets(_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(secrets.describe_spans(F.filter("found", lambda s: s["kind"] != secrets.KINDS[3])), 256).alias("base_sha256"),
        secrets.describe_spans(F.col("found")).alias("spans"))


def token_digests(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    encoded = bpe.encode_texts(_table(spark, root, "documents"), bpe.read_tokenizer(tokenizer_path(tokenizer_folder)))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    return vector_search.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    kept = repeated_text.remove_repeated(_table(spark, root, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    folder = f"{fresh_work_dir(spark, 'archives')}/pages"
    warc.write_pages(_table(spark, root, "pages"), folder)
    revisit = F.col("record_type") == "revisit"
    return warc.read_archives(spark, folder).select(
        warc.page_of("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", warc.page_of("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold of four is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    predict = language_id.language_of(language_id.learn_profiles(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    leaks = decontamination.leaks_from(_table(spark, root, "benchmark"))
    return _table(spark, root, "documents").select("doc_id", F.inline(leaks("text")))


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long lines and runs of two lines that occurred before."""
    kept = line_runs.delete_repeated_runs(_table(spark, root, "documents"), lines=2)
    return kept.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    def content(name: str) -> bytes:
        with open(tokenizer_path(tokenizer_folder, name), "rb") as file:
            return file.read()

    first, second = map(content, ALIGNED_FILES)
    aligned = token_alignment.align_tokenizers(_table(spark, root, "documents"), first.decode(), second,
                                               keep=lambda groups: sha256(groups.encode()).hexdigest())
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes of every document; sources weigh 5, 2, 1 in turn."""
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    mix = source_mixing.mix_sources(_table(spark, root, "documents"), source_mixing.word_count("text"), weight)
    return mix.select("row.doc_id", "size", "source_size", "target", "taken")


def filled_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling gaps, with digests of the output and of the text restored from it."""
    return fill_in_middle.digests(fill_in_middle.cut_and_move(_table(spark, root, "documents")))
