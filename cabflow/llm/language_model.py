"""Log-probability of texts under a byte-level model with prediction by partial matching.

The model is a trie of byte contexts of up to ``ORDER`` bytes, kept as tables of
byte runs with their counts in the training texts.  A byte seen after a context
is predicted from its count there less one half; the halves taken off pay for the
escape to the context one byte shorter, whose distribution excludes the bytes already ruled out.  All escape
levels end in a uniform choice among the remaining byte values.  Every text starts
from an empty history and ends with a terminator, so the probabilities of all
texts sum to one.

A unigram model over words is scored beside it as a base line.

Neither model is ever held whole in one place.  Documents are dealt to blocks of
bounded size; each block asks for exactly the byte runs and words that it contains,
and receives their log-probabilities through joins.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.hashing import word_hashes
from cabflow.session import fresh_work_dir

ORDER = 5
BLOCK_BYTES = 24 * 1024 * 1024

_TERMINATOR = 0xFF
_END_OF_WORDS = -1
_MERGE_AT = 1 << 21


def _byte_runs(text: str | None) -> np.ndarray:
    """For every byte of the text and its terminator: the byte with the ORDER bytes before it."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.full(len(data) + ORDER + 1, _TERMINATOR, dtype=np.int64)
    raw[ORDER:-1] = np.frombuffer(data, np.uint8)
    runs = raw[:len(data) + 1].copy()
    for step in range(1, ORDER + 1):
        runs <<= 8
        runs |= raw[step:step + len(data) + 1]
    return runs


def _word_keys(text: str | None) -> np.ndarray:
    """A negative key for each lower-cased word, then the one for the end."""
    words = (word_hashes(text, lower=True) | np.uint64(1 << 63)).astype(np.int64)
    return np.append(words, _END_OF_WORDS)


class _Tally:
    """Counts of keys, merged whenever many have gathered."""

    def __init__(self) -> None:
        self.keys, self.counts, self.waiting, self.size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size >= _MERGE_AT:
            self.merge()

    def merge(self) -> None:
        if not self.waiting:
            return
        new = np.sort(np.concatenate(self.waiting))
        first = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]]))
        keys = np.concatenate([self.keys, new[first]])
        counts = np.concatenate([self.counts, np.diff(np.append(first, len(new)))])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.counts, self.waiting, self.size = keys[first], np.add.reduceat(counts, first), [], 0


def _count_block(docs: pd.DataFrame) -> pd.DataFrame:
    learned, others = _Tally(), _Tally()
    for text, held_out in zip(docs["text"], docs["held_out"]):
        tally = others if held_out else learned
        tally.add(_byte_runs(text))
        tally.add(_word_keys(text))
    learned.merge()
    others.merge()
    unseen = np.setdiff1d(others.keys, learned.keys, assume_unique=True)
    return pd.DataFrame({"block": docs["block"].iloc[0], "key": np.concatenate([learned.keys, unseen]),
                         "count": np.concatenate([learned.counts, np.zeros(len(unseen), np.int64)])})


def _score_block(docs: pd.DataFrame, known: pd.DataFrame, total: int, kinds: int) -> pd.DataFrame:
    keys, values = known["key"].to_numpy(), known["value"].to_numpy()
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    counts = values[:np.searchsorted(keys, 0)]
    seen = counts > 0
    unigrams = np.log10(counts + 0.5) - math.log10(total + 0.5 * (kinds + 1))
    rows = []
    for doc_id, held_out, text in zip(docs["doc_id"], docs["held_out"], docs["text"]):
        words = np.searchsorted(keys, np.sort(_word_keys(text)))
        runs = np.searchsorted(keys, np.sort(_byte_runs(text)))
        rows.append((doc_id, held_out, len(words), int(seen[words].sum()), unigrams[words].sum(), values[runs].sum()))
    out = pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return out.astype({"doc_id": "Int64"})


def _tail(column: str, length: int) -> Column:
    """The last ``length`` bytes of a packed run."""
    return F.col(column).bitwiseAND(F.lit((1 << 8 * length) - 1))


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The table, written to a new folder and read from there."""
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def _log_probabilities(runs: DataFrame, folder: str) -> DataFrame:
    """log10 of each run's last byte given the bytes before it, for ``runs`` (key, count)."""
    lower = None
    for length in range(1, ORDER + 2):
        wanted = runs.groupBy(_tail("key", length).alias("run")).agg(F.sum("count").alias("count"))
        wanted = wanted.withColumn("context", F.shiftright("run", 8)).withColumn("shorter", _tail("run", length - 1))
        if lower is None:
            wanted = wanted.withColumn("below", F.lit(1 / 256))
        else:
            wanted = wanted.join(lower.withColumnsRenamed({"run": "shorter", "p": "below"}), "shorter")
        seen = F.col("count") > 0
        contexts = wanted.groupBy("context").agg(
            F.sum("count").alias("total"), F.count_if(seen).alias("kinds"),
            F.sum(F.when(seen, F.col("below")).otherwise(0.0)).alias("excluded"))
        escape = F.when(F.col("total") == 0, 1.0).otherwise(
            F.col("kinds") / (2 * F.col("total")) / F.greatest(1 - F.col("excluded"), F.lit(1e-9)))
        lower = _stored(wanted.join(contexts, "context").select(
            "run", F.when(seen, (F.col("count") - 0.5) / F.col("total"))
            .otherwise(escape * F.col("below")).alias("p")), f"{folder}/runs-{length}")
    return lower.select(F.col("run").alias("key"), F.log10("p").cast("float").cast("double").alias("value"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with models learned from those not ``held_out``.

    Per row: doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    occur in training texts), train_tokens (all training tokens), base_score
    (log10 probability under the add-0.5 word unigrams) and score (log10 probability
    of the text's bytes under the context model).  A null text counts as empty; a
    null ``held_out`` as false.  Rows with equal ids are scored one by one.  Without
    any training text both models are uniform.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))

    folder = fresh_work_dir(docs.sparkSession, "language-model")
    wanted = (docs.select("block", "text", "held_out").groupBy("block")
              .applyInPandas(_count_block, "block long, key long, count long"))
    # Dealt by key first, so that lists of blocks are built after the shuffle and not sent through it.
    counts = _stored(wanted.repartition("key").groupBy("key").agg(
        F.sum("count").alias("count"), F.collect_list("block").alias("blocks")), f"{folder}/counts")
    words = counts.where("key < 0")
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    runs = counts.where("key >= 0")
    values = words.select("key", "blocks", F.col("count").cast("double").alias("value")).unionByName(
        runs.select("key", "blocks").join(_log_probabilities(runs, folder), "key"))
    known = values.select(F.explode("blocks").alias("block"), "key", "value")

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _score_block(texts, found, total, kinds)

    scored = docs.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
