"""Remove passages that occur in an earlier document, whole windows of words at a time.

A first pass keeps a count-min sketch of what each partition holds and merges the
sketches.  To keep it small it counts anchors: of the runs of half a window inside a
window, the one with the smallest hash.  Equal windows have equal anchors, so the
sketch never counts a window too low.  The merged sketch, reduced to one bit per cell
("seen in more than one document") and of fixed size, goes to every task.  A second
pass groups exactly the windows whose anchor may be repeated; a full sketch only sends
more windows there.  Grouping uses 128-bit hashes of the windows' words.  The keys found
in several documents fill a second sketch, so that a third pass sends little else to the
join that says where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.hashing import mix, run_hashes, word_hashes
from cabflow.session import fresh_work_dir

SKETCH_ROWS = 2
ROW_BITS = 26
BITMAP_BITS = 32768


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the smallest hash among its runs of half the length."""
    half = window // 2
    lows, span, width = run_hashes(hashes, half), window - half + 1, 1
    while width < span:
        step = min(width, span - width)
        lows = np.minimum(lows[:-step], lows[step:])
        width += step
    return lows


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The sketch cell of each anchor, in every row of the sketch."""
    rows = [mix(anchors ^ np.uint64(row)) >> np.uint64(64 - ROW_BITS) for row in range(1, SKETCH_ROWS + 1)]
    return np.stack([cells.astype(np.int64) + (row << ROW_BITS) for row, cells in enumerate(rows)])


def _bits(cells: DataFrame) -> np.ndarray:
    """A bit for every sketch cell: whether it is among the column ``cell``."""
    bitmaps = (cells.groupBy(F.expr("cell div 32768").alias("part"))
               .agg(F.bitmap_construct_agg(F.expr("cell % 32768")).alias("bits")).collect())
    bits = np.zeros((SKETCH_ROWS << ROW_BITS) // 8, np.uint8)
    for part, packed in bitmaps:
        start = part * BITMAP_BITS // 8
        bits[start:start + len(packed)] = np.frombuffer(packed, np.uint8)
    return bits


def _among(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the cells of each value are set in all rows of the sketch."""
    found = np.ones(len(values), bool)
    for cells in _cells(values):
        found &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return found


def _repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """A bit for every sketch cell: whether more than one document falls into it."""
    def sketch(batches):
        for batch in batches:
            cells = [np.empty(0, np.int64)]
            for text in batch["text"].to_pylist():
                hashes = word_hashes(text)
                if len(hashes) >= window:
                    cells.append(_cells(np.unique(_anchors(hashes, window))).ravel())
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "docs"])

    return _bits(docs.select("text").mapInArrow(sketch, "cell long, docs long")
                 .groupBy("cell").agg(F.sum("docs").alias("docs")).where("docs > 1"))


def _key_cells(keys: DataFrame) -> np.ndarray:
    """A bit for every sketch cell that a key falls into."""
    def cells(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_cells(batch["key1"].to_numpy().astype(np.uint64)).ravel())], ["cell"])
    return _bits(keys.select("key1").mapInArrow(cells, "cell long"))


def _keep(batches):
    for batch in batches:
        rows = []
        for doc_id, text, starts, window in zip(batch["doc_id"], batch["text"], batch["starts"], batch["window"]):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            count = len(words)
            if starts is not None:
                change = np.zeros(count + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((doc_id, count, count - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})


def remove_repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and ``kept``.

    A word is removed if a window of ``window`` consecutive words covers it that also
    begins in a document with a smaller doc_id; ``kept`` holds the other words, joined
    by single spaces.  Windows are judged on the input.  Null and empty texts have no
    words.  Nothing is removed from rows with a null doc_id, nor because of them, and
    rows that share an id don't count as earlier than each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    marked = docs.withColumn("copy", F.xxhash64("text"))

    def windows(repeated: np.ndarray, keys: np.ndarray | None = None) -> DataFrame:
        """The windows whose anchor may be repeated; with ``keys``, only those whose key may be among them."""
        sketches = spark.sparkContext.broadcast((repeated, keys))

        def run(batches):
            repeated, among = sketches.value
            for batch in batches:
                found = [(np.empty(0, np.int64),) * 5]
                for doc_id, copy, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "copy", "text"))):
                    hashes = word_hashes(text)
                    if len(hashes) < window:
                        continue
                    at = np.flatnonzero(_among(repeated, _anchors(hashes, window)))
                    first = run_hashes(hashes, window)[at]
                    if among is not None:
                        chosen = _among(among, first)
                        at, first = at[chosen], first[chosen]
                    if len(at):
                        second = run_hashes(hashes, window, 1)[at]
                        found.append((first.astype(np.int64), second.astype(np.int64), np.full(len(at), doc_id), np.full(len(at), copy), at))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                                 ["key1", "key2", "doc_id", "copy", "start"])
        return marked.where("doc_id is not null").mapInArrow(run, "key1 long, key2 long, doc_id long, copy long, start long")

    repeated = _repeated_cells(docs, window)
    folder = fresh_work_dir(spark, "passages")
    (windows(repeated).groupBy("key1", "key2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
     .where("first < last").drop("last").write.parquet(folder + "/first"))
    first = spark.read.parquet(folder + "/first")
    later = (windows(repeated, _key_cells(first)).join(first, ["key1", "key2"]).where("doc_id > first")
             .groupBy("doc_id", "copy").agg(F.collect_set("start").alias("starts")))
    return (marked.join(later, ["doc_id", "copy"], "left").select("doc_id", "text", "starts", F.lit(window).alias("window"))
            .mapInPandas(_keep, "doc_id long, n_words long, n_removed long, kept string"))
