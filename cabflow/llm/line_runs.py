"""Delete runs of lines that occurred before, within a document or in an earlier one.

A run is ``lines`` consecutive lines, or one line that is long enough by itself, so every
repeat of that much text goes, whatever its neighbours are.

Winnowing picks fingerprints: in every window of lines as long as a run, the line
with the smallest hash.  Any repeated run of that length contains a fingerprint in both
places, so windows whose fingerprint occurs once are left out.  The others are grouped by
exact hashes of their lines; longer runs are covered by overlapping windows.  The first occurrence stays and later ones are deleted.  All steps are
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Five words, or 30 characters for scripts without spaces and long tokens.
LONG_LINE = r"(?s)^\s*+(?:(?:\S++\s++){4}\S|\S.{29})"


def _windows(hashes: Column, long: Column, lines: int) -> Column:
    """Per run of ``lines`` lines with any text, and per long line: start, end, fingerprint and two hashes."""
    blank = F.xxhash64(F.lit(""))

    def spans(size: int) -> Column:
        return F.transform(hashes, lambda _, i: F.struct((i + 1).alias("start"), F.slice(hashes, i + 1, size).alias("span")))

    several = F.filter(spans(lines), lambda w: (F.size(w["span"]) == lines) & F.exists(w["span"], lambda h: h != blank))
    single = F.filter(spans(1), lambda w: F.element_at(long, w["start"]))
    return F.transform(F.concat(several, single), lambda w: F.struct(
        w["start"].alias("start"), (w["start"] + F.size(w["span"]) - 1).alias("end"),
        F.array_min(w["span"]).alias("fingerprint"),
        F.xxhash64(w["span"]).alias("key1"), F.xxhash64(F.lit(1), w["span"]).alias("key2")))


def delete_repeated_runs(docs: DataFrame, lines: int = 2) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) as ``row``, with what is left of the text.

    Adds n_lines, n_removed and ``kept``.  A line goes if it lies in a run of ``lines``
    lines that also begins earlier, in order of doc_id and then position, or if it matches
    ``LONG_LINE`` and occurs earlier.  Runs of blank lines
    alone never count.  A null text stays null and has no lines.  A null doc_id comes first in
    order.  Rows that are equal in doc_id and text are treated alike: they stay as they are
    unless another row or an earlier place has their runs.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("text"))
    rows = rows.withColumn("copy", F.xxhash64("text"))
    split = F.split("text", "\n", -1)
    hashed = rows.select("id", "copy", F.transform(split, lambda line: F.xxhash64(line)).alias("hashes"),
                         F.transform(split, lambda line: line.rlike(LONG_LINE)).alias("long"))
    windows = hashed.select("id", "copy", F.inline(_windows(F.col("hashes"), F.col("long"), lines)))

    prints = (windows.groupBy("fingerprint").agg(F.count("copy").alias("places")).where("places > 1").select("fingerprint"))
    matched = windows.join(prints, "fingerprint")
    place = F.struct("id", "copy", "start")
    first = (matched.groupBy("key1", "key2").agg(F.min(place).alias("first"), F.count("copy").alias("places"))
             .where("places > 1").drop("places"))
    later = (matched.join(first, ["key1", "key2"]).where(~place.eqNullSafe(F.col("first")))
             .groupBy("id", "copy").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
             .select(F.col("id").alias("later_id"), F.col("copy").alias("later_copy"), "runs"))
    joined = rows.join(later, F.col("id").eqNullSafe(F.col("later_id")) & (F.col("copy") == F.col("later_copy")), "left")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["end"]))))
    # The split lines are an argument of the function, so the text is split once, not once per line.
    kept = F.array_join(F.element_at(F.transform(F.array(split), lambda parts: F.transform(
        F.array_except(F.sequence(F.lit(1), F.size(parts)), gone), lambda i: F.element_at(parts, i))), 1), "\n")
    return joined.select(
        "row", F.when(F.col("text").isNotNull(), F.size(split)).otherwise(0).cast("long").alias("n_lines"),
        F.when(F.col("runs").isNotNull(), F.size(gone)).otherwise(0).cast("long").alias("n_removed"),
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(kept).alias("kept"))
