"""Mix sources to target weights: how many words of every document a training mix takes.

Each source gets a target in words.  Its documents stand in random order, given by a hash, and
the mix takes words from the front until the target is met, going through the source again
where the target is larger than the source.

The order is never built in one task.  The hash values of a source are cut into ranges, about
as many as a range has documents; the ranges' totals, added up in order, say how many words
stand before each range, and only the documents of one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"
EPOCHS = 3


def word_count(text: Column | str) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _numbered(sources: DataFrame, folder: str) -> DataFrame:
    """Sources with their place in order of code points, null last, from 0; sorted over all tasks."""
    # The id that a row gets holds its task above the 33rd bit and its place in the task below.
    (sources.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id())
     .write.parquet(folder))
    ordered = sources.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("at", 33))
    tasks = ordered.groupBy("task").count().select(
        "task", F.coalesce(F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))
    return ordered.join(tasks, "task").withColumn("place", F.col("before") + F.col("at") % (1 << 33)).drop("task", "at", "before")


def _level(sources: DataFrame, epochs: int) -> float:
    """Words for each unit of weight, once what sources can't take is shared among the others."""
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) > F.col("source_size") * epochs
        total, taken, weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, F.col("source_size") * epochs).otherwise(0)),
            F.sum(F.when(~over, F.col("weight")).otherwise(0)), F.count_if(over)).first()
        if not weight or count == full:
            return level
        level, full = float(total - taken) / float(weight), count


def mix_sources(docs: DataFrame, size: Column, weight: Column, keep: tuple[str, ...] = ("doc_id",),
                epochs: int = EPOCHS, seed: int = 1) -> DataFrame:
    """How much of every row of ``docs`` a mix of as many words as all rows have takes.

    ``size`` gives a row's words.  ``weight`` gives a source's weight, above 0, from the columns
    ``source`` and ``place`` (its place among the sources in order of code points, null last,
    from 0).  Weights share the whole size; a target stops at ``epochs`` times its source's size,
    and the rest goes to the others by weight until no target is above.

    Columns: ``row`` (the columns named in ``keep``), source, size, source_size, target and
    ``taken``: words that the mix takes from the front of the row's words, repeats counted, so a
    row is taken whole up to ``epochs`` times and one row of a source may be taken in part.  The
    words taken from a source differ from its target by less than one.  Rows of equal ``keep``
    and size may stand for each other, otherwise a rerun takes the same.  Null is a source of its
    own.  Rows without words give none; a table without rows gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "mix")
    (docs.select(F.struct(*keep).alias("row"), "source", size.alias("size"), F.xxhash64(F.lit(seed), *keep).alias("key"))
     .write.parquet(folder + "/rows"))
    rows = spark.read.parquet(folder + "/rows")

    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    (_numbered(totals, folder + "/ordered").withColumn("weight", weight.cast("double"))
     .write.parquet(folder + "/sources"))
    sources = spark.read.parquet(folder + "/sources")
    target = F.least(F.col("source_size") * F.lit(float(epochs)), F.col("weight") * F.lit(_level(sources, epochs)))
    sources = sources.select(
        F.col("source").alias("name"), "place", "source_size", target.alias("target"), F.round(target).cast("long").alias("budget"),
        F.greatest(F.lit(1), F.ceil(F.log2("n") / 2)).cast("int").alias("bits"))

    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "range", F.expr("shiftrightunsigned(key, 64 - bits)"))
    ranges = placed.groupBy("place", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("place", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_range"))
    within = (Window.partitionBy("place", "range").orderBy("key", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("before_range") + F.coalesce(F.sum("size").over(within), F.lit(0))
    rounds = F.coalesce(F.expr("budget div nullif(source_size, 0)"), F.lit(0))
    last = F.greatest(F.lit(0), F.least("size", F.col("budget") - rounds * F.col("source_size") - F.col("before")))
    return (placed.join(ranges, ["place", "range"]).withColumn("before", before)
            .select("row", "source", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken")))
