"""Mixes of sources: targets against step-by-step sharing, and what a mix takes.  All rows are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cabflow.llm import jobs, source_mixing


def shared_targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share all words by weight; what sources can't take goes to the others, until none is above its limit."""
    full: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in sizes if s not in full]
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def check(rows, weights_in_turn=(5, 2, 1)):
    sizes = defaultdict(int)
    taken = defaultdict(int)
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_targets(sizes, {s: weights_in_turn[i % len(weights_in_turn)] for i, s in enumerate(order)})
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source], abs=1e-6)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 0.5 + 1e-6


def mix(docs, **options):
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") % 3 + 1).cast("int"))
    return source_mixing.mix_sources(docs, source_mixing.word_count("text"), weight, **options)


TABLES = {
    "small source with a large weight": [("a", 3), ("b", 500), ("c", 40), (None, 60), ("", 1)],
    "one row each": [("z", 1), ("é", 1), ("Z", 1), ("\U0001f600", 1), ("￿", 1)],
    "source without words": [("a", 0), ("b", 9), ("c", 3)],
    "no words at all": [("a", 0), (None, 0)],
}


@pytest.mark.parametrize("table", TABLES.values(), ids=TABLES)
def test_targets_are_met(spark, table):
    rows = [(i, "w " * (size // 4 + (i < size % 4)), source, i, i) for source, size in table for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, place int")
    found = mix(docs).collect()
    assert len(found) == len(rows)
    check(found)


def test_one_source_with_most_rows_and_one_very_long_text(spark):
    rows = ([(i, "w " * (i % 7), "hot") for i in range(3_000)] + [(9_000, "w " * 20_000, "long"), (None, None, "long")]
            + [(5, "w w", "few")] * 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(9)
    found = mix(docs)
    check(found.collect())
    # Another order of rows takes the same.
    again = mix(docs.repartition(4, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found.collect()))


def test_kept_columns_and_seed(spark):
    docs = spark.createDataFrame([(i, f"w{i} w", "a" if i % 2 else "b") for i in range(400)], "doc_id long, text string, source string")
    first, second = ({r.row.text: r.taken for r in mix(docs, keep=("text",), seed=s).collect()} for s in (1, 2))
    assert len(first) == 400 and first != second


def test_table_without_rows(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_job_over_a_folder(spark, tiny):
    found = jobs.mixed_sources(spark, tiny)
    assert found.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    docs = {d.doc_id: d for d in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) for r in rows)
