"""Rearranged documents against a plain version, and the way back.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from cabflow.llm import fill_in_middle, jobs

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
ODD_TEXTS = [None, "", " ", "a", "ab cd", "ein Wort é\U0001f600 İ", "x" * 100_000, "1 2 3\n\n", "has <P> inside", "<S", "<M>", "tie", "tie",
             "KK ſ @[`{"]


def expected(doc_id, text) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def table(spark, rows, partitions=3):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows],
                                 "doc_id long, text string, form string, position int").repartition(partitions)


def some_texts(count: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choices(["word", " ", "\n", "é", "9", "<", ">", "P"], k=pick.randrange(60))) for _ in range(count)]


def test_output_and_digests_equal_the_plain_version(spark):
    rows = list(enumerate(ODD_TEXTS * 8 + some_texts(300)))
    pieces = fill_in_middle.cut_and_move(table(spark, rows))
    want = {i: expected(i, text) for i, text in rows}
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    assert {r.doc_id: (r.form, r.text) for r in fill_in_middle.join_pieces(pieces).collect()} == {
        i: (w[1], w[4]) for i, w in want.items()}
    texts = dict(rows)
    found = fill_in_middle.digests(pieces).collect()
    assert len(found) == len(rows)
    for r in found:
        n, form, prefix_chars, middle_chars, output = want[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix_chars, middle_chars)
        assert r.output_sha256 == sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_long_documents_travel_in_pieces(spark):
    rows = [(i, "ab 1 " * 50_000 + str(i)) for i in range(6)]
    pieces = fill_in_middle.cut_and_move(table(spark, rows))
    lengths = [len(UNIT.findall(r.text)) for r in pieces.collect()]
    assert max(lengths) <= fill_in_middle.PIECE_UNITS + 3 and len(lengths) > 6 * 10
    assert {r.doc_id: r.restored_sha256 for r in fill_in_middle.digests(pieces).collect()} == {
        i: sha256(text.encode()).hexdigest() for i, text in rows}


def test_repeated_rows_and_null_ids_stay_apart(spark):
    rows = [(1, "a b c")] * 50 + [(None, "a b c")] * 2 + [(None, None)]
    found = fill_in_middle.digests(fill_in_middle.cut_and_move(table(spark, rows))).collect()
    assert Counter(r.doc_id for r in found) == {1: 50, None: 3}
    assert {r.restored_sha256 for r in found} == {sha256(b"a b c").hexdigest(), sha256(b"").hexdigest()}


def test_table_without_rows(spark):
    pieces = fill_in_middle.cut_and_move(table(spark, []))
    assert fill_in_middle.digests(pieces).collect() == [] and fill_in_middle.join_pieces(pieces).collect() == []


@pytest.mark.parametrize("text", ODD_TEXTS[1:])
def test_unit_starts(text):
    starts = fill_in_middle.unit_starts(text).tolist()
    assert [text[a:b] for a, b in zip(starts, starts[1:])] == UNIT.findall(text)


def test_job_over_a_folder(spark, tiny):
    found = jobs.filled_in_middle(spark, tiny)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = {d.doc_id: d.text or "" for d in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    assert {r.doc_id: r.restored_sha256 for r in found.collect()} == {i: sha256(t.encode()).hexdigest() for i, t in texts.items()}
