"""Loading folders of CSV files: plain and gzipped copies, other column orders, broken lines.  All trips are made up."""

from __future__ import annotations

import gzip
import tempfile
from pathlib import Path

import pytest

from cabflow import schemas
from cabflow.sources import csv_files
from conftest import rows_of_spark

COLUMNS = [field.name for field in schemas.YELLOW_CSV.fields]


def trip(number: int) -> dict[str, str]:
    values = {name: str(i + number) for i, name in enumerate(COLUMNS)}
    return values | {"tpep_pickup_datetime": f"2019-03-0{1 + number % 9} 10:00:00", "store_and_fwd_flag": '"N"',
                     "tpep_dropoff_datetime": "2019-03-09 23:59:59", "congestion_surcharge": ""}


def text(order: list[str], trips: list[dict], extra: tuple[str, ...] = ()) -> str:
    return "".join(f"{line}\n" for line in [",".join(order), *[",".join(t[c] for c in order) for t in trips], *extra])


def load(spark, files: dict[str, str]):
    folder = Path(tempfile.mkdtemp(prefix="cabflow-csv-"))
    (folder / "in").mkdir()
    for name, content in files.items():
        data = content.encode()
        (folder / "in" / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    records = csv_files.load_folder(spark, str(folder / "in"), str(folder / "work"), str(folder / "bad"))
    by_file: dict[str, list] = {}
    for row in rows_of_spark(records):
        by_file.setdefault(row[0], []).append(row[1:])
    bad = [(r.file_name, r.line) for r in spark.read.parquet(str(folder / "bad")).collect()]
    return {name: sorted(rows, key=str) for name, rows in by_file.items()}, sorted(bad)


def test_copies_and_column_orders_give_the_same_records(spark):
    trips = [trip(i) for i in range(5)] + [trip(0)]
    shuffled = COLUMNS[7:] + COLUMNS[:7]
    files = {"a b.csv": text(COLUMNS, trips), "a.csv.gz": text(COLUMNS, trips),
             "reordered.csv": text(shuffled, trips), "LOUD.csv.gz": text(shuffled, trips).replace(
                 ",".join(shuffled), ",".join(shuffled).upper(), 1), "notes.txt": "not,a,trip\n"}
    records, bad = load(spark, files)
    assert set(records) == set(files) - {"notes.txt"} and bad == []
    assert len(records["a b.csv"]) == 6 and all(rows == records["a b.csv"] for rows in records.values())
    first = records["a.csv.gz"][0]
    assert first[0] == 0.0 and first[COLUMNS.index("store_and_fwd_flag")] == "N" and first[-1] is None


def test_broken_lines_go_to_the_quarantine(spark):
    header, good = ",".join(COLUMNS), ",".join(trip(1)[c] for c in COLUMNS)
    broken = ("1,2,3", good.replace("2019-03-02", "2019-02-30"), good + ",9")
    records, bad = load(spark, {"t.csv": text(COLUMNS, [trip(1)], ("", "  ", header, good + "\r", *broken)), "empty.csv": "",
                                "header.csv.gz": header + "\n"})
    assert list(records) == ["t.csv"] and len(records["t.csv"]) == 2 and records["t.csv"][0] == records["t.csv"][1]
    assert bad == sorted(("t.csv", line) for line in broken)


def test_large_plain_file_is_read_in_parts(spark):
    trips = [trip(i % 9) for i in range(3_000)]
    reordered = COLUMNS[::-1]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        records, bad = load(spark, {"big.csv": text(reordered, trips)})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(records["big.csv"]) == 3_000 and bad == []


@pytest.mark.parametrize("name", ["percent%20name.csv", "ünï.csv.gz"])
def test_names_come_back_as_they_are(spark, name):
    assert list(load(spark, {name: text(COLUMNS, [trip(2)])})[0]) == [name]
