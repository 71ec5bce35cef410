"""Web archives (WARC 1.1): writing pages as records, and a Spark data source that reads them.

Archives are written by Spark's text writer, one record per row, so commits, retries and
storage work as for any Spark table.  The data source plans one task per file.  It parses
the header of every record first; filters on the record type and other header columns
decide there, and the payload is skipped unless the record is wanted and its
``payload`` column is read.
"""

from __future__ import annotations

import io
import posixpath

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

RECORDS_PER_FILE = 20_000
BATCH_BYTES = 8 << 20
MIN_REVISIT_BYTES = 100

# Column of the data source -> field of the record header.
HEADER_FIELDS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length"}


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema given by the user picks the columns."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in HEADER_FIELDS) + ", payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())


class FilePartition(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]) -> None:
        self.folder, self.columns, self.wanted = folder, columns, []

    def pushFilters(self, filters):
        """Take over comparisons of header columns with fixed values; Spark applies the rest."""
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In, IsNotNull)) else None
            if column not in HEADER_FIELDS:
                yield condition
            elif isinstance(condition, IsNotNull):
                self.wanted.append((column, None))
            else:
                values = condition.value if isinstance(condition, In) else (condition.value,)
                self.wanted.append((column, frozenset(values)))

    def _open(self) -> tuple[pafs.FileSystem, str]:
        if "://" in self.folder or self.folder.startswith("file:"):
            uri = self.folder if "://" in self.folder else "file://" + self.folder.removeprefix("file:")
            return pafs.FileSystem.from_uri(uri)
        return pafs.LocalFileSystem(), self.folder

    def partitions(self) -> list[FilePartition]:
        system, folder = self._open()
        files = system.get_file_info(pafs.FileSelector(folder, recursive=True))
        return [FilePartition(file.path) for file in files if file.type == pafs.FileType.File and file.size
                and not posixpath.basename(file.path).startswith(("_", "."))]

    def _wants(self, row: dict) -> bool:
        return all(row[column] is not None if values is None else row[column] in values for column, values in self.wanted)

    def read(self, partition: FilePartition | None):
        if partition is None:  # Spark asks for one when there are no files.
            return
        rows, held = {column: [] for column in self.columns}, 0
        kinds = pa.schema([(column, pa.binary() if column == "payload" else pa.string()) for column in self.columns])
        with self._open()[0].open_input_stream(partition.path) as raw, io.BufferedReader(raw, 1 << 18) as file:
            while (header := _header(file)) is not None:
                length = int(header["content-length"])
                row = {column: header.get(field.lower()) for column, field in HEADER_FIELDS.items()}
                wanted = self._wants(row)
                if wanted and "payload" in rows:
                    row["payload"] = file.read(length)
                    held += length
                else:
                    _skip(file, length)
                if wanted:
                    held += 500
                    for column, values in rows.items():
                        values.append(row[column])
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict(rows, kinds)
                    rows, held = {column: [] for column in self.columns}, 0
        yield pa.RecordBatch.from_pydict(rows, kinds)


def _skip(file, length: int) -> None:
    while length > 0:
        length -= len(file.read(min(length, 1 << 18))) or length


def _header(file) -> dict[str, str] | None:
    """The fields of the next record's header, by lower-case name; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
    fields = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; control characters would end the line early."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1f\x7f]+", " "), F.lit("\r\n"))


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped archives in ``folder``.

    Of the pages with equal html of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest page_id becomes a response record; the others become revisit records that
    refer to it and carry no payload.  A null html is an empty payload.  Rows that repeat
    the smallest page_id are all responses; pages with a null id are never referred to.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("length", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    # Only ids and digests meet by digest; the pages themselves are dealt by id, so copies of one page don't gather.
    keys = rows.where(F.col("length") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    repeated = (keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("digest").alias("copies"))
                .where("copies > 1 AND first IS NOT NULL").drop("copies"))
    revisits = (keys.join(repeated, "digest").where(~F.col("first").eqNullSafe(F.col("page_id")))
                .groupBy(F.col("page_id").alias("later"), F.col("digest").alias("same")).agg(F.min("first").alias("first")))
    rows = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("later")) & (F.col("digest") == F.col("same")), "left")
    revisit = F.col("first").isNotNull()
    header = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("X-Payload-Length", F.col("length")),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("length"))))
    record = F.concat(header, F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    (rows.select(record.alias("value")).write.mode("error").option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def read_archives(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records under ``folder``; without ``payload`` among ``columns`` no payload is decoded."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc")
    if columns:
        reader = reader.schema(", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns))
    return reader.load(folder)


def page_of(record_id: str) -> Column:
    """The page_id inside a record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
