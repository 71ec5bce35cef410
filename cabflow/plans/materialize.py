"""Store a derived table once per version of its inputs and reuse it.

Deduplicating and joining the raw trips is the most expensive step of every
report.  ``reuse_or_build`` keys a derived table by a fingerprint of its input
files (paths, sizes and modification times, read from file-system metadata
only), writes it under the shared checkpoint folder the first time, and reads
the stored copy afterwards.  Any change to an input file changes the
fingerprint, so a stale copy is never read.

The table is written to a private folder and then renamed into place, so a
reader sees either no table or a complete one; if two jobs build the same
version at once, the first rename wins and both read the same rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash of every file under ``paths``: name, length and modification time."""
    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        h.update(path.encode())
        if not fs.exists(p):
            h.update(b"<missing>")
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


def stored_path(spark: SparkSession, name: str, inputs: Iterable[str],
                write: Callable[[str], None]) -> str:
    """Folder holding what ``write(folder)`` stores for the current version of ``inputs``.

    ``write`` runs only when no complete copy exists yet.
    """
    root = checkpoint_root(spark).rstrip("/")
    final = f"{root}/cabflow-stored-{name}-{fingerprint(spark, inputs)}"
    fs, final_path = _fs(spark, final)
    if not fs.exists(final_path):
        staging = f"{root}/cabflow-staging-{name}-{uuid.uuid4().hex[:12]}"
        write(staging)
        _, staging_path = _fs(spark, staging)
        if not fs.rename(staging_path, final_path) and not fs.exists(final_path):
            raise RuntimeError(f"could not store {name} at {final}")
    return final


def remembered(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files at ``path``, a folder that never changes; a session lists them once."""
    view = f"cabflow_stored_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    if not spark.catalog.tableExists(view):
        spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.table(view)


def reuse_or_build(spark: SparkSession, name: str, inputs: Iterable[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build()`` returns for the current version of ``inputs``, stored once."""
    path = stored_path(spark, name, inputs, lambda folder: build().write.mode("errorifexists").parquet(folder))
    return spark.read.parquet(path)
