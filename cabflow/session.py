"""Session settings shared by every job.

Raw trip times carry no zone, so every job pins the session time zone to UTC;
``date_format``, ``date_trunc`` and ``timestampdiff`` otherwise shift
``timestamp_ntz`` values through the session zone.

Jobs that write intermediate data (landed files, tables, streaming checkpoints)
put it under the cluster's shared checkpoint folder, read from the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If the session has none, a local-mode session gets a fresh private folder
    (as in tests); a cluster session must name a shared folder instead, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cabflow-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/cabflow-{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new catalog database whose managed tables live under a fresh work folder.

    Using a new location per run means a managed table is never created over
    files left by another session.
    """
    location = fresh_work_dir(spark, label)
    name = f"cabflow_{label}_{uuid.uuid4().hex[:8]}".replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def lasting_database(spark: SparkSession, name: str) -> str:
    """The catalog database ``name``, created if the catalog doesn't have it.

    A later session with the same catalog finds its tables and replaces them.
    """
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{fresh_work_dir(spark, name)}'")
    return name


# Target bytes of shuffle data per reduce task, and of input per scan task.
SHUFFLE_BYTES_PER_PARTITION = 256 * 1024 * 1024
SCAN_BYTES_PER_PARTITION = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, from file-system metadata."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def recommended_settings(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Shuffle and scan settings sized to the input.

    Shuffle partitions start at about one per 256 MB of input (Parquet
    expands when decoded, so this leaves head-room) and at least one per core;
    adaptive execution then merges small partitions and splits skewed ones
    at run time.
    """
    total = input_bytes(spark, paths)
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, -(-total // SHUFFLE_BYTES_PER_PARTITION))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES_PER_PARTITION),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each runtime SQL setting on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
