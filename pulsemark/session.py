"""Spark session settings the library relies on.

* The session time zone is UTC: stored times are UTC instants and every
  rendered time is UTC text.
* AQE is on, so shuffle partition counts, skewed joins and broadcast choices
  are re-planned from runtime statistics.
* Jobs that materialize intermediate tables use the shared folder named by
  `spark.checkpoint.dir`; only a local session gets a private one when unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(master: str = "local[*]", app_name: str = "pulsemark",
                   shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and let JSON objects repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized tables.

    Reads `spark.checkpoint.dir` (or the context's checkpoint folder).  When
    neither is set and the session is local, a private folder is created and
    registered; a cluster session without one is an error, since executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="pulsemark-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark)
    path = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None) -> Iterator[None]:
    """Streaming queries started inside keep their state in `number` partitions
    (None: as many as the session shuffles into)."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if number is not None:
        spark.conf.set(name, str(number))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made under its `run_folder`."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
