"""What each micro-batch of a stream read, dropped and wrote, kept as a table.

Spark only tells a query's listeners how many rows the watermark dropped and
what was observed while rows were written.  `BatchLog` stores both, so that
lost events and bad windows can be looked up later without another scan.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from pulsemark.operators.quality import quality_checks
from pulsemark.sources.tables import exists, table_path

BATCHES = "stream_batches"
BATCH = ("query string, query_id string, batch_id long, started_at timestamp, input_rows long, late_rows long, "
         "null_count long, negative_count long, outlier_count long")
QUALITY = "quality"


def observe_quality(metrics: DataFrame) -> DataFrame:
    """The same rows; those that fail a quality check are counted as they pass."""
    names = ("null_count", "negative_count", "outlier_count")
    return metrics.observe(QUALITY, *[F.count_if(check).alias(name) for check, name in zip(quality_checks(), names)])


class BatchLog(StreamingQueryListener):
    """Stores the progress of the queries named `names` in a store.

    Add it to the session before the queries start:
    `spark.streams.addListener(BatchLog(spark, store, "ingest_metrics"))`."""

    def __init__(self, spark: SparkSession, store: str, *names: str):
        self.spark, self.store, self.names = spark, store, names
        self.running: set[str] = set()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name in self.names:
            self.running.add(str(event.runId))
            self.ended.clear()

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name not in self.names:
            return
        seen = p.observedMetrics.get(QUALITY)
        late = sum(s.numRowsDroppedByWatermark for s in p.stateOperators)
        row = (p.name, str(p.id), p.batchId, datetime.fromisoformat(p.timestamp), p.numInputRows, late, *(seen or (None, None, None)))
        self.spark.createDataFrame([row], BATCH).coalesce(1).write.mode("append").parquet(table_path(self.store, BATCHES))

    def onQueryIdle(self, event) -> None:
        """An idle query has nothing to store."""

    def onQueryTerminated(self, event) -> None:
        self.running.discard(str(event.runId))
        if not self.running:
            self.ended.set()

    def wait(self, seconds: float = 60) -> bool:
        """Wait until the last batch of queries that have ended is stored; Spark
        tells listeners about it a little later."""
        return self.ended.wait(seconds)


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """One row per query and micro-batch: input_rows read, late_rows dropped by
    the watermark (copies of a record count each), and how many written windows
    failed each quality check (NULL where none was observed).

    A batch that was run again after a failure is there once, as it ended."""
    path = table_path(store, BATCHES)
    if not exists(spark, path):
        return spark.createDataFrame([], BATCH)
    rows = spark.read.schema(BATCH).parquet(path)
    last = F.max_by(F.struct(*rows.columns), "started_at").alias("last")
    return rows.groupBy("query_id", "batch_id").agg(last).select("last.*")
