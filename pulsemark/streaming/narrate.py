"""Narration as its own stream over the feed of new anomalies.

It runs apart from ingest, so a slow model never stalls the metrics stream.
Each micro-batch holds newly appended anomalies; those without a summary get
prompts built from their window's aggregates, one model call each, and the
parsed replies are appended to the summary table.  There is no row limit per
batch; an anomaly whose call failed stays pending for the batch narration
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from pulsemark.config import NarrationSettings
from pulsemark.functions import time as T
from pulsemark.operators import narrate as N
from pulsemark.schemas import ANOMALY
from pulsemark.session import checkpoint_dir
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY, NEW_ANOMALIES, SUMMARY_LOG, table_path

#: Ids of the anomalies that the stream has narrated, so that one that the feed holds twice has one summary.
NARRATED = "narrated_anomalies"


def narrate_batch(store: str, backend, settings: NarrationSettings = NarrationSettings()):
    """A foreachBatch function narrating the anomalies of each micro-batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = spark.read.schema("anomaly_id long").parquet(table_path(store, NARRATED))
        fresh = batch.select(*[f.name for f in ANOMALY.fields]).dropDuplicates(["id"]).join(
            done, F.col("id") == done.anomaly_id, "left_anti").persist()
        try:
            if fresh.isEmpty():
                return
            as_of = T.latest(fresh, "detected_at")
            summaries = S.read(spark, store, SUMMARY_LOG)
            metrics = S.read(spark, store, METRIC_HISTORY, S.days_of(ANOMALY_LOG, fresh))
            unbounded = NarrationSettings(**{**settings.__dict__, "look_back": None, "limit": None})
            rows = N.narrate_anomalies(fresh, summaries, metrics, backend, as_of, T.instant(as_of), unbounded)
            rows = rows.checkpoint(eager=True)
            if not rows.isEmpty():
                S.append(SUMMARY_LOG, rows, store)
                rows.select("anomaly_id").write.mode("append").parquet(table_path(store, NARRATED))
        finally:
            fresh.unpersist()

    return run


def start_narration(spark: SparkSession, store: str, checkpoint: str, backend,
                    settings: NarrationSettings = NarrationSettings(), available_now: bool = False,
                    trigger_interval: str = "60 seconds", query_name: str = "narrate_anomalies") -> StreamingQuery:
    """Start the narration query over the anomalies appended to the store, those
    from before its first start included.

    It reads their feed and not the anomaly table, whose files are replaced
    whenever anomalies are resolved or expire."""
    S.create_missing(spark, store, (METRIC_HISTORY, ANOMALY_LOG, SUMMARY_LOG))
    if not S.exists(spark, table_path(store, NARRATED)):
        checkpoint_dir(spark)
        S.fill_feed(spark, store)
        spark.createDataFrame([], "anomaly_id long").write.parquet(table_path(store, NARRATED))
    schema = StructType(list(ANOMALY.fields) + [StructField(S.PARTITION_COLUMN, DateType())])
    source = spark.readStream.schema(schema).parquet(table_path(store, NEW_ANOMALIES))
    writer = (source.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(narrate_batch(store, backend, settings)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()
