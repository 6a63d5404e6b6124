"""The stored tables and how to read them.

A store is a folder holding one parquet table per name.  The telemetry
landing table `raw_messages` and the SLA table sit beside the three stored
tables written by the pipeline (metrics, anomalies, incident summaries) and
the recorded model replies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from pulsemark.operators.merge import METRIC_COLUMNS, latest_versions, merge_metrics
from pulsemark.schemas import ANOMALY, METRIC, SUMMARY

RAW_MESSAGES = "raw_messages"
SLA_TARGETS = "sla_targets"
METRIC_HISTORY = "metric_history"
ANOMALY_LOG = "anomaly_log"
SUMMARY_LOG = "summary_log"
MODEL_REPLIES = "model_replies"
#: Anomalies of a stream that corrects them as events arrive.
LIVE_ANOMALIES = "live_anomalies"

#: Anomalies as they were appended, for streams to read; only whole old days are ever emptied.
NEW_ANOMALIES = "new_anomalies"

#: Upserted metric windows that are not in the metric table yet, each with its version.
METRIC_CHANGES = "metric_changes"
#: Refused telemetry records, and the events recovered from some of them.
REJECTED = "rejected_messages"
RECOVERED = "recovered_events"
#: Minutes of telemetry with sketches of their latencies.
MINUTES = "service_minutes"
RECORD_KEY = ["kafka_partition", "kafka_offset"]
PARTITION_COLUMN = "day"

STORED_TABLES = (METRIC_HISTORY, ANOMALY_LOG, SUMMARY_LOG)

ANOMALY_COLUMNS = [
    "id", "detected_at", "window_start", "window_end", "service", "anomaly_type", "severity",
    "metric_name", "metric_value", "baseline_value", "threshold_value", "description",
    "resolved", "resolved_at",
]
SUMMARY_COLUMNS = [
    "id", "created_at", "anomaly_id", "service", "time_window_start", "time_window_end",
    "summary", "possible_causes", "affected_metrics", "llm_model",
]

SCHEMAS = {METRIC_HISTORY: METRIC, ANOMALY_LOG: ANOMALY, SUMMARY_LOG: SUMMARY, LIVE_ANOMALIES: ANOMALY,
           NEW_ANOMALIES: ANOMALY}
COLUMNS = {METRIC_HISTORY: METRIC_COLUMNS, ANOMALY_LOG: ANOMALY_COLUMNS, SUMMARY_LOG: SUMMARY_COLUMNS,
           LIVE_ANOMALIES: ANOMALY_COLUMNS, NEW_ANOMALIES: ANOMALY_COLUMNS}


def table_path(folder: str, name: str) -> str:
    """Path of table `name` in a store folder (`<folder>/<name>.parquet`)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def read_parts(spark: SparkSession, folder: str, name: str, days: list[date | None] | None = None) -> DataFrame:
    """A partitioned table as its files hold it, with its day; only `days` if given."""
    schema = StructType([*METRIC.fields, StructField("version", LongType())]) if name == METRIC_CHANGES else SCHEMAS[name]
    schema = StructType([*schema.fields, StructField(PARTITION_COLUMN, DateType())])
    rows, day = spark.read.schema(schema).parquet(table_path(folder, name)), F.col(PARTITION_COLUMN)
    if days is None:
        return rows
    wanted = day.isin([d for d in days if d is not None])
    return rows.filter(wanted | day.isNull() if None in days else wanted)


def read_table(spark: SparkSession, folder: str, name: str, days: list[date | None] | None = None) -> DataFrame:
    """Read one table of a store folder, or only `days` of it; stored tables have
    their declared columns even when retention has emptied them.  Upserted
    metrics are merged in."""
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(folder, name))
    rows = read_parts(spark, folder, name, days).select(*COLUMNS[name])
    if name == METRIC_HISTORY and exists(spark, table_path(folder, METRIC_CHANGES)):
        rows = merge_metrics(rows, latest_versions(read_parts(spark, folder, METRIC_CHANGES, days)))
    return rows


class Store:
    """The tables of one store folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def raw_messages(self) -> DataFrame:
        return self.table(RAW_MESSAGES)

    @property
    def sla_targets(self) -> DataFrame:
        return self.table(SLA_TARGETS)

    @property
    def metric_history(self) -> DataFrame:
        return self.table(METRIC_HISTORY)

    @property
    def anomaly_log(self) -> DataFrame:
        return self.table(ANOMALY_LOG)

    @property
    def summary_log(self) -> DataFrame:
        return self.table(SUMMARY_LOG)

    @property
    def model_replies(self) -> DataFrame:
        return self.table(MODEL_REPLIES)
