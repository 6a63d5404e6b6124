"""Anomalies that stay correct however late events arrive.

The ingest stream drops events behind its watermark.  This stream drops none:
it keeps the accepted events by the hour, computes each window that a
micro-batch touches anew from all its events, and scores again that window and
the later ones whose baseline holds it.  Anomalies that no longer fire are
withdrawn.  Every step is a function of the stored events, so a repeated
micro-batch changes nothing, and how records fall into batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemark.config import Rules, StreamSettings
from pulsemark.operators import detect, metrics, parse
from pulsemark.operators.baseline import affected_windows
from pulsemark.session import checkpoint_dir
from pulsemark.sources import store as S
from pulsemark.sources.tables import LIVE_ANOMALIES, METRIC_HISTORY, table_path
from pulsemark.streaming.ingest import read_landing

#: Accepted events, and the windows they fall into, each by the hour.
EVENTS, WINDOWS = "streamed_events", "streamed_windows"
WINDOW_KEY = ["service", "window_start"]
_WINDOW = "service string, window_start timestamp, hour string"
_EVENT = f"kafka_partition int, kafka_offset long, event_time timestamp, latency_ms int, is_error int, {_WINDOW}"


def _hour(at):
    return F.date_format(at, "yyyyMMddHH")


def _values(column) -> list:
    return [r[0] for r in column.distinct().collect()]


def correct_batch(spark: SparkSession, store: str, sla_targets: DataFrame, settings: StreamSettings = StreamSettings(),
                  rules: Rules = Rules()):
    """A foreachBatch function that takes landed records into the metrics and
    corrects the anomalies they affect."""
    events_path, windows_path = table_path(store, EVENTS), table_path(store, WINDOWS)
    length = f"{int(settings.window.total_seconds())} seconds"

    def run(batch: DataFrame, batch_id: int) -> None:
        start = F.window("event_time", length).start
        accepted = parse.parse_events(batch, settings.topic, columns=parse.METRIC_EVENT_COLUMNS)
        accepted = accepted.withColumn("window_start", start).withColumn("hour", _hour("window_start")).checkpoint()
        changed = accepted.select(*WINDOW_KEY, "hour").distinct().checkpoint()
        hours = _values(changed.select("hour"))
        if not hours:
            return
        accepted.write.mode("append").partitionBy("hour").parquet(events_path)
        changed.write.mode("append").partitionBy("hour").parquet(windows_path)

        events = spark.read.schema(_EVENT).parquet(events_path).filter(F.col("hour").isin(hours))
        events = events.join(changed, WINDOW_KEY, "left_semi").select(*parse.METRIC_EVENT_COLUMNS).distinct()
        S.upsert_metrics(spark, store, metrics.window_metrics(events, length).checkpoint(), F.current_timestamp())

        at, span = F.col("window_start"), rules.baseline_span
        later = _values(changed.select(F.explode(F.array(_hour(at), _hour(at + span)))))
        windows = spark.read.schema(_WINDOW).parquet(windows_path).filter(F.col("hour").isin(later))
        affected = affected_windows(windows.select(*WINDOW_KEY).distinct(), changed, rules).checkpoint()
        days = _values(changed.select(F.explode(F.array(*[F.to_date(t) for t in (at - span, at, at + span)]))))
        merged = S.read(spark, store, METRIC_HISTORY, days).join(
            changed.select("service").distinct(), "service", "left_semi")
        found = detect.backfill_anomalies(merged, sla_targets, rules).join(affected, WINDOW_KEY, "left_semi").select(
            *detect.ANOMALY_OUTPUT).checkpoint()
        log = S.read(spark, store, LIVE_ANOMALIES, days).select(*detect.ANOMALY_OUTPUT)
        outdated = log.join(affected, WINDOW_KEY, "left_semi")
        S.rewrite_days(spark, store, LIVE_ANOMALIES, log.join(affected, WINDOW_KEY, "left_anti").unionByName(found),
                       S.days_of(LIVE_ANOMALIES, outdated.unionByName(found)))

    return run


def start_corrections(spark: SparkSession, records: str | DataFrame, store: str, checkpoint: str, sla_targets: DataFrame,
                      settings: StreamSettings = StreamSettings(), rules: Rules = Rules(), available_now: bool = False,
                      max_files_per_trigger: int | None = None, query_name: str = "correct_anomalies") -> StreamingQuery:
    """Start the query over `records`, a folder of landed files or any stream with
    the raw_messages columns.  It keeps the store's metrics and its table of live
    anomalies; the anomaly log of other jobs is neither read nor changed."""
    checkpoint_dir(spark)
    S.create_missing(spark, store, (METRIC_HISTORY, LIVE_ANOMALIES))
    if isinstance(records, str):
        records = read_landing(spark, records, max_files_per_trigger)
    writer = (records.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(correct_batch(spark, store, sla_targets, settings, rules)))
    return (writer.trigger(availableNow=True) if available_now else
            writer.trigger(processingTime=settings.trigger_interval)).start()
