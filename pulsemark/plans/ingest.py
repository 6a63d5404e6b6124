"""Ingest jobs: decoding, quarantine, window metrics, rollups, lateness,
replay messages and the batch backfill of the metrics table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC
from pulsemark.operators import late, metrics, parse, publish, sketches
from pulsemark.plans.common import created_at_col, open_store, seeded_store
from pulsemark.session import checkpoint_dir, run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import METRIC_HISTORY, MINUTES, RECOVERED, REJECTED, table_path


def parse_events(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Accepted telemetry events of the landed records, one row per record."""
    return parse.parse_events(open_store(spark, folder).raw_messages, topic)


def reject_events(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC,
                  quarantine: str | None = None) -> DataFrame:
    """Refused records with their reason, written to a quarantine table and
    read back from it."""
    rejects = parse.reject_events(open_store(spark, folder).raw_messages, topic)
    target = quarantine or f"{run_folder(spark, 'quarantine')}/rejected_messages.parquet"
    rejects.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def window_metrics(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC,
                   window: str = "1 minute") -> DataFrame:
    """One-minute service metrics from the landed telemetry."""
    events = parse.parse_events(open_store(spark, folder).raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)
    return metrics.window_metrics(events, window)


def hourly_service_rollup(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Hourly service metrics computed from the events."""
    events = parse.parse_events(open_store(spark, folder).raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)
    return metrics.hourly_rollup(events)


def assign_metric_ids(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Stable ids of the computed metric windows."""
    m = window_metrics(spark, folder, topic)
    return metrics.assign_metric_ids(m).select("window_start", "service", "id")


def late_event_audit(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC,
                     delay: timedelta = timedelta(minutes=2)) -> DataFrame:
    """Per window and service: events, those a watermark of `delay` drops, and
    the greatest arrival delay."""
    events = parse.parse_events(open_store(spark, folder).raw_messages, topic, keep_broker_time=True,
                                columns=["kafka_partition", "kafka_offset", "event_time", "service"])
    # The audit reads the events three times; decoding them is the costly part.
    checkpoint_dir(spark)
    events = events.checkpoint()
    return late.late_event_audit(events, delay)


def publish_events(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC,
                   target: str | None = None) -> DataFrame:
    """Accepted events as wire-format JSON messages, written as text files
    (one unkeyed message per line) for replay into a topic or folder."""
    events = parse.parse_events(open_store(spark, folder).raw_messages, topic)
    messages = publish.to_messages(events).checkpoint(eager=True)
    out = target or f"{run_folder(spark, 'publish')}/messages"
    publish.write_text(messages, out)
    return messages


def merge_telemetry(spark: SparkSession, folder: str, store: str, topic: str = TELEMETRY_TOPIC,
                    as_of: datetime | int | None = None) -> DataFrame:
    """Upsert the metrics of all landed telemetry into a store and set refused
    records aside; returns the computed windows.

    Events that the store has recovered from refused records count as well."""
    raw = open_store(spark, folder).raw_messages
    # Decode once: the JSON parsing is the costly step, so the decoded records
    # (raw text kept only for rejects) are checkpointed and both outputs are
    # derived from them.
    decoded = parse.decode(raw, topic).select(
        *parse.EVENT_COLUMNS[:2], "broker_time", "reason", *parse.EVENT_COLUMNS[2:],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")).checkpoint(eager=True)
    S.set_aside(spark, store, decoded.filter(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_time", "value", "reason").distinct())
    events = decoded.filter(F.col("reason").isNull()).select(*parse.METRIC_EVENT_COLUMNS)
    if S.exists(spark, table_path(store, RECOVERED)):
        events = events.unionByName(spark.read.parquet(table_path(store, RECOVERED)).select(*parse.METRIC_EVENT_COLUMNS))
    fresh = metrics.window_metrics(events.distinct()).checkpoint(eager=True)
    S.upsert_metrics(spark, store, fresh, created_at_col(as_of))
    return fresh


def backfill_event_metrics(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC,
                           as_of: datetime | int | None = None, store: str | None = None) -> DataFrame:
    """Turn all landed telemetry into one-minute metrics and upsert them into
    the stored metrics table by (window_start, service).

    Rejected records are set aside in the store's quarantine table.  A replay
    of the same input gives the same table.  Returns the merged table.
    """
    target = seeded_store(spark, folder, (METRIC_HISTORY,), store, "backfill")
    merge_telemetry(spark, folder, target, topic, as_of)
    return S.read(spark, target, METRIC_HISTORY)


def recover_rejects(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC,
                    as_of: datetime | int | None = None, store: str | None = None) -> DataFrame:
    """Recover quarantined records whose time has a doubled zone and merge them
    into the stored metrics; returns the recovered events.

    The store keeps recovered events in a table of their own, so later backfills
    count them too.  The records leave the quarantine last, so a run that failed
    can be repeated.  A store without a quarantine is backfilled first."""
    target = seeded_store(spark, folder, (METRIC_HISTORY,), store, "recover")
    quarantine, kept = table_path(target, REJECTED), table_path(target, RECOVERED)
    if not S.exists(spark, quarantine):
        merge_telemetry(spark, folder, target, topic, as_of)
    rejects = S.read_rejects(spark, target)
    recovered = parse.recover_events(rejects).checkpoint()
    if recovered.isEmpty():
        return recovered
    minute = F.date_trunc("minute", "event_time").alias("minute")
    events = parse.parse_events(open_store(spark, folder).raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)
    for more in (recovered, spark.read.parquet(kept)) if S.exists(spark, kept) else (recovered,):
        events = events.unionByName(more.select(*parse.METRIC_EVENT_COLUMNS))
    touched = recovered.select("service", minute).distinct()
    fresh = metrics.window_metrics(events.distinct().select("*", minute).join(touched, ["service", "minute"], "left_semi"))
    S.upsert_metrics(spark, target, fresh.checkpoint(), created_at_col(as_of))
    recovered.write.mode("append").parquet(kept)
    S.read_rejects(spark, target).checkpoint().write.mode("overwrite").parquet(quarantine)
    return recovered


def store_minutes(spark: SparkSession, folder: str, store: str, topic: str = TELEMETRY_TOPIC) -> None:
    """Write the landed telemetry's minutes with their latency sketches to the
    store, replacing the days they lie in."""
    events = parse.parse_events(open_store(spark, folder).raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)
    minutes = sketches.minute_sketches(events).withColumn("day", F.to_date("minute"))
    (minutes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(table_path(store, MINUTES)))


def span_metrics(spark: SparkSession, folder: str, span: str = "1 hour", topic: str = TELEMETRY_TOPIC,
                 store: str | None = None) -> DataFrame:
    """Metrics of each service for spans of any length, merged from stored
    minutes.  A store without these gets them from the landed telemetry first."""
    target = store or run_folder(spark, "minutes")
    if not S.exists(spark, table_path(target, MINUTES)):
        store_minutes(spark, folder, target, topic)
    return sketches.span_metrics(spark.read.parquet(table_path(target, MINUTES)), span)
