"""Incident jobs: alerts, their root causes, and closing what has recovered."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC, Rules
from pulsemark.operators import detect, incidents, metrics, parse
from pulsemark.plans.common import open_store, seeded_store
from pulsemark.plans.ingest import backfill_event_metrics
from pulsemark.session import checkpoint_dir
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY


def _grouped(events: DataFrame, sla_targets: DataFrame, gap: timedelta, rules: Rules) -> DataFrame:
    # Scored and summed from the same windows, so these are written once.
    windows = metrics.assign_metric_ids(metrics.window_metrics(events)).checkpoint()
    return incidents.group_incidents(detect.backfill_anomalies(windows, sla_targets, rules), windows, gap)


def group_incidents(spark: SparkSession, folder: str, gap: timedelta = incidents.GAP, topic: str = TELEMETRY_TOPIC,
                    rules: Rules = Rules()) -> DataFrame:
    """One alert per incident in the landed telemetry, with its extent, peak
    severity and traffic."""
    st = open_store(spark, folder)
    checkpoint_dir(spark)
    events = parse.parse_events(st.raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)
    return _grouped(events, st.sla_targets, gap, rules)


def explain_incidents(spark: SparkSession, folder: str, gap: timedelta = incidents.GAP, topic: str = TELEMETRY_TOPIC,
                      rules: Rules = Rules()) -> DataFrame:
    """Which endpoints failed or slowed down in each incident, compared with
    the hour before it."""
    st = open_store(spark, folder)
    checkpoint_dir(spark)
    events = parse.parse_events(st.raw_messages, topic, columns=[*parse.METRIC_EVENT_COLUMNS, "endpoint"]).checkpoint()
    return incidents.explain_incidents(_grouped(events, st.sla_targets, gap, rules), events, st.sla_targets, rules)


def resolve_anomalies(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC, store: str | None = None) -> DataFrame:
    """Close the open anomalies whose service has recovered, after merging the
    landed telemetry into the metrics; returns those closed."""
    target = seeded_store(spark, folder, (METRIC_HISTORY, ANOMALY_LOG), store, "resolve")
    merged = backfill_event_metrics(spark, folder, topic=topic, store=target)
    log = S.read(spark, target, ANOMALY_LOG)
    closed = incidents.recovered_anomalies(log, merged).checkpoint()
    ends = closed.groupBy("id").agg(F.min("resolved_at").alias("_end"))
    hit = ~F.coalesce("resolved", F.lit(False)) & F.col("_end").isNotNull()
    updated = log.join(ends, "id", "left").withColumns({
        "resolved_at": F.when(hit, F.col("_end")).otherwise(F.col("resolved_at")),
        "resolved": F.when(hit, F.lit(True)).otherwise(F.col("resolved"))})
    S.rewrite_days(spark, target, ANOMALY_LOG, updated, S.days_of(ANOMALY_LOG, log.join(ends, "id", "left_semi")))
    return closed
