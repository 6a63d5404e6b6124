"""Detection jobs over the stored metrics or over metrics computed from the
landed telemetry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC, Rules
from pulsemark.functions import time as T
from pulsemark.operators import baseline, detect, metrics, parse, rules as R
from pulsemark.plans.common import micros, open_store, seeded_store, stored_table
from pulsemark.plans.ingest import backfill_event_metrics
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY


def rolling_baseline(spark: SparkSession, folder: str, rules: Rules = Rules()) -> DataFrame:
    """Every stored metric row's baseline at its window's end."""
    out = baseline.rolling_baseline(open_store(spark, folder).metric_history, rules)
    return out.select("metric_id", "window_start", "service", *baseline.BASELINE_COLUMNS)


def service_baseline(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                     rules: Rules = Rules()) -> DataFrame:
    """Per service baseline at `as_of` (default: the latest stored window_end)."""
    m = open_store(spark, folder).metric_history
    at = T.resolve_as_of(micros(as_of), m, "window_end")
    if at is None:
        return baseline.service_baseline(m.limit(0), 0, rules)
    return baseline.service_baseline(m, at, rules)


def attach_sla(spark: SparkSession, folder: str, rules: Rules = Rules()) -> DataFrame:
    """Every stored service with its SLA and latency-spike threshold."""
    st = open_store(spark, folder)
    return R.attach_sla(st.metric_history, st.sla_targets, rules)


def backfill_anomalies(spark: SparkSession, folder: str, rules: Rules = Rules()) -> DataFrame:
    """Score the whole stored metric history, each window once."""
    st = open_store(spark, folder)
    return detect.backfill_anomalies(st.metric_history, st.sla_targets, rules)


def new_anomalies(spark: SparkSession, folder: str, rules: Rules = Rules(), store: str | None = None,
                  append: bool = True) -> DataFrame:
    """Rescored history minus anomalies still open in the log; the survivors
    are appended to the store's anomaly table (resolved false)."""
    st = open_store(spark, folder)
    if not append:
        return detect.new_anomalies(st.metric_history, st.sla_targets, st.anomaly_log, rules)
    target = seeded_store(spark, folder, (ANOMALY_LOG,), store, "rescore")
    log = S.read(spark, target, ANOMALY_LOG)
    metrics_now = stored_table(spark, folder, store, METRIC_HISTORY)
    fresh = detect.new_anomalies(metrics_now, st.sla_targets, log, rules).checkpoint(eager=True)
    S.append(ANOMALY_LOG, fresh.drop("metric_id"), target)
    return fresh


def detect_anomalies(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                     rules: Rules = Rules(), topic: str = TELEMETRY_TOPIC, store: str | None = None) -> DataFrame:
    """Point-in-time detection over the metrics table after the telemetry
    backfill; new anomalies are appended to the store's anomaly table.

    `as_of` is the detector's clock; when omitted, the latest window_end of
    the merged metrics stands in for it.
    """
    target = seeded_store(spark, folder, (METRIC_HISTORY, ANOMALY_LOG), store, "detect")
    merged = backfill_event_metrics(spark, folder, topic=topic, store=target)
    at = T.resolve_as_of(micros(as_of), merged, "window_end")
    log = S.read(spark, target, ANOMALY_LOG)
    found = detect.detect_anomalies(merged, open_store(spark, folder).sla_targets, log, at or 0, rules)
    found = found.checkpoint(eager=True)
    S.append(ANOMALY_LOG, found, target)
    return found


def incident_backfill_from_raw(spark: SparkSession, folder: str, min_requests: int = 10,
                               topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """Which services had an incident, when and how severe: every one-minute
    window computed from the landed telemetry, scored against rolling
    baselines of those windows and the SLAs."""
    st = open_store(spark, folder)
    windows = metrics.assign_metric_ids(metrics.window_metrics(
        parse.parse_events(st.raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)))
    rules = Rules(min_requests=min_requests)
    return detect.backfill_anomalies(windows, st.sla_targets, rules).drop("metric_id")
