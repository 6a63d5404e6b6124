"""Service-level jobs over the landed telemetry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC, Rules
from pulsemark.operators import detect, incidents, metrics, parse, service_levels
from pulsemark.plans.common import open_store
from pulsemark.session import checkpoint_dir


def sla_report(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC, rules: Rules = Rules()) -> DataFrame:
    """What share of its requests each service served well on each day, and how
    many bad ones no incident covers."""
    st = open_store(spark, folder)
    checkpoint_dir(spark)
    events = parse.parse_events(st.raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS).checkpoint()
    windows = metrics.assign_metric_ids(metrics.window_metrics(events)).checkpoint()
    found = incidents.group_incidents(detect.backfill_anomalies(windows, st.sla_targets, rules), windows)
    return service_levels.sla_report(events, st.sla_targets, found, rules)


def find_silent_services(spark: SparkSession, folder: str, longest: timedelta = service_levels.SILENCE,
                         topic: str = TELEMETRY_TOPIC) -> DataFrame:
    """When services stopped sending telemetry, which no rule on their metrics
    can tell.  Time ends with the latest event that didn't come from the future."""
    raw = open_store(spark, folder).raw_messages
    checkpoint_dir(spark)
    events = parse.parse_events(raw, topic, keep_broker_time=True, columns=[
        "kafka_partition", "kafka_offset", "event_time", "service"]).checkpoint()
    end = events.filter("event_time <= broker_time").agg(F.max("event_time")).first()[0]
    return service_levels.find_silences(events, end, longest)


def tune_thresholds(spark: SparkSession, folder: str, multipliers: Sequence[float] = service_levels.MULTIPLIERS,
                    gap: timedelta = incidents.GAP, topic: str = TELEMETRY_TOPIC, rules: Rules = Rules()) -> DataFrame:
    """How many anomalies and alerts other multipliers would have raised."""
    st = open_store(spark, folder)
    checkpoint_dir(spark)
    events = parse.parse_events(st.raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS)
    windows = metrics.assign_metric_ids(metrics.window_metrics(events))
    return service_levels.tune_thresholds(windows, st.sla_targets, multipliers, gap, rules)
