"""Dashboard and report datasets.  Look-backs are in hours (the dashboard
offers 1, 3, 6, 12 or 24; default 3) and are measured back from `as_of`,
by default the latest stored instant of the table read."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsemark.config import DASHBOARD_HOURS
from pulsemark.functions import time as T
from pulsemark.operators import reports as R
from pulsemark.plans.common import micros, open_store


def _at(as_of, df, column):
    return T.resolve_as_of(micros(as_of), df, column)


def recent_metrics(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                   minutes: float = 5) -> DataFrame:
    """Metric rows of the last `minutes`, newest first."""
    m = open_store(spark, folder).metric_history
    return R.recent_metrics(m, _at(as_of, m, "window_end"), timedelta(minutes=minutes))


def metrics_feed(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                 hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Metric rows of the look-back, newest first."""
    m = open_store(spark, folder).metric_history
    return R.recent_metrics(m, _at(as_of, m, "window_end"), timedelta(hours=hours))


def anomaly_feed(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                 hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Anomalies of the look-back, newest first."""
    a = open_store(spark, folder).anomaly_log
    return R.anomaly_feed(a, _at(as_of, a, "detected_at"), timedelta(hours=hours))


def incident_feed(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                  hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Incident summaries of the look-back with their anomaly's severity and type."""
    st = open_store(spark, folder)
    s = st.summary_log
    return R.incident_feed(s, st.anomaly_log, _at(as_of, s, "created_at"), timedelta(hours=hours))


def traffic_series(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                   hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Requests and error rate per service over the look-back."""
    return R.traffic_series(metrics_feed(spark, folder, as_of, hours))


def latency_series(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                   hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Mean and p95 latency series per service over the look-back."""
    return R.latency_series(metrics_feed(spark, folder, as_of, hours))


def anomaly_timeline(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                     hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Anomalies of the look-back as chart points."""
    return R.anomaly_timeline(anomaly_feed(spark, folder, as_of, hours))


def anomaly_table(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                  hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Anomalies of the look-back as a six-column listing."""
    return R.anomaly_table(anomaly_feed(spark, folder, as_of, hours))


def incident_cards(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                   hours: float = DASHBOARD_HOURS) -> DataFrame:
    """One card per incident summary of the look-back."""
    return R.incident_cards(incident_feed(spark, folder, as_of, hours))


def latest_metrics(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n newest metric rows."""
    return R.latest_metrics(open_store(spark, folder).metric_history, n)


def latest_anomalies(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n newest anomalies."""
    return R.latest_anomalies(open_store(spark, folder).anomaly_log, n)


def overview_kpis(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                  hours: float = DASHBOARD_HOURS) -> DataFrame:
    """Headline figures over the look-back (as_of: latest metric window_end)."""
    st = open_store(spark, folder)
    m = st.metric_history
    return R.overview_kpis(m, st.anomaly_log, _at(as_of, m, "window_end"), timedelta(hours=hours))


def service_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """All-time mean error rate per service."""
    return R.service_error_rate(open_store(spark, folder).metric_history)


def anomaly_counts_by_service(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                              hours: float = 24) -> DataFrame:
    """Anomaly counts per service, type and severity over the look-back."""
    a = open_store(spark, folder).anomaly_log
    return R.anomaly_counts_by_service(a, _at(as_of, a, "detected_at"), timedelta(hours=hours))
