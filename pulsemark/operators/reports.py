"""Dashboard and report datasets over the stored tables.

Each is a filter and projection with a literal look-back bound, which the
parquet scan receives as a pushed filter.  Sorting is only done where the
order is part of the result (feeds and top-k lists); a top-k list is a
TakeOrderedAndProject, which keeps k rows per task instead of sorting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.functions import time as T
from pulsemark.functions.text import utc_text

FEED_METRIC_COLUMNS = ["id", "window_start", "window_end", "service", "request_count", "error_count",
                       "error_rate", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms"]
FEED_ANOMALY_COLUMNS = ["id", "detected_at", "window_start", "window_end", "service", "anomaly_type",
                        "severity", "metric_name", "metric_value", "baseline_value", "threshold_value",
                        "description", "resolved"]

# Display maps for severity: point weight and colour, and the card marker.
SEVERITY_WEIGHT = {"low": 10, "medium": 20, "high": 30, "critical": 40}
SEVERITY_COLOR = {"low": "blue", "medium": "yellow", "high": "orange", "critical": "red"}
SEVERITY_MARKER = {"low": "\U0001F7E2", "medium": "\U0001F7E1", "high": "\U0001F7E0", "critical": "\U0001F534"}
UNKNOWN_MARKER = "⚪"


def _lookup(mapping: dict, key):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def recent_metrics(metrics: DataFrame, as_of: int | None, span: timedelta) -> DataFrame:
    """Metric rows with window_start >= as_of - span, newest first, without p50
    and created_at; NULL services kept."""
    return (metrics.filter(T.since("window_start", as_of, span)).select(*FEED_METRIC_COLUMNS)
            .orderBy(F.col("window_start").desc()))


def anomaly_feed(anomalies: DataFrame, as_of: int | None, span: timedelta) -> DataFrame:
    """Anomalies detected since as_of - span, newest first, without resolved_at."""
    return (anomalies.filter(T.since("detected_at", as_of, span)).select(*FEED_ANOMALY_COLUMNS)
            .orderBy(F.col("detected_at").desc()))


def incident_feed(summaries: DataFrame, anomalies: DataFrame, as_of: int | None, span: timedelta) -> DataFrame:
    """Summaries written since as_of - span that point at an anomaly, with its
    severity and type, newest first."""
    s = summaries.filter(T.since("created_at", as_of, span))
    a = anomalies.select(F.col("id").alias("anomaly_id"), "severity", "anomaly_type")
    return (s.join(a, "anomaly_id", "inner")
            .select("id", "created_at", "service", "time_window_start", "time_window_end", "summary",
                    "possible_causes", "affected_metrics", "llm_model", "severity", "anomaly_type")
            .orderBy(F.col("created_at").desc()))


def traffic_series(feed: DataFrame) -> DataFrame:
    """Requests and error rate per service over time, one point per metric row."""
    return (feed.filter(F.col("service").isNotNull())
            .select(F.col("id").alias("metric_id"), "service", "window_start", "request_count", "error_rate")
            .orderBy("service", "window_start"))


def latency_series(feed: DataFrame) -> DataFrame:
    """Two series per service: '<service> - Avg' and '<service> - P95'."""
    rows = feed.filter(F.col("service").isNotNull()).select(
        F.col("id").alias("metric_id"), "service", "window_start",
        F.col("avg_latency_ms").alias("Avg"), F.col("p95_latency_ms").alias("P95"))
    long = rows.unpivot(["metric_id", "service", "window_start"], ["Avg", "P95"], "stat", "latency_ms")
    return long.select("metric_id", "stat", F.concat(F.col("service"), F.lit(" - "), F.col("stat")).alias("series"),
                       "service", "window_start", F.col("latency_ms").cast("double").alias("latency_ms"))


def anomaly_timeline(feed: DataFrame) -> DataFrame:
    """Anomalies as chart points, sized and coloured by severity."""
    sev = F.col("severity")
    return feed.select("id", "detected_at", "service", "severity", "anomaly_type", "description",
                       _lookup(SEVERITY_WEIGHT, sev).cast("int").alias("weight"),
                       _lookup(SEVERITY_COLOR, sev).alias("color"))


def anomaly_table(feed: DataFrame) -> DataFrame:
    """Six-column listing with the detection time as text to the second."""
    return feed.orderBy(F.col("detected_at").desc()).select(
        "id", utc_text("detected_at").alias("detected_at"), "service", "anomaly_type", "severity", "description", "resolved")


def incident_cards(feed: DataFrame) -> DataFrame:
    """One titled card per incident summary."""
    marker = F.coalesce(_lookup(SEVERITY_MARKER, F.col("severity")), F.lit(UNKNOWN_MARKER))
    title = F.concat(marker, F.lit(" "), F.col("service"), F.lit(" - "), F.col("anomaly_type"),
                     F.lit(" ("), utc_text("created_at", "yyyy-MM-dd HH:mm"), F.lit(")"))
    window_text = F.concat(utc_text("time_window_start"), F.lit(" to "), utc_text("time_window_end"))
    return feed.select("id", title.alias("title"), window_text.alias("window_text"),
                       F.upper("severity").alias("severity_label"), "affected_metrics", "summary",
                       "possible_causes", "llm_model")


def latest_metrics(metrics: DataFrame, n: int = 5) -> DataFrame:
    """The n newest metric rows (ties by service, NULL last, then id)."""
    return (metrics.orderBy(F.col("window_start").desc(), F.col("service").asc_nulls_last(), F.col("id").asc())
            .limit(n).select("id", "window_start", "service", "request_count", "error_rate"))


def latest_anomalies(anomalies: DataFrame, n: int = 5) -> DataFrame:
    """The n newest anomalies (ties by id)."""
    return (anomalies.orderBy(F.col("detected_at").desc(), F.col("id").asc()).limit(n)
            .select("id", "detected_at", "service", "anomaly_type", "severity"))


def overview_kpis(metrics: DataFrame, anomalies: DataFrame, as_of: int | None, span: timedelta) -> DataFrame:
    """Headline figures: total requests, mean error rate, anomalies and open anomalies.

    Both look-backs are read in one aggregate over a tagged union of the two
    tables, so the result is one row even when either side is empty.
    """
    m = metrics.filter(T.since("window_start", as_of, span)).select(
        F.lit(True).alias("_m"), "request_count", "error_rate", F.lit(None).cast("boolean").alias("resolved"))
    a = anomalies.filter(T.since("detected_at", as_of, span)).select(
        F.lit(False).alias("_m"), F.lit(None).cast("bigint").alias("request_count"),
        F.lit(None).cast("double").alias("error_rate"), "resolved")
    both = m.unionByName(a)
    is_m = F.col("_m")
    return both.agg(
        F.coalesce(F.sum(F.when(is_m, F.col("request_count"))), F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce(F.avg(F.when(is_m, F.col("error_rate"))), F.lit(0.0)).alias("avg_error_rate"),
        F.count_if(~is_m).alias("total_anomalies"),
        F.count_if(~is_m & ~F.coalesce(F.col("resolved"), F.lit(False))).alias("active_anomalies"))


def service_error_rate(metrics: DataFrame) -> DataFrame:
    """All-time unweighted mean error rate and window count per service (NULL is a group)."""
    return metrics.groupBy("service").agg(F.avg("error_rate").alias("avg_error_rate"),
                                          F.count(F.lit(1)).alias("windows"))


def anomaly_counts_by_service(anomalies: DataFrame, as_of: int | None, span: timedelta) -> DataFrame:
    """Per (service, type, severity) in the look-back: count, open count, first and last detection."""
    recent = anomalies.filter(T.since("detected_at", as_of, span))
    return recent.groupBy("service", "anomaly_type", "severity").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.count_if(~F.coalesce(F.col("resolved"), F.lit(False))).alias("open_anomalies"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"))
