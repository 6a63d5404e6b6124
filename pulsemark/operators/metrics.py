"""Windowed service metrics from events.

One function serves batch backfills and the ingest stream: a tumbling
event-time window grouped with the exact service string.  Every measure is a
built-in aggregate with a map-side partial step, so a hot service or minute
is combined per input partition before the shuffle and never lands in one
task as raw rows.  The three latency percentiles come from one
percentile_approx call over an array of percentages, which shares a single
sketch per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.functions.ids import metric_id

PERCENTILES = (0.5, 0.95, 0.99)

MEASURES = ["request_count", "error_count", "error_rate", "avg_latency_ms",
            "p50_latency_ms", "p95_latency_ms", "p99_latency_ms"]

WINDOW_COLUMNS = ["window_start", "window_end", "service"] + MEASURES


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.sum(F.col("is_error")).cast("bigint").alias("error_count"),
        F.avg(F.col("latency_ms")).alias("avg_latency_ms"),
        F.percentile_approx(F.col("latency_ms"), list(PERCENTILES)).alias("_pct"),
    ]


def _shape(grouped: DataFrame, start: str, end: str) -> DataFrame:
    pct = F.col("_pct")
    return grouped.select(
        F.col("window.start").alias(start), F.col("window.end").alias(end), "service",
        "request_count", "error_count",
        (F.col("error_count") / F.col("request_count")).alias("error_rate"),
        "avg_latency_ms",
        pct[0].cast("double").alias("p50_latency_ms"),
        pct[1].cast("double").alias("p95_latency_ms"),
        pct[2].cast("double").alias("p99_latency_ms"),
    )


def window_metrics(events: DataFrame, window: str = "1 minute", zero_as_null: bool = False) -> DataFrame:
    """Per (window_start, service): request and error counts, error rate,
    mean latency and approximate p50/p95/p99.

    Windows are `[start, start + window)` aligned to the epoch in UTC.  Works
    on batch and streaming DataFrames; a stream must carry a watermark on
    event_time for its state to be evicted.  With `zero_as_null`, a percentile
    of 0 is given as NULL.
    """
    grouped = events.groupBy(F.window("event_time", window).alias("window"), "service").agg(*_measures())
    shaped = _shape(grouped, "window_start", "window_end")
    if not zero_as_null:
        return shaped
    return shaped.withColumns({c: F.nullif(F.col(c), F.lit(0.0)) for c in MEASURES if c.startswith("p")})


def window_metrics_keyed(events: DataFrame) -> DataFrame:
    """Window metrics of events that already carry window_start and window_end.

    Used by the ingest stream, whose watermark sits on window_end; grouping by
    the watermarked column lets the state store evict finished windows."""
    grouped = events.groupBy("window_end", "window_start", "service").agg(*_measures())
    pct = F.col("_pct")
    return grouped.select(
        "window_start", "window_end", "service", "request_count", "error_count",
        (F.col("error_count") / F.col("request_count")).alias("error_rate"), "avg_latency_ms",
        pct[0].cast("double").alias("p50_latency_ms"), pct[1].cast("double").alias("p95_latency_ms"),
        pct[2].cast("double").alias("p99_latency_ms"))


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Hourly traffic, errors and latency per service, computed from events.

    Percentiles of minutes cannot be combined into percentiles of hours, so
    this aggregates the events again with hour windows; the error rate is
    weighted by traffic.
    """
    grouped = events.groupBy(F.window("event_time", "1 hour").alias("window"), "service").agg(*_measures())
    return _shape(grouped, "hour_start", "hour_end")


def assign_metric_ids(metrics: DataFrame) -> DataFrame:
    """Add the stable id of each window, a pure function of (service, window_start)."""
    return metrics.withColumn("id", metric_id("service", "window_start"))
