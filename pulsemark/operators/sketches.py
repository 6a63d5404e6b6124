"""Metrics of any span from stored minutes.

Percentiles of minutes can't be combined, but quantile sketches can: a stored
minute keeps a sketch of its latencies beside its sums, and a span of whole
minutes merges those of its minutes.  So a report over a day reads one small
row for each service and minute instead of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.operators.metrics import PERCENTILES

#: Size of a sketch.  The rank of a percentile is off by less than half a percent of the values.
SIZE = 800
MINUTE_COLUMNS = ["minute", "service", "request_count", "error_count", "latency_count", "latency_sum", "latencies"]


def minute_sketches(events: DataFrame) -> DataFrame:
    """One row for each service and minute with events: counts, the sum of the
    latencies and their sketch.  Missing latencies are left out of these."""
    return events.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "service").agg(
        F.count("*").alias("request_count"), F.sum("is_error").cast("long").alias("error_count"),
        F.count("latency_ms").alias("latency_count"), F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("long").alias("latency_sum"),
        F.kll_sketch_agg_bigint("latency_ms", F.lit(SIZE)).alias("latencies"))


def span_metrics(minutes: DataFrame, span: str = "1 hour") -> DataFrame:
    """Metrics of each service for spans of whole minutes, such as `1 hour`.  A
    span without any latency has no mean and no percentiles."""
    merged = minutes.groupBy(F.window("minute", span).alias("span"), "service").agg(
        *[F.sum(c).alias(c) for c in MINUTE_COLUMNS[2:6]], F.kll_merge_agg_bigint("latencies", F.lit(SIZE)).alias("latencies"))
    ranks = F.array(*map(F.lit, PERCENTILES))
    found = merged.withColumn("at", F.when(F.col("latency_count") > 0, F.kll_sketch_get_quantile_bigint("latencies", ranks)))
    return found.select(
        F.col("span.start").alias("span_start"), F.col("span.end").alias("span_end"), "service", "request_count", "error_count",
        (F.col("error_count") / F.col("request_count")).alias("error_rate"),
        F.when(F.col("latency_count") > 0, F.col("latency_sum") / F.col("latency_count")).alias("avg_latency_ms"),
        *[F.col("at")[i].cast("double").alias(f"p{round(100 * p)}_latency_ms") for i, p in enumerate(PERCENTILES)])
