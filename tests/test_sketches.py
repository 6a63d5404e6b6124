"""Metrics of spans merged from sketches of minutes, against the events themselves."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pulsemark.plans import ingest


def test_spans_merged_from_minutes_match_their_events(spark, sf01):
    events = ingest.parse_events(spark, sf01).select("event_time", "service", "latency_ms", "is_error").toPandas()
    found = ingest.span_metrics(spark, sf01, "30 minutes").collect()
    groups = dict(iter(events.groupby([events.event_time.dt.floor("30min"), "service"])))
    assert len(found) == len(groups)
    for r in found:
        rows = groups[r.span_start, r.service]
        latencies = np.sort(rows.latency_ms.dropna())
        assert (r.request_count, r.error_count) == (len(rows), rows.is_error.sum())
        if not len(latencies):
            assert r.avg_latency_ms is None and r.p50_latency_ms is None
            continue
        assert abs(r.avg_latency_ms - latencies.mean()) < 1e-6
        for share, value in ((0.5, r.p50_latency_ms), (0.95, r.p95_latency_ms), (0.99, r.p99_latency_ms)):
            low, high = np.searchsorted(latencies, value, "left"), np.searchsorted(latencies, value, "right")
            assert low - 1 - 0.01 * len(latencies) <= share * len(latencies) <= high + 1 + 0.01 * len(latencies)


def test_minutes_without_latencies(spark):
    from pulsemark.operators import sketches

    events = spark.createDataFrame([("2026-03-02 00:00:01", "a", None, 1)], "event_time string, service string, latency_ms int, is_error int")
    minutes = sketches.minute_sketches(events.withColumn("event_time", F.to_timestamp("event_time")))
    row = sketches.span_metrics(minutes).first()
    assert (row.request_count, row.error_count, row.avg_latency_ms, row.p99_latency_ms) == (1, 1, None, None)
