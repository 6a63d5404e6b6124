"""Quality counts, retention and table statistics at their boundaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pulsemark.functions import time as T
from pulsemark.operators import quality as Q
from pulsemark.operators import retention as R
from pulsemark.operators.stats import column_stats

NOW = datetime(2026, 3, 2, 12, 0)
MSCHEMA = ("id bigint, window_start timestamp, window_end timestamp, service string, request_count bigint, "
           "error_count bigint, error_rate double, avg_latency_ms double")


def metrics(spark, rows):
    return spark.createDataFrame(rows, MSCHEMA)


def row(i, ago=timedelta(minutes=10), service="s", rc=10, ec=0, er=0.0, lat=100.0):
    ws = NOW - ago
    return (i, ws, ws + timedelta(minutes=1), service, rc, ec, er, lat)


def counts(df):
    r = df.first()
    return r["null_count"], r["negative_count"], r["outlier_count"]


def test_quality_counts(spark):
    at = T.to_micros(NOW)
    assert counts(Q.quality_report(metrics(spark, [row(1)]), at)) == (0, 0, 0)
    assert counts(Q.quality_report_literal(metrics(spark, [row(1)]), at)) == (1, 1, 1)
    rows = [row(1, lat=30000.0), row(2, lat=30000.1), row(3, er=1.0), row(4, er=1.01), row(5, ec=-1),
            row(6, service=None), row(7, rc=None, lat=None), row(8, ago=timedelta(hours=2), lat=99999.0)]
    assert counts(Q.quality_report(metrics(spark, rows), at)) == (2, 1, 2)
    assert counts(Q.quality_report(metrics(spark, rows), at, look_back=None)) == (2, 1, 3)
    assert counts(Q.quality_report_literal(metrics(spark, rows), at)) == (7, 7, 8)
    empty = metrics(spark, [])
    assert counts(Q.quality_report(empty, at)) == (0, 0, 0)


def test_empty_health(spark):
    empty = metrics(spark, [])
    a = spark.createDataFrame([], "id bigint, detected_at timestamp")
    s = spark.createDataFrame([], "id bigint")
    r = Q.monitoring_checks(empty.withColumn("p", empty.id), a, s, None).first()
    assert (r["metrics_fresh"], r["recent_metric_rows"], r["metrics_count"], r["active_services"]) == (False, 0, 0, [])


def test_retention_bounds(spark):
    at = T.to_micros(NOW)
    week = timedelta(days=7)
    m = metrics(spark, [row(1, ago=week), row(2, ago=week + timedelta(microseconds=1))])
    assert [r["id"] for r in R.retain_metrics(m, at).collect()] == [1]
    aschema = "id bigint, detected_at timestamp, resolved boolean, resolved_at timestamp"
    old = NOW - timedelta(days=30)
    a = spark.createDataFrame([(1, old, False, None), (2, old, True, None), (3, old, True, NOW - timedelta(days=8)),
                               (4, old, True, NOW - timedelta(days=8)), (5, old, None, NOW - timedelta(days=8))], aschema)
    s = spark.createDataFrame([(9, NOW, 4), (8, NOW - timedelta(days=9), 3)], "id bigint, created_at timestamp, anomaly_id bigint")
    kept = R.retain_anomalies(a, R.retain_summaries(s, at), at)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 4, 5]


def test_column_stats_exact(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (3, "A ")], "x bigint, y string")
    got = {r["column_name"]: (r["row_count"], r["null_count"], r["distinct_count"]) for r in column_stats(df, "t").collect()}
    assert got == {"x": (4, 0, 3), "y": (4, 1, 2)}
