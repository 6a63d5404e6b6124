"""Physical-plan checks: no Python on the executors outside the model
backend, time filters reach the parquet scan, the SLA join is size-checked,
and aggregates combine map-side before the shuffle."""

from __future__ import annotations

from pulsemark.plans import dashboard, detection, ingest, maintenance, narration


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_nodes(spark, sf01):
    for df in (ingest.window_metrics(spark, sf01), ingest.late_event_audit(spark, sf01),
               detection.backfill_anomalies(spark, sf01), narration.parse_narratives(spark, sf01),
               narration.build_prompts(spark, sf01), maintenance.monitoring_checks(spark, sf01)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_time_filter_pushed_to_scan(spark, sf01):
    p = plan(dashboard.metrics_feed(spark, sf01))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(window_start" in scan
    assert "p50_latency_ms" not in scan and "created_at" not in scan


def test_partial_aggregation_before_shuffle(spark, sf01):
    p = plan(ingest.window_metrics(spark, sf01))
    assert "partial_percentile_approx" in p and "partial_count" in p
    lines = p.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_percentile_approx" in line][0]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(window" in line][0]
    assert exchange < partial
    assert "endpoint" not in p.split("Exchange hashpartitioning(window")[1].split("Exchange")[1][:400]


def test_sla_join_is_broadcast_by_size(spark, sf01):
    assert "BroadcastHashJoin" in plan(detection.backfill_anomalies(spark, sf01))
