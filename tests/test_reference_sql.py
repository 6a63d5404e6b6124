"""Every query with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from pulsemark.plans import dashboard, detection, ingest, maintenance, narration
from pulsemark.reference_sql import reference_sql

from compare import assert_same_rows, duck_rows

JOBS = {
    "parse_events": ingest.parse_events, "reject_events": ingest.reject_events,
    "window_metrics": ingest.window_metrics, "hourly_service_rollup": ingest.hourly_service_rollup,
    "assign_metric_ids": ingest.assign_metric_ids, "late_event_audit": ingest.late_event_audit,
    "service_error_rate": dashboard.service_error_rate, "table_counts": maintenance.table_counts,
    "active_services": maintenance.active_services, "metrics_freshness": maintenance.metrics_freshness,
    "detector_activity": maintenance.detector_activity, "recent_metrics": dashboard.recent_metrics,
    "metrics_feed": dashboard.metrics_feed, "traffic_series": dashboard.traffic_series,
    "latency_series": dashboard.latency_series, "anomaly_feed": dashboard.anomaly_feed,
    "anomaly_timeline": dashboard.anomaly_timeline, "anomaly_table": dashboard.anomaly_table,
    "incident_feed": dashboard.incident_feed, "incident_cards": dashboard.incident_cards,
    "latest_metrics": dashboard.latest_metrics, "latest_anomalies": dashboard.latest_anomalies,
    "overview_kpis": dashboard.overview_kpis, "anomaly_counts_by_service": dashboard.anomaly_counts_by_service,
    "quality_report": maintenance.quality_report, "quality_report_literal": maintenance.quality_report_literal,
    "constraint_check": maintenance.constraint_check, "health_report": maintenance.health_report,
    "monitoring_checks": maintenance.monitoring_checks, "retain_metrics": maintenance.retain_metrics,
    "retain_summaries": maintenance.retain_summaries, "retain_anomalies": maintenance.retain_anomalies,
    "retention_cleanup": maintenance.retention_cleanup, "service_baseline": detection.service_baseline,
    "rolling_baseline": detection.rolling_baseline, "attach_sla": detection.attach_sla,
    "pending_anomalies": narration.pending_anomalies, "anomaly_context": narration.anomaly_context,
    "backfill_anomalies": detection.backfill_anomalies, "incident_backfill_from_raw": detection.incident_backfill_from_raw,
    "new_anomalies": lambda spark, folder: detection.new_anomalies(spark, folder, append=False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = JOBS[name](spark, folder)
    cols, expected = duck_rows(folder, reference_sql()[name])
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
