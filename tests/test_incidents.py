"""Incidents and recoveries against plain versions over small tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from pulsemark.plans import incidents as jobs
from pulsemark.session import run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY, STORED_TABLES, Store

NOON = datetime(2026, 3, 2, 12)
at = lambda minute: NOON + timedelta(minutes=minute)


def test_recovered_anomalies_are_closed_once(spark, sf001):
    target = run_folder(spark, "test-resolve")
    for name in STORED_TABLES:
        S.create(name, Store(spark, sf001).table(name), target)
    before = {r.id: r for r in S.read(spark, target, ANOMALY_LOG).collect()}
    closed = {r.id: r.resolved_at for r in jobs.resolve_anomalies(spark, sf001, store=target).collect()}
    stored = S.read(spark, target, METRIC_HISTORY).collect()
    expected = {}
    for a in before.values():
        back = [(m.window_start, m.window_end) for m in stored
                if m.service == a.service and m.window_start >= a.detected_at and (m.request_count or 0) >= 10
                and m[a.metric_name] is not None and a.threshold_value is not None and m[a.metric_name] <= a.threshold_value]
        if not a.resolved and back:
            expected[a.id] = min(back)[1]
    assert closed == expected and closed
    after = {r.id: r for r in S.read(spark, target, ANOMALY_LOG).collect()}
    assert after.keys() == before.keys()
    assert all(after[i].resolved and after[i].resolved_at == closed[i] if i in closed else after[i] == before[i] for i in before)
    assert jobs.resolve_anomalies(spark, sf001, store=target).count() == 0
