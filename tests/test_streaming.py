"""The ingest stream: watermark, late events, restart and replay."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from pulsemark.schemas import RAW_MESSAGE
from pulsemark.session import run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import LIVE_ANOMALIES, METRIC_HISTORY, STORED_TABLES
from pulsemark.streaming.correct import start_corrections

T0 = datetime(2026, 3, 2, 0, 0)


def land(spark, landing, name, times, offset0):
    rows = []
    for i, (m, s) in enumerate(times):
        et = T0 + timedelta(minutes=m, seconds=s)
        value = ('{"event_time": "%s", "service": "svc", "endpoint": "/x", "latency_ms": 10, "status_code": 200}'
                 % et.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
        rows.append((0, offset0 + i, "raw_events", et, value))
        if i == 0:
            rows.append((0, offset0 + i, "raw_events", et, value))
    df = spark.createDataFrame(rows, RAW_MESSAGE).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(landing, "_tmp_" + name))
    src = [f for f in os.listdir(os.path.join(landing, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(landing, "_tmp_" + name, src), os.path.join(landing, name + ".parquet"))


def stored(spark, store):
    return {r["window_start"]: r["request_count"] for r in S.read(spark, store, METRIC_HISTORY).collect()}


def complete(spark, store):
    S.create_missing(spark, store, STORED_TABLES)
    return store


def telemetry(minute, count, latency, errors, offset0):
    """Made-up records of one service in one minute, the first `errors` of them failed."""
    at = T0 + timedelta(minutes=minute)
    return [(0, offset0 + i, "raw_events", at, '{"event_time": "%s", "service": "svc", "endpoint": "/x", "latency_ms": %d, "status_code": %d}'
             % (at.strftime("%Y-%m-%dT%H:%M:%SZ"), latency, 500 if i < errors else 200)) for i in range(count)]


def test_late_events_withdraw_and_add_anomalies(spark):
    store = run_folder(spark, "test-corrections")
    sla = spark.createDataFrame([], "service string, sla_ms double")

    def run(checkpoint):
        start_corrections(spark, f"{store}/landing", store, f"{store}/{checkpoint}", sla, available_now=True).awaitTermination()
        return {(r.window_start, r.anomaly_type) for r in S.read(spark, store, LIVE_ANOMALIES).collect()}

    def arrive(rows):
        spark.createDataFrame(rows, RAW_MESSAGE).coalesce(1).write.mode("append").parquet(f"{store}/landing")

    arrive(telemetry(0, 12, 900, 0, 0) + telemetry(10, 10, 10, 2, 100))
    assert run("first") == {(T0, "latency_spike"), (T0 + timedelta(minutes=10), "error_surge")}
    # Far behind any watermark: the first window is no longer slow but fails more often,
    # which lifts the later window's baseline above its own error rate.
    arrive(telemetry(0, 40, 10, 8, 200))
    assert run("first") == {(T0, "error_surge")}
    assert run("first") == run("second") == {(T0, "error_surge")}
    assert stored(spark, store) == {T0: 52, T0 + timedelta(minutes=10): 10}
