"""Recovering quarantined records, and loading exports into a new store."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from pulsemark.operators import load, parse
from pulsemark.plans import detection, ingest, maintenance
from pulsemark.session import run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import METRIC_HISTORY, STORED_TABLES, Store

T = datetime(2026, 3, 2)


def test_recovered_records_count_with_all_events_of_their_window(spark, sf001, tmp_path):
    store = run_folder(spark, "test-recover")
    found = ingest.recover_rejects(spark, sf001, store=store).collect()
    raw = Store(spark, sf001).raw_messages
    # The faulty times are corrected in the text here, which these tables allow.
    fixed = str(tmp_path / "fixed")
    (raw.withColumn("value", F.regexp_replace("value", r'([+-]\d{2}:\d{2})Z"', '$1"')).write.parquet(f"{fixed}/raw_messages.parquet"))
    accepted = {tuple(r) for r in ingest.parse_events(spark, sf001).collect()}
    assert found and {tuple(r) for r in found} == {tuple(r) for r in ingest.parse_events(spark, fixed).collect()} - accepted
    measures = ["window_start", "service", "request_count", "error_count", "avg_latency_ms", "p95_latency_ms"]
    stored = S.read(spark, store, METRIC_HISTORY).select(measures)
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in ingest.window_metrics(spark, fixed).select(measures).collect()}
    left = spark.read.parquet(f"{store}/rejected_messages.parquet").count()
    assert ingest.recover_rejects(spark, sf001, store=store).count() == 0
    assert spark.read.parquet(f"{store}/rejected_messages.parquet").count() == left > 0


def test_recovered_events_stay_recovered(spark, sf001):
    store = run_folder(spark, "test-recovered")
    ingest.recover_rejects(spark, sf001, store=store)
    state = lambda: (S.read(spark, store, METRIC_HISTORY).agg(F.sum("request_count")).first()[0], S.read_rejects(spark, store).count())
    before = state()
    ingest.backfill_event_metrics(spark, sf001, store=store)
    detection.detect_anomalies(spark, sf001, store=store)
    assert state() == before and ingest.recover_rejects(spark, sf001, store=store).isEmpty()


def test_only_a_doubled_zone_is_repaired(spark):
    times = ["2026-03-02T01:00:00+01:00Z", "2026-03-02T01:00:00ZZ", "2026-03-02T01:00:00+01:00ZZ", "2026-13-02T01:00:00+01:00Z"]
    rows = [(0, i, T, json.dumps({"event_time": t, "service": "a"}), "bad_time") for i, t in enumerate(times)]
    rejects = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, broker_time timestamp, value string, reason string")
    assert [(r.kafka_offset, r.event_time) for r in parse.recover_events(rejects).collect()] == [(0, T)]


def test_metrics_of_one_key_are_merged(spark):
    schema = S.SCHEMAS[METRIC_HISTORY]
    later = T.replace(hour=1)
    row = lambda i, created, service="a", count=1: (i, T, T, service, count, 0, 0.0, 1.0 * i, None, None, None, created)
    rows = spark.createDataFrame([row(3, T), row(2, T), row(1, later), row(4, later), row(5, T, None), row(6, T, "a "),
                                  row(7, T, "a", None)], schema)
    got = {r.id: (r.outcome, r.avg_latency_ms, r.created_at) for r in load.check_metrics(rows).collect()}
    assert got[2] == ("loaded", 4.0, T) and got[6] == ("loaded", 6.0, T)
    assert {i: got[i][0] for i in (1, 3, 4, 5, 7)} == {1: "merged", 3: "merged", 4: "merged", 5: "missing_value", 7: "missing_value"}


def test_a_loaded_store_meets_its_constraints_and_loads_once(spark, sf001):
    store = run_folder(spark, "test-load")
    outcomes = maintenance.initialize_store(spark, sf001, store=store)
    assert outcomes.count() == sum(Store(spark, sf001).table(n).count() for n in STORED_TABLES)
    assert {r.violations for r in maintenance.constraint_check(spark, store).collect()} == {0}
    sizes = lambda: [spark.read.parquet(f"{store}/{n}.parquet").count() for n in (*STORED_TABLES, "refused_rows")]
    first = sizes()
    assert sum(first) == outcomes.filter("outcome != 'merged'").count()
    maintenance.initialize_store(spark, sf001, store=store)
    assert sizes() == first
