"""Jobs that write to a store can be run again, on new and on emptied stores."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pulsemark.plans import detection, ingest, maintenance, narration
from pulsemark.session import run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY, STORED_TABLES, SUMMARY_LOG, Store


@pytest.fixture
def store(spark, sf001):
    target = run_folder(spark, "test-store")
    for name in STORED_TABLES:
        S.create(name, Store(spark, sf001).table(name), target)
    return target


def ids(spark, store, name):
    rows = S.read(spark, store, name)
    return rows.count(), rows.select("id").distinct().count()


def test_rescoring_twice_adds_nothing_and_recurring_anomalies_get_new_ids(spark, sf001, store):
    assert detection.new_anomalies(spark, sf001, store=store).count() > 0
    once = ids(spark, store, ANOMALY_LOG)
    assert once[0] == once[1]
    detection.new_anomalies(spark, sf001, store=store)
    assert ids(spark, store, ANOMALY_LOG) == once
    closed = S.read(spark, store, ANOMALY_LOG).withColumn("resolved", F.lit(True))
    S.rewrite_days(spark, store, ANOMALY_LOG, closed, S.days_of(ANOMALY_LOG, closed))
    assert detection.new_anomalies(spark, sf001, store=store).count() > 0
    again = ids(spark, store, ANOMALY_LOG)
    assert again[0] == again[1] > once[0]


def test_narrating_twice_adds_nothing(spark, sf001, store):
    narration.narrate_anomalies(spark, sf001, store=store)
    once = ids(spark, store, SUMMARY_LOG)
    narration.narrate_anomalies(spark, sf001, store=store)
    assert ids(spark, store, SUMMARY_LOG) == once


def test_jobs_create_missing_tables(spark, sf001):
    target = run_folder(spark, "test-new")
    assert ingest.backfill_event_metrics(spark, sf001, store=target).count() > 0


def test_retention_can_empty_every_table(spark, store):
    far = datetime(2030, 1, 1)
    closed = S.read(spark, store, ANOMALY_LOG).withColumn("resolved", F.lit(True)).withColumn("resolved_at", F.col("detected_at"))
    S.rewrite_days(spark, store, ANOMALY_LOG, closed, S.days_of(ANOMALY_LOG, closed))
    first = {r.table_name: r.rows_after for r in maintenance.retention_cleanup(spark, store, as_of=far, store=store).collect()}
    assert set(first.values()) == {0}
    second = maintenance.retention_cleanup(spark, store, as_of=far, store=store).collect()
    assert all(r.rows_before == r.rows_deleted == 0 for r in second)
    assert maintenance.data_quality_run(spark, store, as_of=far, store=store).first().metrics_deleted == 0


def test_retaining_metrics_removes_rows_from_the_store(spark, store):
    latest = S.read(spark, store, METRIC_HISTORY).agg(F.max("window_end")).first()[0]
    kept = maintenance.retain_metrics(spark, store, as_of=latest, keep=timedelta(hours=2), store=store).count()
    assert 0 < kept == S.read(spark, store, METRIC_HISTORY).count()
