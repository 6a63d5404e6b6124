"""The latency model on a small history, and its forecasts against fixed ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pulsemark.operators import forecast
from pulsemark.plans import forecast as jobs
from pulsemark.session import run_folder
from pulsemark.sources.tables import table_path

NOON = datetime(2026, 3, 2, 12)
HISTORY = "service string, window_start timestamp, avg_latency_ms double"
SLA = "service string, sla_ms double"


def forecasts(spark, history, windows, sla=()):
    model = forecast.train(spark.createDataFrame(history, HISTORY))
    rows = forecast.forecast(spark.createDataFrame(windows, HISTORY), model, spark.createDataFrame(list(sla), SLA)).collect()
    return {(r.service, r.avg_latency_ms): (r.expected_latency_ms, r.forecast_anomaly) for r in rows}


def test_forecasts_follow_the_median_and_the_hour(spark):
    steady = [("steady", NOON + timedelta(minutes=i), 100.0 + i % 3) for i in range(60)]
    nightly = [("nightly", NOON + timedelta(hours=12 * (i % 2), minutes=i // 2), 100.0 + 200 * (i % 2)) for i in range(120)]
    odd = [("steady", NOON, 1e9), ("steady", NOON, float("nan")), ("steady", NOON, None), (None, NOON, 5.0)]
    found = forecasts(spark, steady + nightly + odd, [
        ("steady", NOON, 101.0), ("steady", NOON, 400.0), ("steady", NOON, None), ("nightly", NOON + timedelta(hours=12), 290.0),
        ("new", NOON, 100.0)])
    assert len(found) == 4
    assert found["steady", 101.0] == (101.0, False)
    assert found["steady", 400.0] == (101.0, True)
    assert 200 < found["nightly", 290.0][0] < 300 and not found["nightly", 290.0][1]
    assert found["new", 100.0][0] is not None


def test_without_history_the_sla_is_expected(spark):
    found = forecasts(spark, [], [("a", NOON, 70.0), ("b", NOON, 10_000.0)], [("a", 80.0)])
    assert found == {("a", 70.0): (80.0, False), ("b", 10_000.0): (200.0, True)}


def test_the_model_is_saved_and_agreement_counts_every_window(spark, sf001):
    store = run_folder(spark, "test-forecast")
    scored = jobs.forecast_latency(spark, sf001, store=store)
    assert scored.filter("expected_latency_ms is null or (forecast_anomaly and avg_latency_ms <= expected_latency_ms)").isEmpty()
    assert jobs.latency_model(spark, store).count() == jobs.train_latency_model(spark, sf001, store).count() > 0
    told = spark.read.parquet(table_path(store, jobs.AGREEMENT)).groupBy().sum("windows").first()[0]
    assert told == scored.count() > 0
