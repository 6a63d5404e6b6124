"""Jobs that follow each other on one store."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsemark.plans import catch_up, detection, ingest, narration
from pulsemark.session import run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, STORED_TABLES, SUMMARY_LOG, Store


def seeded(spark, folder):
    store = run_folder(spark, "test-catch-up")
    for name in STORED_TABLES:
        S.create(name, Store(spark, folder).table(name), store)
    return store


class OneReply:
    """A made-up model that says the same about every anomaly."""

    def respond(self, prompts):
        return prompts.withColumns({"llm_model": F.lit("made-up"), "reply": F.lit("Summary: slow.\nPossible causes: load.")})


def test_catching_up_once_is_enough(spark, sf001):
    store = seeded(spark, sf001)
    old = {r.id for r in Store(spark, sf001).anomaly_log.collect()}
    first = catch_up.catch_up_store(spark, sf001, store=store).collect()
    added = {r.id for r in S.read(spark, store, ANOMALY_LOG).collect()} - old
    assert added == {r.anomaly_id for r in first if r.is_new} and added
    assert any(r.summary for r in first) and all(r.summary is None for r in first if r.is_new)
    expected = ingest.backfill_event_metrics(spark, sf001).select("window_start", "service", "request_count").collect()
    counts = {(r.window_start, r.service): r.request_count for r in expected}
    assert all(r.request_count == counts[r.window_start, r.service] for r in first if r.is_new)
    sizes = [S.read(spark, store, name).count() for name in STORED_TABLES]
    second = catch_up.catch_up_store(spark, sf001, store=store).collect()
    assert sizes == [S.read(spark, store, name).count() for name in STORED_TABLES]
    assert {r.anomaly_id for r in second} == {r.anomaly_id for r in first if not r.summary} and not any(r.is_new for r in second)


def test_a_new_anomaly_gets_its_summary_from_the_same_store(spark, sf001):
    store = seeded(spark, sf001)
    ingest.backfill_event_metrics(spark, sf001, store=store)
    found = {r.id for r in detection.new_anomalies(spark, sf001, store=store).collect()}
    latest = S.read(spark, store, ANOMALY_LOG).agg(F.max("detected_at")).first()[0]
    told = {r.anomaly_id for r in narration.narrate_anomalies(spark, sf001, backend=OneReply(), as_of=latest, store=store).collect()}
    assert told & found and told <= {r.anomaly_id for r in S.read(spark, store, SUMMARY_LOG).collect()}
