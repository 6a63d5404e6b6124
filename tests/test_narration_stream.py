"""The narration stream, and the backend that calls a model."""

from __future__ import annotations

import io
import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pulsemark.functions.time import to_micros
from pulsemark.plans import maintenance
from pulsemark.schemas import ANOMALY
from pulsemark.session import run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, NEW_ANOMALIES, STORED_TABLES, SUMMARY_LOG
from pulsemark.streaming.narrate import start_narration

T0 = datetime(2026, 3, 2, 0, 0)


class Recorder:
    """A made-up model that notes which anomalies it is asked about, and has no answer for the ninth."""

    def __init__(self):
        self.asked = []

    def respond(self, prompts):
        self.asked += sorted(r.anomaly_id for r in prompts.select("anomaly_id").collect())
        reply = F.when(F.col("anomaly_id") != 9, "Summary: slow.\nPossible causes: load.")
        return prompts.withColumns({"llm_model": F.lit("made-up"), "reply": reply})


def anomalies(spark, *ids):
    rows = []
    for i in ids:
        at = T0 + timedelta(days=i)
        rows.append((i, at, at, at + timedelta(minutes=1), "svc", "latency_spike", "high", "avg_latency_ms", 900.0, 10.0, 20.0, "slow", False, None))
    return spark.createDataFrame(rows, ANOMALY)


def test_each_appended_anomaly_is_narrated_once(spark):
    store, model = run_folder(spark, "test-narration"), Recorder()

    def run():
        start_narration(spark, store, f"{store}/ckpt", model, available_now=True).awaitTermination()
        asked, model.asked = model.asked, []
        return asked, sorted(r.anomaly_id for r in S.read(spark, store, SUMMARY_LOG).collect())

    S.create(ANOMALY_LOG, anomalies(spark, 1, 2), store)
    assert run() == ([1, 2], [1, 2])
    # A run that stopped after the feed and was repeated.
    S.append(NEW_ANOMALIES, anomalies(spark, 3), store)
    S.append(ANOMALY_LOG, anomalies(spark, 3, 9), store)
    assert run() == ([3, 9], [1, 2, 3])
    S.append(NEW_ANOMALIES, anomalies(spark, 3), store)
    assert run() == ([], [1, 2, 3])
    # Resolved anomalies and expired rows replace files of the tables, not what the stream reads.
    closed = S.read(spark, store, ANOMALY_LOG).withColumn("resolved", F.lit(True)).withColumn("resolved_at", F.col("detected_at"))
    S.rewrite_days(spark, store, ANOMALY_LOG, closed, S.days_of(ANOMALY_LOG, closed))
    assert run() == ([], [1, 2, 3])
    S.create_missing(spark, store, STORED_TABLES)
    maintenance.expire(spark, store, to_micros(T0 + timedelta(days=9)), timedelta(days=7))
    assert {r.id for r in S.read(spark, store, NEW_ANOMALIES).collect()} == {2, 3, 9}
    assert run()[0] == []
    S.append(ANOMALY_LOG, anomalies(spark, 10), store)
    assert run()[0] == [10]
