"""Bringing one store up to date after an outage, from telemetry to summaries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC, NarrationSettings, Rules
from pulsemark.operators import detect
from pulsemark.operators import narrate as N
from pulsemark.plans.common import created_at_col, open_store, seeded_store
from pulsemark.plans.ingest import merge_telemetry
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY, STORED_TABLES, SUMMARY_LOG


def catch_up_store(spark: SparkSession, folder: str, backend=None, as_of: datetime | int | None = None, rules: Rules = Rules(),
                   settings: NarrationSettings = NarrationSettings(), topic: str = TELEMETRY_TOPIC,
                   store: str | None = None) -> DataFrame:
    """Merge all landed telemetry into the store's metrics, append the anomalies
    in its windows that aren't open yet, and narrate every anomaly without a
    summary, whatever its age.  Returns a row for each anomaly taken up.

    Each stage reads what the one before has stored, so a run that failed can
    be repeated: what is done already is not done again.  An anomaly without a
    usable reply stays pending and has no summary."""
    target = seeded_store(spark, folder, STORED_TABLES, store, "catch-up")
    st = open_store(spark, folder)
    windows = merge_telemetry(spark, folder, target, topic, as_of).select("window_start", "service")
    metrics, log = S.read(spark, target, METRIC_HISTORY), S.read(spark, target, ANOMALY_LOG)
    found = detect.new_anomalies(metrics, st.sla_targets, log, rules).join(windows, ["window_start", "service"], "left_semi")
    found = found.select(*detect.ANOMALY_OUTPUT).checkpoint()
    S.append(ANOMALY_LOG, found, target)

    anomalies, summaries = S.read(spark, target, ANOMALY_LOG), S.read(spark, target, SUMMARY_LOG)
    pending = N.anomaly_context(N.pending_anomalies(anomalies, summaries, None, None, None), metrics).checkpoint()
    written = N.narrate_anomalies(anomalies, summaries, metrics, backend or N.RecordedReplies(st.model_replies), None,
                                  created_at_col(as_of), replace(settings, look_back=None, limit=None)).checkpoint()
    S.append(SUMMARY_LOG, written, target)
    new = found.select(F.col("id").alias("anomaly_id"), F.lit(True).alias("is_new")).distinct()
    return pending.join(new, "anomaly_id", "left").join(written.select("anomaly_id", "summary"), "anomaly_id", "left").select(
        "anomaly_id", F.coalesce("is_new", F.lit(False)).alias("is_new"), "window_start", "service", "anomaly_type", "severity",
        "request_count", "summary")
