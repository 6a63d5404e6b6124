"""Narration jobs: queue, context, prompts, model replies and summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import NarrationSettings
from pulsemark.functions import time as T
from pulsemark.operators import narrate as N
from pulsemark.plans.common import created_at_col, micros, open_store, seeded_store, stored_table
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, METRIC_HISTORY, SUMMARY_LOG

_UNSET = object()


def _as_of(st, as_of):
    return T.resolve_as_of(micros(as_of), st.anomaly_log, "detected_at")


def pending_anomalies(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                      look_back: timedelta | None = timedelta(minutes=10), limit: int | None = 5) -> DataFrame:
    """The narration queue (default as_of: the latest detection)."""
    st = open_store(spark, folder)
    return N.pending_anomalies(st.anomaly_log, st.summary_log, _as_of(st, as_of), look_back, limit)


def anomaly_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored anomaly with its window's metrics."""
    st = open_store(spark, folder)
    ctx = N.anomaly_context(st.anomaly_log, st.metric_history)
    return ctx.select("anomaly_id", "service", "window_start", "matched", *N.CONTEXT_MEASURES)


def build_prompts(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                  look_back: timedelta | None = timedelta(minutes=10), limit: int | None = 5) -> DataFrame:
    """Prompts for the pending anomalies."""
    st = open_store(spark, folder)
    pending = N.pending_anomalies(st.anomaly_log, st.summary_log, _as_of(st, as_of), look_back, limit)
    return N.build_prompts(N.anomaly_context(pending, st.metric_history))


def parse_narratives(spark: SparkSession, folder: str, settings: NarrationSettings = NarrationSettings()) -> DataFrame:
    """Every recorded reply split into summary, causes and actions."""
    return N.parse_narratives(open_store(spark, folder).model_replies, settings)


def incident_summaries(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                       settings: NarrationSettings = NarrationSettings()) -> DataFrame:
    """Stored-summary rows for the recorded replies of known anomalies."""
    st = open_store(spark, folder)
    return N.incident_summaries(st.model_replies, st.anomaly_log, created_at_col(as_of), settings)


def generate_narratives(spark: SparkSession, folder: str, backend=None, as_of: datetime | int | None = None,
                        settings: NarrationSettings = NarrationSettings()) -> DataFrame:
    """Prompts of the pending anomalies sent to a model backend, with the
    stripped replies.  Without a backend, the recorded replies of the store
    answer (see RecordedReplies); pass HttpModelBackend for a live model."""
    st = open_store(spark, folder)
    pending = N.pending_anomalies(st.anomaly_log, st.summary_log, _as_of(st, as_of), settings.look_back,
                                  settings.limit)
    prompts = N.build_prompts(N.anomaly_context(pending, st.metric_history))
    return N.generate_narratives(prompts, backend or N.RecordedReplies(st.model_replies))


def narrate_anomalies(spark: SparkSession, folder: str, backend=None, as_of: datetime | int | None = None,
                      settings: NarrationSettings = NarrationSettings(), store: str | None = None) -> DataFrame:
    """One narration pass; the new summaries are appended to the store's
    summary table.  created_at is the run's instant (as_of).  Anomalies and
    metrics are those of the store where it has them."""
    st = open_store(spark, folder)
    anomalies, metrics = (stored_table(spark, folder, store, name) for name in (ANOMALY_LOG, METRIC_HISTORY))
    at = T.resolve_as_of(micros(as_of), anomalies, "detected_at")
    created = created_at_col(at)
    target = seeded_store(spark, folder, (SUMMARY_LOG,), store, "narrate")
    rows = N.narrate_anomalies(anomalies, S.read(spark, target, SUMMARY_LOG), metrics,
                               backend or N.RecordedReplies(st.model_replies), at, created, settings)
    rows = rows.checkpoint(eager=True)
    S.append(SUMMARY_LOG, rows, target)
    return rows
