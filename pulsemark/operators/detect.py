"""Anomaly detection jobs: whole-history backfill, rescoring against the
anomaly log, and point-in-time detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.config import Rules
from pulsemark.functions import time as T
from pulsemark.functions.ids import key_part, mint_id
from pulsemark.operators.baseline import rolling_baseline, service_baseline
from pulsemark.operators.rules import score, with_sla

ANOMALY_KEY = ["window_start", "service", "anomaly_type"]

ANOMALY_OUTPUT = ["id", "detected_at", "window_start", "window_end", "service", "anomaly_type",
                  "severity", "metric_name", "metric_value", "baseline_value", "threshold_value",
                  "description", "resolved", "resolved_at"]


def _finish(anomalies: DataFrame, detected_at, id_col) -> DataFrame:
    return anomalies.select(
        "*",
        id_col.alias("id"),
        detected_at.alias("detected_at"),
        F.lit(False).alias("resolved"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
    )


def backfill_anomalies(metrics: DataFrame, sla_targets: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Score every metric row with a service once, against its rolling
    baseline and SLA; detected_at is the window's end.

    Columns: metric_id plus the anomaly-table columns.  The id is a pure
    function of (metric_id, anomaly_type), so a rerun mints the same ids.
    """
    return score_windows(rolling_baseline(metrics, rules), sla_targets, rules)


def score_windows(with_baseline: DataFrame, sla_targets: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The anomalies among windows that carry their baseline and metric_id."""
    scored = score(with_sla(with_baseline, sla_targets, rules), rules)
    done = _finish(scored, F.col("window_end"),
                   mint_id("anomaly", key_part("metric_id"), key_part("anomaly_type")))
    return done.select("metric_id", *ANOMALY_OUTPUT)


def open_anomalies(anomaly_log: DataFrame) -> DataFrame:
    """Keys of anomalies still open (resolved is false; NULL is not open)."""
    return anomaly_log.filter(F.col("resolved") == F.lit(False)).select(*ANOMALY_KEY)


def drop_open(candidates: DataFrame, anomaly_log: DataFrame) -> DataFrame:
    """Drop candidates whose (window_start, service, anomaly_type) is open in the log."""
    return candidates.join(open_anomalies(anomaly_log), ANOMALY_KEY, "left_anti")


def renumber_recurring(candidates: DataFrame, anomaly_log: DataFrame, *key: str) -> DataFrame:
    """Give candidates whose key the log already holds, resolved, a new id: one
    that also depends on how often it is there.  An old summary then can't be
    taken for the new anomaly's."""
    seen = anomaly_log.groupBy(*ANOMALY_KEY).agg(F.count("*").alias("_seen"))
    again = mint_id("anomaly", *[key_part(k) for k in key], key_part("detected_at", timestamp=True), key_part("_seen"))
    return candidates.join(seen, ANOMALY_KEY, "left").withColumn(
        "id", F.when(F.col("_seen").isNull(), F.col("id")).otherwise(again)).select(*candidates.columns)


def new_anomalies(metrics: DataFrame, sla_targets: DataFrame, anomaly_log: DataFrame,
                  rules: Rules = Rules()) -> DataFrame:
    """Backfill candidates not already open in the anomaly log, ready to append."""
    return not_open(backfill_anomalies(metrics, sla_targets, rules), anomaly_log)


def not_open(found: DataFrame, anomaly_log: DataFrame) -> DataFrame:
    """Those of the anomalies that aren't open in the log, with ids that are new to it."""
    fresh = drop_open(found, anomaly_log).select("metric_id", *ANOMALY_OUTPUT)
    return renumber_recurring(fresh, anomaly_log, "metric_id", "anomaly_type")


def detect_anomalies(metrics: DataFrame, sla_targets: DataFrame, anomaly_log: DataFrame | None,
                     as_of: int, rules: Rules = Rules()) -> DataFrame:
    """Point-in-time detection at `as_of` (epoch micros).

    Candidates: rows with a service and window_start >= as_of - recent (no
    upper bound).  Baseline: service_baseline at as_of.  Equal
    (window_start, service, anomaly_type) results keep the one from the
    greatest metric id; keys open in the log are dropped.  detected_at is
    as_of and the id is a pure function of the key and as_of, so a rerun at
    the same instant mints the same ids.
    """
    recent = metrics.filter(F.col("service").isNotNull() & T.since("window_start", as_of, rules.recent))
    recent = recent.select(F.col("id").alias("metric_id"), "window_start", "window_end", "service",
                           "request_count", "error_rate", "avg_latency_ms")
    baseline = service_baseline(metrics, as_of, rules)
    scored = score(with_sla(recent.join(baseline, "service", "left"), sla_targets, rules), rules)
    pick = Window.partitionBy(*ANOMALY_KEY).orderBy(F.col("metric_id").desc())
    single = scored.withColumn("_rank", F.row_number().over(pick)).filter("_rank = 1").drop("_rank")
    if anomaly_log is not None:
        single = drop_open(single, anomaly_log).select(*single.columns)
    detected_at = T.instant(as_of)
    done = _finish(single, detected_at,
                   mint_id("anomaly", key_part("service"), key_part("window_start", timestamp=True),
                           key_part("anomaly_type"), key_part(detected_at, timestamp=True)))
    found = done.select(*ANOMALY_OUTPUT)
    return found if anomaly_log is None else renumber_recurring(found, anomaly_log, "service", "window_start", "anomaly_type")
