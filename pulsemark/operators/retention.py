"""Seven-day retention of the stored tables.

Summaries expire first; an anomaly goes only when it is resolved, was
resolved before the cutoff and no surviving summary still points at it, so
the summary -> anomaly reference never dangles.  Open anomalies, anomalies
with a NULL resolved flag and resolved ones without a resolved_at stay.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.functions import time as T

RETENTION = timedelta(days=7)


def retain_metrics(metrics: DataFrame, as_of: int, keep: timedelta = RETENTION) -> DataFrame:
    """Metric rows with window_start >= as_of - keep."""
    return metrics.filter(F.col("window_start") >= T.minus(as_of, keep))


def retain_summaries(summaries: DataFrame, as_of: int, keep: timedelta = RETENTION) -> DataFrame:
    """Summaries with created_at >= as_of - keep."""
    return summaries.filter(F.col("created_at") >= T.minus(as_of, keep))


def retain_anomalies(anomalies: DataFrame, surviving_summaries: DataFrame, as_of: int,
                     keep: timedelta = RETENTION) -> DataFrame:
    """Anomalies that survive: not (resolved and resolved_at < cutoff), or still
    referenced by a surviving summary."""
    expired = F.coalesce((F.col("resolved") == F.lit(True)) & (F.col("resolved_at") < T.minus(as_of, keep)),
                         F.lit(False))
    referenced = surviving_summaries.select(F.col("anomaly_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    stays = anomalies.filter(~expired)
    candidates = anomalies.filter(expired)
    rescued = candidates.join(referenced, "id", "left_semi")
    return stays.unionByName(rescued)
