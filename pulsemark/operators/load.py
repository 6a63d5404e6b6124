"""Checking exported rows against the declared constraints before a load.

Each function adds `outcome` to the exported rows: `loaded`, `merged` (its key
is another row's, which takes part of its values), or why the row is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.operators.metrics import MEASURES
from pulsemark.operators.quality import ANOMALY_REQUIRED, METRIC_REQUIRED, SUMMARY_REQUIRED

LOADED, MERGED, MISSING, ORPHAN = "loaded", "merged", "missing_value", "orphan"


def _missing(required: list[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in required])


def check_metrics(exported: DataFrame) -> DataFrame:
    """Rows of one window and service become the one created first, with the
    measures of the one created last."""
    same = Window.partitionBy("missing", "window_start", "service")
    rows = exported.withColumn("missing", _missing(METRIC_REQUIRED))
    rows = rows.withColumns({"first": F.min(F.struct("created_at", "id")).over(same)["id"],
                             "last": F.max(F.struct("created_at", "id", *MEASURES)).over(same)})
    outcome = F.when(F.col("missing"), MISSING).when(F.col("id") == F.col("first"), LOADED).otherwise(MERGED)
    rows = rows.withColumn("outcome", outcome)
    latest = {m: F.when(F.col("outcome") == LOADED, F.col("last")[m]).otherwise(F.col(m)) for m in MEASURES}
    return rows.withColumns(latest).select(*exported.columns, "outcome")


def check_anomalies(exported: DataFrame) -> DataFrame:
    return exported.withColumn("outcome", F.when(_missing(ANOMALY_REQUIRED), MISSING).otherwise(LOADED))


def check_summaries(exported: DataFrame, loaded_anomalies: DataFrame) -> DataFrame:
    """Summaries of an anomaly that isn't loaded are orphans."""
    known = loaded_anomalies.select(F.col("id").alias("anomaly_id"), F.lit(True).alias("known")).distinct()
    outcome = F.when(_missing(SUMMARY_REQUIRED), MISSING).when(F.col("known").isNull(), ORPHAN).otherwise(LOADED)
    return exported.join(known, "anomaly_id", "left").withColumn("outcome", outcome).select(*exported.columns, "outcome")
