"""Data-quality, constraint and health checks over the stored tables.

Each check is a single aggregate pass (count_if over the predicates), so a
table is scanned once however many rules it has.  Violations are reported,
never raised.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.config import Maintenance
from pulsemark.functions import time as T

METRIC_REQUIRED = ["window_start", "window_end", "service", "request_count", "error_count", "error_rate",
                   "avg_latency_ms"]
ANOMALY_REQUIRED = ["detected_at", "window_start", "window_end", "service", "anomaly_type", "severity",
                    "metric_name", "metric_value"]
SUMMARY_REQUIRED = ["anomaly_id", "service", "time_window_start", "time_window_end", "summary"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def quality_checks(cfg: Maintenance = Maintenance()) -> tuple[Column, Column, Column]:
    """(null, negative, outlier) predicates of a metric row; NULL comparisons are false."""
    null = F.col("service").isNull() | F.col("request_count").isNull() | F.col("error_rate").isNull()
    negative = _true(F.col("request_count") < 0) | _true(F.col("error_count") < 0) | _true(F.col("avg_latency_ms") < 0)
    outlier = (_true(F.col("avg_latency_ms") > F.lit(cfg.outlier_latency_ms))
               | _true(F.col("error_rate") > F.lit(cfg.outlier_error_rate)))
    return null, negative, outlier


def quality_report(metrics: DataFrame, as_of: int | None, look_back: timedelta | None = timedelta(hours=1),
                   cfg: Maintenance = Maintenance()) -> DataFrame:
    """Counts of recent rows failing each check; each row counts once per check."""
    null, negative, outlier = quality_checks(cfg)
    recent = metrics.filter(T.since("window_start", as_of, look_back))
    return recent.agg(F.count_if(null).alias("null_count"), F.count_if(negative).alias("negative_count"),
                      F.count_if(outlier).alias("outlier_count"))


def quality_report_literal(metrics: DataFrame, as_of: int | None, look_back: timedelta = timedelta(hours=1),
                           cfg: Maintenance = Maintenance()) -> DataFrame:
    """Legacy-compatible counts: each check is `failure OR recent`, so every
    row of the last hour counts for all three."""
    null, negative, outlier = quality_checks(cfg)
    recent = _true(T.since("window_start", as_of, look_back))
    return metrics.agg(F.count_if(null | recent).alias("null_count"),
                       F.count_if(negative | recent).alias("negative_count"),
                       F.count_if(outlier | recent).alias("outlier_count"))


def _row_rules(table: str, df: DataFrame, required: list[str]) -> DataFrame:
    """Rows without a required value and rows whose id recurs, from one
    aggregate by id."""
    missing = F.greatest(*[F.col(c).isNull() for c in required])
    by_id = df.groupBy("id").agg(F.count("*").alias("n"), F.count_if(missing).alias("missing"))
    repeated = F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))
    rules = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                               F.coalesce(F.sum(rows), F.lit(0)).alias("violations"))
                      for rule, rows in (("not_null", F.col("missing")), ("duplicate_id", repeated))])
    return by_id.agg(rules.alias("rules")).select(F.inline("rules"))


def constraint_check(metrics: DataFrame, anomalies: DataFrame, summaries: DataFrame) -> DataFrame:
    """Breaches of the declared constraints the parquet files cannot enforce:
    not-null columns, unique ids, the unique metric key (rows with a
    service) and the summary -> anomaly reference."""
    rule = lambda table, name, rows: rows.select(
        F.lit(table).alias("table_name"), F.lit(name).alias("rule"), F.coalesce("v", F.lit(0)).alias("violations"))
    keys = metrics.filter(F.col("service").isNotNull()).groupBy("window_start", "service").agg(F.count("*").alias("n"))
    known = anomalies.select(F.col("id").alias("anomaly_id")).filter(F.col("anomaly_id").isNotNull())
    parts = [
        _row_rules("metric_history", metrics, METRIC_REQUIRED),
        rule("metric_history", "duplicate_key", keys.filter("n > 1").agg(F.sum("n").alias("v"))),
        _row_rules("anomaly_log", anomalies, ANOMALY_REQUIRED),
        _row_rules("summary_log", summaries, SUMMARY_REQUIRED),
        rule("summary_log", "orphan", summaries.join(known, "anomaly_id", "left_anti").agg(F.count("*").alias("v"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_counts(metrics: DataFrame, anomalies: DataFrame, summaries: DataFrame) -> DataFrame:
    """Row count of each stored table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in (("metric_history", metrics), ("anomaly_log", anomalies), ("summary_log", summaries))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def active_services(metrics: DataFrame, as_of: int | None, span: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Distinct non-NULL services with a window starting since as_of - span."""
    return (metrics.filter(F.col("service").isNotNull() & T.since("window_start", as_of, span))
            .select("service").distinct())


def metrics_freshness(metrics: DataFrame, as_of: int | None, span: timedelta = timedelta(minutes=5)) -> DataFrame:
    """recent_rows since as_of - span, and fresh when there is at least one."""
    return (metrics.agg(F.count_if(_true(T.since("window_start", as_of, span))).alias("recent_rows"))
            .select("recent_rows", (F.col("recent_rows") > 0).alias("fresh")))


def detector_activity(anomalies: DataFrame, as_of: int | None, span: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Anomalies recorded since as_of - span; zero is still healthy."""
    return (anomalies.agg(F.count_if(_true(T.since("detected_at", as_of, span))).alias("recent_anomalies"))
            .select("recent_anomalies", F.lit(True).alias("healthy")))


def monitoring_checks(metrics: DataFrame, anomalies: DataFrame, summaries: DataFrame, as_of: int | None,
                      cfg: Maintenance = Maintenance()) -> DataFrame:
    """The health job's one row: freshness, detector activity, table counts
    and the sorted set of active services.

    The three tables are read in one aggregate over a tagged union, so the
    row exists even when every table is empty.  The active-service set holds
    one entry per distinct service of the last minutes, which is bounded by
    the number of services, not by the data volume.
    """
    recent_m = _true(T.since("window_start", as_of, cfg.freshness_window))
    m = metrics.select(F.lit(0).alias("_t"), recent_m.alias("_recent"),
                       F.when(recent_m, F.col("service")).alias("_svc"))
    a = anomalies.select(F.lit(1).alias("_t"), _true(T.since("detected_at", as_of, cfg.detector_window)).alias("_recent"),
                         F.lit(None).cast("string").alias("_svc"))
    s = summaries.select(F.lit(2).alias("_t"), F.lit(False).alias("_recent"), F.lit(None).cast("string").alias("_svc"))
    both = m.unionByName(a).unionByName(s)
    t = F.col("_t")
    row = both.agg(
        F.count_if((t == 0) & F.col("_recent")).alias("recent_metric_rows"),
        F.count_if((t == 1) & F.col("_recent")).alias("recent_anomalies"),
        F.count_if(t == 0).alias("metrics_count"),
        F.count_if(t == 1).alias("anomalies_count"),
        F.count_if(t == 2).alias("summaries_count"),
        F.array_sort(F.collect_set("_svc")).alias("active_services"))
    return row.select((F.col("recent_metric_rows") > 0).alias("metrics_fresh"), "recent_metric_rows",
                      "recent_anomalies", "metrics_count", "anomalies_count", "summaries_count",
                      "active_services")


def health_report(metrics: DataFrame, anomalies: DataFrame, summaries: DataFrame, as_of: int | None,
                  cfg: Maintenance = Maintenance()) -> DataFrame:
    """Row counts of the three tables and the sorted active services."""
    return monitoring_checks(metrics, anomalies, summaries, as_of, cfg).select(
        "metrics_count", "anomalies_count", "summaries_count", "active_services")
