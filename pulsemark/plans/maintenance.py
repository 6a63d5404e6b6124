"""Maintenance and health jobs: quality checks, constraints, health report,
retention and table statistics.  `as_of` defaults to the latest stored
metric window_end (in production, the job's clock)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import Maintenance
from pulsemark.functions import time as T
from pulsemark.operators import load as L
from pulsemark.operators import quality as Q
from pulsemark.operators import retention as RT
from pulsemark.operators.stats import analyze_for_planner, column_stats
from pulsemark.plans.common import micros, open_store, seeded_store, stored_table
from pulsemark.session import checkpoint_dir, run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import ANOMALY_LOG, COLUMNS, METRIC_HISTORY, SCHEMAS, STORED_TABLES, SUMMARY_LOG, Store, table_path



def _metric_as_of(st: Store, as_of):
    return T.resolve_as_of(micros(as_of), st.metric_history, "window_end")


def quality_report(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                   look_back: timedelta | None = timedelta(hours=1)) -> DataFrame:
    """Recent metric rows with NULL, negative or outlying values."""
    st = open_store(spark, folder)
    return Q.quality_report(st.metric_history, _metric_as_of(st, as_of), look_back)


def quality_report_literal(spark: SparkSession, folder: str, as_of: datetime | int | None = None) -> DataFrame:
    """The legacy-compatible quality counts (`failure OR recent`)."""
    st = open_store(spark, folder)
    return Q.quality_report_literal(st.metric_history, _metric_as_of(st, as_of))


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the stored tables' declared constraints."""
    st = open_store(spark, folder)
    return Q.constraint_check(st.metric_history, st.anomaly_log, st.summary_log)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored table."""
    st = open_store(spark, folder)
    return Q.table_counts(st.metric_history, st.anomaly_log, st.summary_log)


def active_services(spark: SparkSession, folder: str, as_of: datetime | int | None = None) -> DataFrame:
    """Services with a window starting in the last five minutes."""
    st = open_store(spark, folder)
    return Q.active_services(st.metric_history, _metric_as_of(st, as_of))


def metrics_freshness(spark: SparkSession, folder: str, as_of: datetime | int | None = None) -> DataFrame:
    """Is the metric stream alive."""
    st = open_store(spark, folder)
    return Q.metrics_freshness(st.metric_history, _metric_as_of(st, as_of))


def detector_activity(spark: SparkSession, folder: str, as_of: datetime | int | None = None) -> DataFrame:
    """Anomalies recorded in the last ten minutes (as_of: latest detection)."""
    a = open_store(spark, folder).anomaly_log
    return Q.detector_activity(a, T.resolve_as_of(micros(as_of), a, "detected_at"))


def health_report(spark: SparkSession, folder: str, as_of: datetime | int | None = None) -> DataFrame:
    """One-row health report."""
    st = open_store(spark, folder)
    return Q.health_report(st.metric_history, st.anomaly_log, st.summary_log, _metric_as_of(st, as_of))


def monitoring_checks(spark: SparkSession, folder: str, as_of: datetime | int | None = None) -> DataFrame:
    """The five-minute health job's row."""
    st = open_store(spark, folder)
    return Q.monitoring_checks(st.metric_history, st.anomaly_log, st.summary_log, _metric_as_of(st, as_of))


def _survivors(st: Store, at: int, keep: timedelta):
    summaries = lambda: RT.retain_summaries(st.summary_log, at, keep)
    return (lambda: RT.retain_metrics(st.metric_history, at, keep),
            lambda: RT.retain_anomalies(st.anomaly_log, summaries(), at, keep), summaries)


def _retained(spark: SparkSession, folder: str, name: str, as_of: datetime | int | None, keep: timedelta,
              store: str | None) -> DataFrame:
    """Remove the expired rows of one stored table and return what is left."""
    at = T.resolve_as_of(micros(as_of), stored_table(spark, folder, store, METRIC_HISTORY), "window_end") or 0
    target = seeded_store(spark, folder, STORED_TABLES if name == ANOMALY_LOG else (name,), store, "retain")
    metrics, anomalies, summaries = _survivors(Store(spark, target), at, keep)
    S.keep_rows(spark, target, name, {METRIC_HISTORY: metrics, ANOMALY_LOG: anomalies, SUMMARY_LOG: summaries}[name]())
    return S.read(spark, target, name)


def retain_metrics(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                   keep: timedelta = RT.RETENTION, store: str | None = None) -> DataFrame:
    """Expire metric rows; returns those that stay."""
    return _retained(spark, folder, METRIC_HISTORY, as_of, keep, store)


def retain_summaries(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                     keep: timedelta = RT.RETENTION, store: str | None = None) -> DataFrame:
    """Expire incident summaries; returns those that stay."""
    return _retained(spark, folder, SUMMARY_LOG, as_of, keep, store)


def retain_anomalies(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                     keep: timedelta = RT.RETENTION, store: str | None = None) -> DataFrame:
    """Expire resolved anomalies that no surviving summary needs; returns those that stay."""
    return _retained(spark, folder, ANOMALY_LOG, as_of, keep, store)


def expire(spark: SparkSession, store: str, at: int, keep: timedelta = RT.RETENTION) -> dict[str, tuple[int, int]]:
    """Delete expired rows from a store: summaries first, then anomalies,
    then metrics.  Returns {table: (rows_before, rows_after)}.

    The feed of new anomalies loses its expired days too."""
    st, counts = Store(spark, store), {}
    counts[SUMMARY_LOG] = S.keep_rows(spark, store, SUMMARY_LOG, RT.retain_summaries(st.summary_log, at, keep))
    counts[ANOMALY_LOG] = S.keep_rows(spark, store, ANOMALY_LOG, RT.retain_anomalies(st.anomaly_log, st.summary_log, at, keep))
    counts[METRIC_HISTORY] = S.keep_rows(spark, store, METRIC_HISTORY, RT.retain_metrics(st.metric_history, at, keep))
    S.trim_feed(spark, store, T.instant(at) - keep)
    return {name: counts[name] for name in STORED_TABLES}


def retention_cleanup(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                      keep: timedelta = RT.RETENTION, store: str | None = None) -> DataFrame:
    """Expire old rows from the stored tables; one row of counts per table."""
    target = seeded_store(spark, folder, STORED_TABLES, store, "retention")
    at = _metric_as_of(Store(spark, target), micros(as_of)) or 0
    counts = expire(spark, target, at, keep)
    data = [(name, b, b - a, a) for name, (b, a) in counts.items()]
    return spark.createDataFrame(data, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Merge the small files of a store's tables and drop replaced versions of
    metrics; returns each day's rows and its files before and after.

    Streams go on afterwards from where they were: what they know is in their
    own checkpoints."""
    checkpoint_dir(spark)
    before = S.files(spark, store).withColumnRenamed("files", "files_before").checkpoint()
    S.compact(spark, store)
    after = S.files(spark, store).withColumnRenamed("files", "files_after")
    rows = None
    for name in STORED_TABLES:
        day = F.to_date(S.PARTITION_SOURCE[name]).alias("day")
        counted = S.read(spark, store, name).groupBy(day).agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(name))
        rows = counted if rows is None else rows.unionByName(counted)
    return rows.join(before, ["table_name", "day"]).join(after, ["table_name", "day"]).select(
        "table_name", "day", "row_count", "files_before", "files_after")


def _catalog_name(name: str) -> str:
    return f"pulsemark_{name}"


def analyze_store(spark: SparkSession, store: str) -> DataFrame:
    """Refresh planner statistics of the three stored tables and report them
    per column."""
    parts = []
    for name in STORED_TABLES:
        table = _catalog_name(name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=table_path(store, name), source="parquet", schema=SCHEMAS[name])
        analyze_for_planner(spark, table)
        parts.append(column_stats(Store(spark, store).table(name), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analyze_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Statistics of the stored tables, also stored in the catalog for the planner."""
    target = seeded_store(spark, folder, STORED_TABLES, store, "analyze")
    return analyze_store(spark, target)


def data_quality_run(spark: SparkSession, folder: str, as_of: datetime | int | None = None,
                     keep: timedelta = RT.RETENTION, store: str | None = None) -> DataFrame:
    """The six-hourly maintenance job: validate, expire, then refresh statistics.

    Violations are only reported.  A second run at the same as_of deletes
    nothing."""
    target = seeded_store(spark, folder, STORED_TABLES, store, "maintenance")
    st = Store(spark, target)
    at = _metric_as_of(st, micros(as_of)) or 0
    q = Q.quality_report(st.metric_history, at, Maintenance().quality_look_back).first()
    counts = expire(spark, target, at, keep)
    analyze_store(spark, target)
    row = (q["null_count"], q["negative_count"], q["outlier_count"],
           counts[METRIC_HISTORY][0] - counts[METRIC_HISTORY][1],
           counts[ANOMALY_LOG][0] - counts[ANOMALY_LOG][1],
           counts[SUMMARY_LOG][0] - counts[SUMMARY_LOG][1])
    return spark.createDataFrame([row], "null_count bigint, negative_count bigint, outlier_count bigint, "
                                        "metrics_deleted bigint, anomalies_deleted bigint, summaries_deleted bigint")


def initialize_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Create the stored tables where missing and load the exports in `folder`
    under the declared constraints; returns every exported row's outcome.

    Rows that the store already has stay as they are, so a load can be repeated.
    Refused rows go to the store's table of refused rows, as JSON."""
    st = open_store(spark, folder)
    target = seeded_store(spark, folder, STORED_TABLES, store or run_folder(spark, "initialize"), "initialize")
    anomalies = L.check_anomalies(st.anomaly_log).checkpoint()
    checked = {METRIC_HISTORY: L.check_metrics(st.metric_history).checkpoint(), ANOMALY_LOG: anomalies,
               SUMMARY_LOG: L.check_summaries(st.summary_log, anomalies.filter(F.col("outcome") == L.LOADED)).checkpoint()}
    outcomes = None
    for name, rows in checked.items():
        key = ["window_start", "service"] if name == METRIC_HISTORY else ["id"]
        fresh = rows.filter(F.col("outcome") == L.LOADED).join(S.read(spark, target, name), key, "left_anti")
        S.append(name, fresh.select(*COLUMNS[name]).checkpoint(), target)
        told = rows.select(F.lit(name).alias("table_name"), "id", "outcome", F.to_json(F.struct(*COLUMNS[name])).alias("row"))
        outcomes = told if outcomes is None else outcomes.unionByName(told)
    refused = outcomes.filter(F.col("outcome").isin(L.MISSING, L.ORPHAN))
    path = table_path(target, "refused_rows")
    if S.exists(spark, path):
        refused = refused.join(spark.read.parquet(path), ["table_name", "id"], "left_anti").checkpoint()
    refused.select("table_name", "id", F.col("outcome").alias("reason"), "row").write.mode("append").parquet(path)
    return outcomes.select("table_name", "id", "outcome")
