"""Service baselines: mean error rate and mean and median latency.

The detector compares a window with its service's recent past: the windows
that started between 60 and 5 minutes before the scoring instant.  A
baseline is an unweighted mean over windows (a quiet minute weighs as much as
a busy one) plus an exact median.  Without such windows there is no baseline
and the rules fall back to their defaults.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.config import Rules
from pulsemark.functions import time as T

BASELINE_COLUMNS = ["baseline_windows", "baseline_error_rate", "baseline_latency_ms",
                    "baseline_median_latency_ms"]

_MICROS_PER_MINUTE = 60_000_000


def _baseline_exprs():
    """(name, aggregate) pairs; the median interpolates between the two
    middle values of an even count."""
    return [
        ("baseline_windows", F.count(F.lit(1))),
        ("baseline_error_rate", F.avg("error_rate")),
        ("baseline_latency_ms", F.avg("avg_latency_ms")),
        ("baseline_median_latency_ms", F.percentile(F.col("avg_latency_ms"), F.lit(0.5))),
    ]


def service_baseline(metrics: DataFrame, as_of: int, rules: Rules = Rules()) -> DataFrame:
    """Per service, the baseline at instant `as_of` (epoch micros).

    Baseline rows: non-NULL service and
    `as_of - baseline_span <= window_start < as_of - recent`.
    """
    lo = T.minus(as_of, rules.baseline_span)
    hi = T.minus(as_of, rules.recent)
    rows = metrics.filter(F.col("service").isNotNull()
                          & (F.col("window_start") >= lo) & (F.col("window_start") < hi))
    return rows.groupBy("service").agg(*[agg.alias(name) for name, agg in _baseline_exprs()])


def reach_of(rules: Rules) -> tuple[int, int]:
    """How far back a rolling baseline begins and ends, in microseconds."""
    return T._span_micros(rules.recent), T._span_micros(rules.baseline_span) - _MICROS_PER_MINUTE


def rolling_baseline(metrics: DataFrame, rules: Rules = Rules(),
                     bucket: timedelta = timedelta(hours=1)) -> DataFrame:
    """For every metric row with a service, the baseline at its window's end.

    Baseline rows are the rows of the same service whose window_start lies
    `recent` to `baseline_span - 1 minute` before the row's own window_start,
    both ends inclusive (5 to 59 minutes with the defaults); the row itself
    and later rows never count.

    A range frame over window_start handles missing minutes.  To keep one
    busy service from becoming a single sorted partition, the history is cut
    into (service, time bucket) partitions and each row is also copied into
    the next bucket when a row there can still see it; the copies only feed
    frames and are dropped afterwards.  With hour buckets and a 59-minute
    reach every row is copied at most once.
    """
    near, reach = reach_of(rules)
    size = T._span_micros(bucket)
    if reach >= size:
        raise ValueError("bucket must be longer than the baseline reach")
    rows = (metrics.filter(F.col("service").isNotNull())
            .select(F.col("id").alias("metric_id"), "window_start", "window_end", "service",
                    "request_count", "error_rate", "avg_latency_ms",
                    F.unix_micros("window_start").alias("_t")))
    own_bucket = F.floor(F.col("_t") / F.lit(size))
    next_start = (own_bucket + 1) * F.lit(size)
    spread = rows.select(
        "*",
        F.explode(F.when(F.col("_t") + F.lit(reach) >= next_start,
                         F.array(F.struct(own_bucket.alias("_b"), F.lit(True).alias("_own")),
                                 F.struct((own_bucket + 1).alias("_b"), F.lit(False).alias("_own"))))
                  .otherwise(F.array(F.struct(own_bucket.alias("_b"), F.lit(True).alias("_own")))))
        .alias("_copy"))
    frame = (Window.partitionBy("service", F.col("_copy._b")).orderBy("_t")
             .rangeBetween(-reach, -near))
    scored = spread.select("*", *[agg.over(frame).alias(name) for name, agg in _baseline_exprs()])
    return scored.filter(F.col("_copy._own")).drop("_t", "_copy")


def affected_windows(windows: DataFrame, changed: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Those of `windows` (service, window_start) that are among the changed ones
    or have one in their rolling baseline.

    The join is on the service and a stretch of time as long as the baseline's
    reach, so a window is only held against changes near it."""
    near, reach = reach_of(rules)
    stretch = lambda at: F.floor(at / F.lit(reach))
    at = F.unix_micros("window_start")
    seen_by = changed.select(F.col("service").alias("_service"), at.alias("_changed")).select("*", F.explode(
        F.array(stretch(F.col("_changed")), stretch(F.col("_changed")) + 1)).alias("_near"))
    age = F.col("_at") - F.col("_changed")
    return windows.withColumn("_at", at).join(
        seen_by, (F.col("service") == F.col("_service")) & (stretch(F.col("_at")) == F.col("_near"))
        & ((age == 0) | age.between(near, reach)), "left_semi").drop("_at")
