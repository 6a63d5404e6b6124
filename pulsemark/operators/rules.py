"""Anomaly rules: SLA lookup, error surges, latency spikes, severity and text.

A metric row gives zero, one or two anomaly rows.  Both rules are evaluated
in one projection and the fired ones are kept by `inline` + filter, so the
scored input is read once.  NULL comparisons never fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.config import Rules
from pulsemark.functions.text import fixed, percent

ERROR_SURGE = "error_surge"
LATENCY_SPIKE = "latency_spike"


def attach_sla(services: DataFrame, sla_targets: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each distinct non-NULL service with sla_ms, latency_threshold_ms and listed.

    Services match SLA entries exactly (case and white space matter).  An
    unlisted service, or an entry with a NULL objective, gets the default.
    The SLA table is one row per service; the join strategy (broadcast for a
    small table) is left to the optimizer, which checks its size.
    """
    svc = services.filter(F.col("service").isNotNull()).select("service").distinct()
    sla = sla_targets.select("service", F.col("sla_ms").alias("_sla"), F.lit(True).alias("_listed"))
    joined = svc.join(sla, "service", "left")
    sla_ms = F.coalesce(F.col("_sla"), F.lit(float(rules.default_sla_ms)))
    return joined.select(
        "service",
        sla_ms.alias("sla_ms"),
        (F.lit(float(rules.latency_multiplier)) * sla_ms).alias("latency_threshold_ms"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
    )


def with_sla(metrics: DataFrame, sla_targets: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add sla_ms to metric rows by exact service match (default when absent)."""
    sla = sla_targets.select("service", F.col("sla_ms").alias("_sla"))
    return (metrics.join(sla, "service", "left")
            .withColumn("sla_ms", F.coalesce(F.col("_sla"), F.lit(float(rules.default_sla_ms))))
            .drop("_sla"))


def grade(value: Column, threshold: Column, rules: Rules = Rules()) -> Column:
    """critical above critical_factor * threshold, high above high_factor *
    threshold, otherwise medium; strict comparisons, multiplied rather than
    divided so that a zero threshold is safe."""
    return (F.when(value > threshold * F.lit(rules.critical_factor), F.lit("critical"))
            .when(value > threshold * F.lit(rules.high_factor), F.lit("high"))
            .otherwise(F.lit("medium")))


def describe_error(value: Column, threshold: Column, baseline: Column) -> Column:
    """'Error rate 25.00% exceeds threshold 6.00% (baseline: 2.00%)'."""
    return F.concat(
        F.lit("Error rate "), percent(value), F.lit(" exceeds threshold "), percent(threshold),
        F.coalesce(F.concat(F.lit(" (baseline: "), percent(baseline), F.lit(")")), F.lit("")))


def describe_latency(value: Column, threshold: Column, baseline: Column) -> Column:
    """'Avg latency 950.0ms exceeds threshold 600.0ms (baseline: 150.0ms)'."""
    def ms(c: Column) -> Column:
        return F.concat(fixed(c, 1), F.lit("ms"))
    return F.concat(
        F.lit("Avg latency "), ms(value), F.lit(" exceeds threshold "), ms(threshold),
        F.coalesce(F.concat(F.lit(" (baseline: "), ms(baseline), F.lit(")")), F.lit("")))


def score(scored: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Apply both rules to rows carrying their baseline and SLA.

    Input columns: error_rate, avg_latency_ms, request_count,
    baseline_error_rate, baseline_latency_ms, sla_ms, plus anything to carry.
    Output: the carried columns plus anomaly_type, severity, metric_name,
    metric_value, baseline_value, threshold_value and description, one row per
    fired rule.
    """
    enough = F.col("request_count") >= F.lit(rules.min_requests)
    err_value = F.col("error_rate")
    err_base = F.col("baseline_error_rate")
    err_threshold = F.coalesce(err_base, F.lit(float(rules.default_error_rate))) * F.lit(float(rules.error_multiplier))
    lat_value = F.col("avg_latency_ms")
    lat_base = F.col("baseline_latency_ms")
    lat_threshold = F.lit(float(rules.latency_multiplier)) * F.col("sla_ms")

    def candidate(kind: str, metric: str, value: Column, base: Column, threshold: Column, text) -> Column:
        fired = F.coalesce(enough & (value > threshold), F.lit(False))
        return F.struct(
            fired.alias("_fired"),
            F.lit(kind).alias("anomaly_type"),
            grade(value, threshold, rules).alias("severity"),
            F.lit(metric).alias("metric_name"),
            value.cast("double").alias("metric_value"),
            base.cast("double").alias("baseline_value"),
            threshold.cast("double").alias("threshold_value"),
            text(value, threshold, base).alias("description"),
        )

    carried = [c for c in scored.columns]
    exploded = scored.select(*carried, F.inline(F.array(
        candidate(ERROR_SURGE, "error_rate", err_value, err_base, err_threshold, describe_error),
        candidate(LATENCY_SPIKE, "avg_latency_ms", lat_value, lat_base, lat_threshold, describe_latency),
    )))
    return exploded.filter(F.col("_fired")).drop("_fired")
