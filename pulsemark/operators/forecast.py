"""Latency forecasts learned from stored metrics.

The model is a table of medians: of all rows, of each service, and of each
service in each hour of the day.  Medians stand up to the outliers that any
long history holds, and one rollup computes all three levels with map-side
combining.  A service's hours count the more, the more rows they have, so a
thin history falls back to the service's own median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.config import Rules
from pulsemark.operators.rules import with_sla

#: Rows that an hour, or a service's spread, must have to weigh as much as what is assumed without them.
ENOUGH = 30
#: Distance of the quartiles, as a share of the median, assumed for a service without history.
USUAL_SPREAD = 0.25
#: How many such distances above the forecast a window may lie.
TOLERANCE = 3.0


def train(history: DataFrame) -> DataFrame:
    """The model: service, hour, rows, low, middle and high (quartiles of the
    mean latency).  A NULL hour stands for all hours, a NULL service for all
    services.  Rows without a service or a finite latency are left out."""
    latency = F.col("avg_latency_ms")
    usable = history.filter(F.col("service").isNotNull() & (F.abs(latency) < float("inf")))
    quartiles = F.percentile_approx(latency, [0.25, 0.5, 0.75])
    levels = usable.select("service", F.hour("window_start").alias("hour"), "avg_latency_ms").rollup("service", "hour").agg(
        F.count("*").alias("rows"), quartiles.alias("_q"))
    return levels.select("service", "hour", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("low", "middle", "high"))])


def forecast(windows: DataFrame, model: DataFrame, sla_targets: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Windows that have a mean latency, with expected_latency_ms and
    forecast_anomaly: slower than the forecast by more than the service's
    latency usually varies.

    A service without history is expected to be like the median of all, and
    without any history at all, to just meet its SLA."""
    overall = model.filter(F.col("service").isNull()).select("middle").first()
    of_service = model.filter(F.col("service").isNotNull() & F.col("hour").isNull()).select(
        "service", F.col("rows").alias("_rows"), F.col("middle").alias("_middle"), (F.col("high") - F.col("low")).alias("_range"))
    of_hour = model.filter(F.col("hour").isNotNull()).select(
        "service", F.col("hour").alias("_hour"), F.col("rows").alias("_hour_rows"), F.col("middle").alias("_hour_middle"))
    known = (with_sla(windows.filter(F.col("avg_latency_ms").isNotNull()), sla_targets, rules)
             .withColumn("_hour", F.hour("window_start")).join(of_service, "service", "left").join(of_hour, ["service", "_hour"], "left"))
    hourly = F.coalesce("_hour_rows", F.lit(0))
    blended = (hourly * F.coalesce("_hour_middle", F.lit(0.0)) + ENOUGH * F.col("_middle")) / (hourly + ENOUGH)
    without = F.lit(overall.middle) if overall and overall.middle is not None else F.col("sla_ms")
    rows = F.coalesce("_rows", F.lit(0))
    spread = F.coalesce(F.col("_range") / F.nullif(F.abs("_middle"), F.lit(0.0)), F.lit(USUAL_SPREAD))
    spread = (rows * spread + ENOUGH * USUAL_SPREAD) / (rows + ENOUGH)
    expected = F.greatest(F.coalesce(blended, without), F.lit(0.0))
    scored = known.select(*windows.columns, expected.alias("expected_latency_ms"), spread.alias("_spread"))
    limit = F.col("expected_latency_ms") * (1 + TOLERANCE * F.col("_spread"))
    return scored.withColumn("forecast_anomaly", F.col("avg_latency_ms") > limit).drop("_spread")


def agreement(scored: DataFrame) -> DataFrame:
    """How many windows the fixed rules and the forecast flag, together and apart."""
    return scored.groupBy("rule_anomaly", "forecast_anomaly").agg(F.count("*").alias("windows"))
