"""Forecast jobs: train the latency model, and hold new windows against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC, Rules
from pulsemark.operators import detect, forecast, metrics, parse
from pulsemark.operators.rules import LATENCY_SPIKE
from pulsemark.plans.common import open_store
from pulsemark.session import checkpoint_dir, run_folder
from pulsemark.sources.tables import table_path

MODEL = "latency_model"
AGREEMENT = "forecast_agreement"


def train_latency_model(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Train on the stored metrics and save the model in `store`, beside earlier
    ones; returns the saved model."""
    trained = forecast.train(open_store(spark, folder).metric_history)
    trained.withColumn("trained_at", F.current_timestamp()).write.mode("append").parquet(table_path(store, MODEL))
    return latency_model(spark, store)


def latency_model(spark: SparkSession, store: str) -> DataFrame:
    """The model saved last."""
    models = spark.read.parquet(table_path(store, MODEL))
    return models.filter(F.col("trained_at") == F.lit(models.agg(F.max("trained_at")).first()[0])).drop("trained_at")


def forecast_latency(spark: SparkSession, folder: str, topic: str = TELEMETRY_TOPIC, store: str | None = None,
                     rules: Rules = Rules()) -> DataFrame:
    """Every window of the landed telemetry with the latency that the stored
    history lets expect, and whether the fixed rule and the forecast flag it.

    The model and the table of how often both agree are kept in `store`."""
    checkpoint_dir(spark)
    target = store or run_folder(spark, "forecast")
    st = open_store(spark, folder)
    model = train_latency_model(spark, folder, target)
    windows = metrics.assign_metric_ids(metrics.window_metrics(
        parse.parse_events(st.raw_messages, topic, columns=parse.METRIC_EVENT_COLUMNS))).checkpoint()
    spikes = detect.backfill_anomalies(windows, st.sla_targets, rules).filter(F.col("anomaly_type") == LATENCY_SPIKE)
    spikes = spikes.select("window_start", "service", F.lit(True).alias("_spike"))
    scored = forecast.forecast(windows, model, st.sla_targets, rules).join(spikes, ["window_start", "service"], "left").select(
        "window_start", "service", "avg_latency_ms", "expected_latency_ms",
        F.coalesce("_spike", F.lit(False)).alias("rule_anomaly"), "forecast_anomaly").checkpoint()
    forecast.agreement(scored).withColumn("scored_at", F.current_timestamp()).write.mode("append").parquet(
        table_path(target, AGREEMENT))
    return scored
