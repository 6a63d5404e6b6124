"""Schemas of the landed records and stored tables."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

RAW_MESSAGE = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("topic", StringType()),
    StructField("broker_time", TimestampType()),
    StructField("value", StringType()),
])

ANOMALY = StructType([
    StructField("id", LongType()), StructField("detected_at", TimestampType()),
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("service", StringType()), StructField("anomaly_type", StringType()),
    StructField("severity", StringType()), StructField("metric_name", StringType()),
    StructField("metric_value", DoubleType()), StructField("baseline_value", DoubleType()),
    StructField("threshold_value", DoubleType()), StructField("description", StringType()),
    StructField("resolved", BooleanType()), StructField("resolved_at", TimestampType()),
])

METRIC = StructType([
    StructField("id", LongType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("service", StringType()),
    StructField("request_count", LongType()), StructField("error_count", LongType()),
    StructField("error_rate", DoubleType()), StructField("avg_latency_ms", DoubleType()),
    StructField("p50_latency_ms", DoubleType()), StructField("p95_latency_ms", DoubleType()),
    StructField("p99_latency_ms", DoubleType()), StructField("created_at", TimestampType()),
])

SUMMARY = StructType([
    StructField("id", LongType()), StructField("created_at", TimestampType()),
    StructField("anomaly_id", LongType()), StructField("service", StringType()),
    StructField("time_window_start", TimestampType()), StructField("time_window_end", TimestampType()),
    StructField("summary", StringType()), StructField("possible_causes", StringType()),
    StructField("affected_metrics", StringType()), StructField("llm_model", StringType()),
])
