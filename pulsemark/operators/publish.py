"""Events back to wire-format messages.

A message is a JSON object with the keys event_time, service, endpoint,
latency_ms and status_code in that order; event_time is UTC with exactly six
fraction digits and a `Z`; absent values are written as JSON null.  Parsing
the messages again yields the same events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def to_messages(events: DataFrame) -> DataFrame:
    """kafka_partition, kafka_offset of the source record and the message value."""
    body = F.struct(
        F.date_format("event_time", WIRE_TIME_FORMAT).alias("event_time"),
        F.col("service").alias("service"),
        F.col("endpoint").alias("endpoint"),
        F.col("latency_ms").alias("latency_ms"),
        F.col("status_code").alias("status_code"),
    )
    return events.select("kafka_partition", "kafka_offset",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def write_text(messages: DataFrame, path: str) -> None:
    """One unkeyed message per line, as text files under a new folder `path`."""
    messages.select("value").write.mode("errorifexists").text(path)
