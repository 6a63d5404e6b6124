"""Events a watermark would drop.

An event is late for a watermark of `delay` when some event that arrived
before it (arrival order: broker_time, kafka_partition, kafka_offset) has
event_time >= its window_end + delay.

A running maximum over the global arrival order would need one sorted task.
Instead, note that window ends are whole minutes, so the question "did any
earlier arrival have event_time >= T" only needs, for every minute boundary
T, the first arrival position among events with event_time >= T.  That is a
suffix minimum over one row per event-time minute, computed from a
per-minute partial aggregate; the events then meet it by an equi-join on T.
The side table grows with the time span in minutes, not with the number of
events, and no step sorts or groups raw events by a hot key.
"""

from __future__ import annotations

from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pos(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}broker_time").alias("b"), F.col(f"{prefix}kafka_partition").alias("p"),
                    F.col(f"{prefix}kafka_offset").alias("o"))


def first_arrival_at_or_after(events: DataFrame, boundaries: DataFrame, grain: int = 60_000_000) -> DataFrame:
    """For each instant `t` in `boundaries`, the earliest arrival position among
    events with event_time >= t (NULL when none).  Every `t` is a multiple of
    `grain` microseconds."""
    start = F.timestamp_micros(F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(grain)))
    per_minute = (events.groupBy(start.alias("t"))
                  .agg(F.min(_pos()).alias("first")))
    probes = boundaries.select("t", F.lit(None).cast(per_minute.schema["first"].dataType).alias("first"))
    marked = per_minute.withColumn("_probe", F.lit(False)).unionByName(probes.withColumn("_probe", F.lit(True)))
    # Suffix minimum in descending time; a probe at t sees every minute >= t.
    suffix = Window.orderBy(F.col("t").desc(), F.col("_probe").asc()).rowsBetween(Window.unboundedPreceding, 0)
    return (marked.withColumn("first_after", F.min("first").over(suffix))
            .filter("_probe").select("t", "first_after"))


def flag_late(events: DataFrame, delay: timedelta = timedelta(minutes=2), window: str = "1 minute") -> DataFrame:
    """Events with window_start/window_end and `late`, for a watermark of `delay`."""
    micros = delay // timedelta(microseconds=1)
    w = F.window("event_time", window)
    ev = events.select("*", w.start.alias("window_start"), w.end.alias("window_end"))
    ev = ev.withColumn("_t", F.timestamp_micros(F.unix_micros("window_end") + micros))
    boundaries = ev.select(F.col("_t").alias("t")).distinct()
    first = first_arrival_at_or_after(events, boundaries, gcd(60_000_000, micros)).withColumnRenamed("t", "_t")
    joined = ev.join(first, "_t", "left")
    late = F.coalesce(F.col("first_after") < _pos(), F.lit(False))
    return joined.withColumn("late", late).drop("_t", "first_after")


def late_event_audit(events: DataFrame, delay: timedelta = timedelta(minutes=2)) -> DataFrame:
    """Per (window_start, service): events, late_events and max_delay_seconds
    (greatest broker_time - event_time; negative when clocks run ahead)."""
    flagged = flag_late(events, delay)
    delay_s = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return flagged.groupBy("window_start", "service").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("late").alias("late_events"),
        F.max(delay_s).alias("max_delay_seconds"))
