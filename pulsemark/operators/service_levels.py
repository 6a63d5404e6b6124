"""What services promised and what they kept: daily reports, silences, and how
other thresholds would have judged the same traffic.

Raw events are combined into short stretches of time before anything is
ordered, so a busy service costs no more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.config import Rules
from pulsemark.operators.baseline import rolling_baseline
from pulsemark.operators.incidents import GAP, MINUTE
from pulsemark.operators.rules import ERROR_SURGE, LATENCY_SPIKE, score, with_sla

MULTIPLIERS = (1.5, 2.0, 3.0, 4.0, 5.0)
SILENCE, BEFORE = timedelta(minutes=2), timedelta(minutes=60)


def sla_report(events: DataFrame, sla_targets: DataFrame, incidents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per UTC day and service: requests, those that failed or were slower than
    the SLA, the share served well, and the bad ones outside every incident.

    Incidents begin and end on full minutes, and so are looked up by minute."""
    slow = (F.col("is_error") == 0) & (F.col("latency_ms") > F.col("sla_ms"))
    minutes = with_sla(events, sla_targets, rules).groupBy(
        "service", "sla_ms", F.date_trunc("minute", "event_time").alias("minute")).agg(
            F.count("*").alias("requests"), F.sum("is_error").alias("failed"), F.count_if(slow).alias("slow"))
    detected = incidents.select("service", F.lit(True).alias("detected"), F.explode(
        F.sequence("started_at", F.col("ended_at") - F.lit(MINUTE), F.lit(MINUTE))).alias("minute"))
    missed = F.when(F.col("detected").isNull(), F.col("failed") + F.col("slow")).otherwise(0)
    days = minutes.join(detected, ["service", "minute"], "left").groupBy(
        F.to_date("minute").alias("day"), "service", "sla_ms").agg(
            F.sum("requests").alias("requests"), F.sum("failed").cast("long").alias("failed_requests"),
            F.sum("slow").alias("slow_requests"), F.sum(missed).cast("long").alias("undetected_requests"))
    good = F.col("requests") - F.col("failed_requests") - F.col("slow_requests")
    return days.join(sla_targets.select("service", "owner_team"), "service", "left").select(
        "day", "service", "owner_team", "sla_ms", "requests", "failed_requests", "slow_requests",
        (good / F.col("requests")).alias("good_share"), "undetected_requests")


def find_silences(events: DataFrame, end, longest: timedelta = SILENCE) -> DataFrame:
    """Stretches of more than `longest` without an event of a service, up to the
    timestamp `end`, and how many requests the hour before lets expect in them.

    No silence fits into a stretch as long as `longest`, so only the first and
    last event of each such stretch are put in order.  Requests of the hour
    before are summed from stretches, less those in the oldest one that came
    before the hour."""
    micros = lambda span: span // timedelta(microseconds=1)
    stretch = lambda at: F.floor(at / F.lit(micros(longest)))
    timed = events.select("service", F.unix_micros("event_time").alias("at")).withColumn("stretch", stretch(F.col("at")))
    stretches = timed.groupBy("service", "stretch").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("requests"))
    order = Window.partitionBy("service").orderBy("last")
    hour = order.rangeBetween(1 - micros(BEFORE), 0)
    until = F.coalesce("next", F.unix_micros(F.lit(end).cast("timestamp")))
    silences = stretches.select(
        "service", "last", F.lead("first").over(order).alias("next"), F.sum("requests").over(hour).alias("held"),
        F.min("first").over(hour).alias("oldest")).withColumn("length", until - F.col("last")).filter(
            F.col("length") > micros(longest)).withColumn("since", F.col("last") - micros(BEFORE))
    cut = silences.filter("oldest <= since").select("service", "last", "since", stretch(F.col("since")).alias("stretch"))
    early = cut.join(timed, ["service", "stretch"]).filter("at <= since").groupBy("service", "last").agg(
        F.count("*").alias("early"))
    before = F.col("held") - F.coalesce("early", F.lit(0))
    return silences.join(early, ["service", "last"], "left").select(
        "service", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_until"),
        before.alias("requests_before"), (before / 60 * (F.col("length") / micros(MINUTE))).alias("missed_requests"))


def tune_thresholds(windows: DataFrame, sla_targets: DataFrame, multipliers: Sequence[float] = MULTIPLIERS,
                    gap: timedelta = GAP, rules: Rules = Rules()) -> DataFrame:
    """For each rule, multiplier and service: the anomalies, critical ones and
    alerts there would have been.  Baselines are computed once for all settings."""
    judged = with_sla(rolling_baseline(windows, rules), sla_targets, rules).checkpoint()
    found = reduce(DataFrame.unionByName, [
        score(judged, replace(rules, error_multiplier=m, latency_multiplier=m)).select(
            "anomaly_type", F.lit(float(m)).alias("multiplier"), "service", "window_start", "severity")
        for m in dict.fromkeys(multipliers)])
    key = ["anomaly_type", "multiplier", "service"]
    previous = F.lag("window_start").over(Window.partitionBy(*key).orderBy("window_start"))
    opens = previous.isNull() | (F.col("window_start") > previous + F.lit(gap))
    counts = found.withColumn("opens", opens).groupBy(*key).agg(
        F.count("*").alias("anomalies"), F.count_if(F.col("severity") == "critical").alias("critical_anomalies"),
        F.count_if("opens").alias("alerts"))
    settings = judged.select("service").distinct().select(
        "service", F.explode(F.array(F.lit(ERROR_SURGE), F.lit(LATENCY_SPIKE))).alias("anomaly_type")).select(
            "*", F.explode(F.array(*[F.lit(float(m)) for m in dict.fromkeys(multipliers)])).alias("multiplier"))
    return settings.join(counts, key, "left").select(
        *key, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("anomalies", "critical_anomalies", "alerts")])
