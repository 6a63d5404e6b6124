"""Decoding landed telemetry messages.

A landed record is (kafka_partition, kafka_offset, topic, broker_time,
value).  A telemetry message is a JSON object with the fields event_time,
service, endpoint, latency_ms and status_code.  Decoding goes through
Spark's VARIANT type, which keeps each JSON value's type, so that a quoted
number, a fraction or an out-of-range integer is told apart from a JSON
integer without any Python on the executors.

A record is accepted when its value is a JSON object, event_time is a string
`yyyy-MM-ddTHH:mm:ss[.f{1,6}](Z|+HH:MM|-HH:MM)` naming a real instant, and
service is a JSON string.  Everything else is rejected with the first reason
that applies: not_json, bad_time, no_service.  latency_ms and status_code are
kept only when they are JSON integers within INT range; endpoint only when it
is a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.config import TELEMETRY_TOPIC

RECORD_KEY = ["kafka_partition", "kafka_offset"]

EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# A known producer fault: a Z after a numeric zone.
DOUBLED_ZONE = r"([+-]\d{2}:\d{2})Z\z"
# A JSON text whose first non-blank character is `{` is an object.
OBJECT_START = r"^[ \t\n\r]*\{"

EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "event_time", "service", "endpoint",
                 "latency_ms", "status_code", "is_error"]
# What window metrics need: the record key plus the measured fields.  Fewer
# columns make the de-duplication shuffle smaller (endpoints can be long).
METRIC_EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "event_time", "service", "latency_ms", "is_error"]


# A value is parsed as the first of two elements of an array.  The second has the
# value's own digest, which no text can hold itself, so what follows a whole
# JSON value can't pass for a part of it.  The wire fields are read as VARIANT so
# that each keeps its JSON type, but for event_time: only a string can look like a time.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _typed(field: Column, json_type: str) -> Column:
    """A VARIANT field as the Spark type of the same name when its JSON type is
    `json_type`, else NULL.  Any other Spark type would be cast to value by value, which is slow."""
    return F.when(F.schema_of_variant(field) == json_type, F.try_variant_get(field, "$", json_type))


def flag_errors(status_code: Column) -> Column:
    """1 when status_code >= 400, else 0 (NULL gives 0)."""
    return F.when(status_code >= 400, F.lit(1)).otherwise(F.lit(0))


def decode(raw: DataFrame, topic: str | None = TELEMETRY_TOPIC, repair_zone: bool = False,
           columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Decode every record of `topic` (all topics when None); with
    `repair_zone`, times with a doubled zone are read without the extra Z.

    Returns the record columns plus `reason`, which is NULL for accepted
    records, and the event fields.  Of these, endpoint, latency_ms, status_code
    and is_error are read only if `columns` has them.  Records are not
    de-duplicated here.

    The work is split into projection layers (parse once, type the fields
    once, then derive the reason) so that no expression is evaluated twice.
    """
    if topic is not None:
        raw = raw.filter(F.col("topic") == F.lit(topic))
    record = ["kafka_partition", "kafka_offset", "broker_time", "value"]
    value = F.col("value")
    digest = F.md5(value.cast("binary"))
    extra = [c for c in ("endpoint", "latency_ms", "status_code") if c in columns or c == "status_code" and "is_error" in columns]
    fields = "event_time string, " + ", ".join(f"{c} variant" for c in ("service", *extra))
    parsed = raw.select(*record, digest.alias("digest"), F.from_json(
        F.concat(F.lit("["), value, F.lit(',{"digest":"'), digest, F.lit('"}]')), f"array<struct<{fields}, digest string>>", _STRICT).alias("j"))
    j = F.get("j", F.lit(0))
    typed = parsed.select(
        *record,
        ((F.size("j") == 2) & (F.get("j", F.lit(1))["digest"] == F.col("digest")) & j.isNotNull()
         & F.regexp_like(value, F.lit(OBJECT_START))).alias("is_object"),
        j["event_time"].alias("time_text"), _typed(j["service"], "STRING").alias("service"),
        *[(_typed(j[c], "STRING") if c == "endpoint" else _typed(j[c], "BIGINT").try_cast("int")).alias(c) for c in extra],
    )
    time_text = F.col("time_text")
    if repair_zone:
        time_text = F.regexp_replace(time_text, DOUBLED_ZONE, "$1")
    timed = typed.select(
        *record, "is_object", "service", *extra,
        F.when(F.regexp_like(time_text, F.lit(EVENT_TIME_PATTERN)),
               time_text.try_cast("timestamp")).alias("event_time"),
    )
    reason = (F.when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit("not_json"))
              .when(F.col("event_time").isNull(), F.lit("bad_time"))
              .when(F.col("service").isNull(), F.lit("no_service")))
    flag = [flag_errors(F.col("status_code")).alias("is_error")] if "is_error" in columns else []
    decoded = F.struct(reason.alias("reason"), "event_time", "service", *extra, *flag)
    # inline() is a barrier for filter push-down: a filter on `reason` would
    # otherwise be pushed below these projections and repeat the parsing.
    return timed.select(*record, F.inline(F.array(decoded)))


def parse_events(raw: DataFrame, topic: str | None = TELEMETRY_TOPIC,
                 keep_broker_time: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Accepted telemetry events, one row per distinct record.

    A record landed twice (same partition and offset, identical columns)
    counts once; the same message at another offset counts again.  The
    de-duplication groups on all kept columns: copies are identical, so this
    is the same as grouping on the record key, and it stays a hash aggregate
    with map-side combining (no sort, no first()).
    """
    cols = list(columns or EVENT_COLUMNS) + (["broker_time"] if keep_broker_time else [])
    return decode(raw, topic, columns=cols).filter(F.col("reason").isNull()).select(*cols).distinct()


def reject_events(raw: DataFrame, topic: str | None = TELEMETRY_TOPIC) -> DataFrame:
    """Records that parse_events refuses, each once, with value, broker_time and reason."""
    return (decode(raw, topic, columns=[]).filter(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "broker_time", "value", "reason")
            .distinct())


def recover_events(rejects: DataFrame) -> DataFrame:
    """The events in refused records whose only fault is a doubled time zone."""
    faulty = rejects.filter(F.col("reason") == "bad_time").drop("reason")
    return decode(faulty, None, repair_zone=True).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS).distinct()
