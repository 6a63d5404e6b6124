"""Decoding landed messages: accepted forms, rejects and their reasons."""

from __future__ import annotations

from datetime import datetime

from pulsemark.operators.parse import METRIC_EVENT_COLUMNS, decode, parse_events, reject_events
from pulsemark.operators.publish import to_messages

SCHEMA = "kafka_partition int, kafka_offset bigint, topic string, broker_time timestamp, value string"
T0 = datetime(2026, 3, 2, 0, 0, 0)


def raw(spark, values, topic="raw_events"):
    rows = [(0, i, topic, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def msg(time='"2026-03-05T07:21:40.118204Z"', service='"checkout"', latency="12", status="200", extra=""):
    parts = []
    if time is not None:
        parts.append(f'"event_time": {time}')
    if service is not None:
        parts.append(f'"service": {service}')
    parts.append('"endpoint": "/api/x"')
    if latency is not None:
        parts.append(f'"latency_ms": {latency}')
    if status is not None:
        parts.append(f'"status_code": {status}')
    return "{" + ", ".join(parts) + extra + "}"


def by_offset(df):
    return {r["kafka_offset"]: r for r in df.collect()}


def test_time_forms(spark):
    values = [msg(), msg(time='"2026-03-05T07:21:40.118204+00:00Z"'), msg(time='"2026-03-05T07:21:40Z"'),
              msg(time='"2026-03-05T07:21:40.2+05:30"'), msg(time='"2026-03-05 07:21:40Z"'), msg(time="null"),
              msg(time="17"), msg(time=None), msg(time='"2026-02-30T00:00:00Z"'), msg(time='"2026-03-05T07:21:40.1234567Z"')]
    ok = by_offset(parse_events(raw(spark, values)))
    assert ok[0]["event_time"] == datetime(2026, 3, 5, 7, 21, 40, 118204)
    assert ok[2]["event_time"] == datetime(2026, 3, 5, 7, 21, 40)
    assert ok[3]["event_time"] == datetime(2026, 3, 5, 1, 51, 40, 200000)
    assert set(ok) == {0, 2, 3}
    bad = by_offset(reject_events(raw(spark, values)))
    assert {k: r["reason"] for k, r in bad.items()} == {k: "bad_time" for k in (1, 4, 5, 6, 7, 8, 9)}


def test_not_json_and_service(spark):
    values = ["", None, "not json", '{"event_time": "2026-03-02T00:04:48.35793', "[1, 2]", '"text"',
              msg(service=None), msg(service="null"), msg(service="5"), msg(service='" Search\\t"'),
              msg() + " trailing", msg(service='"caf\\u00e9"')]
    bad = {k: r["reason"] for k, r in by_offset(reject_events(raw(spark, values))).items()}
    assert bad == {0: "not_json", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json",
                   6: "no_service", 7: "no_service", 8: "no_service", 10: "not_json"}
    ok = by_offset(parse_events(raw(spark, values)))
    assert ok[9]["service"] == " Search\t"
    assert ok[11]["service"] == "café"


def test_numbers_and_errors(spark):
    values = [msg(latency="1.5"), msg(latency='"7"'), msg(latency="99999999999"), msg(latency="-3"),
              msg(latency="5.0"), msg(latency="1e3"), msg(status="399"), msg(status="400"), msg(status="429"),
              msg(status=None), msg(status='"500"'), msg(latency="2147483647")]
    ok = by_offset(parse_events(raw(spark, values)))
    assert [ok[i]["latency_ms"] for i in range(6)] == [None, None, None, -3, None, None]
    assert ok[11]["latency_ms"] == 2147483647
    assert [ok[i]["is_error"] for i in range(6, 11)] == [0, 1, 1, 0, 0]
    assert ok[10]["status_code"] is None


def test_copies_count_once_and_other_topics_ignored(spark):
    rows = [(0, 1, "raw_events", T0, msg()), (0, 1, "raw_events", T0, msg()), (1, 1, "raw_events", T0, msg()),
            (0, 2, "audit_trail", T0, '{"actor": "u-1"}')]
    df = spark.createDataFrame(rows, SCHEMA)
    assert parse_events(df).count() == 2
    assert reject_events(df).count() == 0


def test_key_names_are_exact(spark):
    values = ['{"Event_Time": "2026-03-05T07:21:40Z", "service": "a"}', '{"event_time": "2026-03-05T07:21:40Z", "Service": "a"}']
    bad = {k: r["reason"] for k, r in by_offset(reject_events(raw(spark, values))).items()}
    assert bad == {0: "bad_time", 1: "no_service"}


def test_publish_round_trip(spark):
    values = [msg(), msg(latency=None), msg(service='"caf\\u00e9 \\"x\\""'), msg(time='"2026-03-05T07:21:40.2+05:30"')]
    events = parse_events(raw(spark, values))
    messages = to_messages(events).collect()
    back = spark.createDataFrame([(r["kafka_partition"], r["kafka_offset"], "raw_events", T0, r["value"]) for r in messages],
                                 SCHEMA)
    cols = ["kafka_offset", "event_time", "service", "endpoint", "latency_ms", "status_code"]
    assert sorted(parse_events(back).select(*cols).collect()) == sorted(events.select(*cols).collect())
    assert all('"latency_ms":' in r["value"] for r in messages)
    assert messages[0]["value"].startswith('{"event_time":"')


def test_only_one_whole_json_object_is_a_message(spark):
    # Made-up malformed messages: each is almost JSON.
    good = msg()
    broken = [good.replace('"service"', "'service'"), good + good, good + " junk }", good + "," + good, "[" + good + "]",
              msg(latency="NaN"), good[:-1], "", "{}}"]
    rejected = by_offset(reject_events(raw(spark, [*broken, msg(time='"2026-03-05T07:21:40Z\\n"')])))
    assert {k: r["reason"] for k, r in rejected.items()} == {k: "not_json" for k in range(9)} | {9: "bad_time"}


def test_a_repeated_key_in_a_nested_value_only_loses_that_value(spark):
    row = by_offset(parse_events(raw(spark, [msg(latency='{"a": 1, "a": 2}'), msg() + " \n"])))
    assert row[0]["latency_ms"] is None and row[1]["latency_ms"] == 12


def test_only_the_wanted_fields_are_read_and_they_are_the_same(spark):
    # Made-up messages; in the last two a field is repeated, and its last value counts.
    values = [msg(), msg(latency='"7"'), msg(status="2147483648"), msg(service="5"), "not json",
              msg(extra=', "latency_ms": "7"'), msg(extra=', "latency_ms": 8')]
    whole = decode(raw(spark, values))
    for columns, read in ((METRIC_EVENT_COLUMNS, {"latency_ms", "status_code", "is_error"}), ([], set())):
        part = decode(raw(spark, values), columns=columns)
        assert set(whole.columns) - set(part.columns) == {"endpoint", "latency_ms", "status_code", "is_error"} - read
        assert by_offset(part) == by_offset(whole.select(*part.columns))
    assert [r["latency_ms"] for r in whole.orderBy("kafka_offset").collect()] == [12, None, 12, 12, None, None, 8]
