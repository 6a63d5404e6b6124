"""Window metrics, ids, the metrics merge and the late-event audit."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pulsemark.operators.late import late_event_audit
from pulsemark.operators.merge import merge_metrics
from pulsemark.operators.metrics import assign_metric_ids, window_metrics

T0 = datetime(2026, 3, 2, 0, 0)
ESCHEMA = ("kafka_partition int, kafka_offset bigint, event_time timestamp, service string, latency_ms int, "
           "status_code int, is_error int, broker_time timestamp")


def events(spark, rows):
    return spark.createDataFrame(rows, ESCHEMA)


def test_window_bounds_and_measures(spark):
    rows = [(0, 1, T0 + timedelta(seconds=59, microseconds=999999), "s", 10, 200, 0, T0),
            (0, 2, T0 + timedelta(minutes=1), "s", None, 500, 1, T0),
            (0, 3, T0 + timedelta(minutes=1, seconds=1), "s", 0, None, 0, T0),
            (0, 4, T0, "S", 5, 429, 1, T0)]
    got = {(r["window_start"], r["service"]): r for r in window_metrics(events(spark, rows)).collect()}
    a = got[(T0, "s")]
    assert (a["request_count"], a["error_count"], a["p50_latency_ms"]) == (1, 0, 10.0)
    b = got[(T0 + timedelta(minutes=1), "s")]
    assert (b["request_count"], b["error_count"], b["error_rate"], b["avg_latency_ms"], b["p99_latency_ms"]) == \
        (2, 1, 0.5, 0.0, 0.0)
    assert got[(T0, "S")]["error_rate"] == 1.0


def test_percentile_rank_and_partitioning(spark):
    rng = random.Random(7)
    lat = [rng.randint(1, 5000) for _ in range(2500)]
    rows = [(i % 3, i, T0 + timedelta(seconds=i % 60), "s", v, 200, 0, T0) for i, v in enumerate(lat)]
    df = events(spark, rows)
    one = window_metrics(df).first()
    many = window_metrics(df.repartition(7)).first()
    s = sorted(lat)
    n = len(s)
    for q, col in ((0.5, "p50_latency_ms"), (0.95, "p95_latency_ms"), (0.99, "p99_latency_ms")):
        exact = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(s) if v == one[col]]
        assert any(abs(r - exact) <= n / 1000 + 1 for r in ranks)
        assert one[col] == many[col]
    assert one["request_count"] == many["request_count"] == n


def test_ids_stable_and_distinct(spark):
    rows = [(0, i, T0 + timedelta(minutes=i % 50), svc, 1, 200, 0, T0) for i in range(200) for svc in ("a", "b", "a ")]
    m = assign_metric_ids(window_metrics(events(spark, rows)))
    ids = {(r["window_start"], r["service"]): r["id"] for r in m.collect()}
    assert len(set(ids.values())) == len(ids) == 150
    part = assign_metric_ids(window_metrics(events(spark, rows[:40]).repartition(3)))
    for r in part.collect():
        assert ids[(r["window_start"], r["service"])] == r["id"]
    assert min(ids.values()) >= 1 << 62


MCOLS = ("id bigint, window_start timestamp, window_end timestamp, service string, request_count bigint, "
         "error_count bigint, error_rate double, avg_latency_ms double, p50_latency_ms double, p95_latency_ms double, "
         "p99_latency_ms double, created_at timestamp")


def test_merge_rules_and_replay(spark):
    e = T0 + timedelta(minutes=1)
    old = spark.createDataFrame([
        (1, T0, e, "s", 1, 0, 0.0, 1.0, 1.0, 1.0, 1.0, T0 + timedelta(hours=2)),
        (2, T0, e, "s", 2, 0, 0.0, 2.0, 2.0, 2.0, 2.0, T0 + timedelta(hours=1)),
        (3, T0, e, None, 3, 0, 0.0, 3.0, 3.0, 3.0, 3.0, T0),
        (4, T0 + timedelta(minutes=5), e, "s", 4, 0, 0.0, 4.0, 4.0, 4.0, 4.0, T0),
        (5, T0 + timedelta(minutes=5), e, "s", 5, 0, 0.0, 5.0, 5.0, 5.0, 5.0, T0)], MCOLS)
    new = spark.createDataFrame([(T0, e, "s", 9, 1, 1 / 9, 9.0, 9.0, 9.0, 9.0),
                                 (T0 + timedelta(minutes=2), T0 + timedelta(minutes=3), "s", 7, 0, 0.0, 7.0, 7.0, 7.0, 7.0)],
                                "window_start timestamp, window_end timestamp, service string, request_count bigint, "
                                "error_count bigint, error_rate double, avg_latency_ms double, p50_latency_ms double, "
                                "p95_latency_ms double, p99_latency_ms double")
    run = T0 + timedelta(days=1)
    merged = merge_metrics(old, new, F.lit(run))
    got = sorted(merged.collect(), key=lambda r: (r["window_start"], r["service"] or "", r["id"]))
    assert [(r["id"], r["request_count"]) for r in got if r["window_start"] == T0 and r["service"] == "s"] == [(2, 9)]
    assert sorted(r["id"] for r in got if r["request_count"] in (3, 4, 5)) == [3, 4, 5]
    fresh = [r for r in got if r["request_count"] == 7][0]
    assert fresh["created_at"] == run and fresh["id"] >= 1 << 62
    again = merge_metrics(merged, new, F.lit(run + timedelta(days=1)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def brute_late(rows, delay=timedelta(minutes=2)):
    order = sorted(rows, key=lambda r: (r[7], r[0], r[1]))
    out, seen_max = {}, None
    for r in order:
        ws = r[2].replace(second=0, microsecond=0)
        we = ws + timedelta(minutes=1)
        late = seen_max is not None and seen_max >= we + delay
        k = (ws, r[3])
        n, l, d = out.get(k, (0, 0, None))
        dl = (r[7] - r[2]).total_seconds()
        out[k] = (n + 1, l + int(late), dl if d is None else max(d, dl))
        seen_max = r[2] if seen_max is None else max(seen_max, r[2])
    return out


def test_late_audit_matches_brute_force(spark):
    # Made-up arrivals: mostly in order, some minutes late, a few stamped
    # ahead of the broker, and equal broker times split by partition/offset.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        et = T0 + timedelta(seconds=i * 3 + rng.randint(0, 2))
        lag = timedelta(seconds=rng.choice([1, 1, 1, 2, 200, 400, -30]))
        bt = et + lag
        if i % 37 == 0:
            bt = T0 + timedelta(seconds=i * 3)
        rows.append((i % 2, i, et, rng.choice(["a", "b"]), 1, 200, 0, bt.replace(microsecond=0)))
    got = {(r["window_start"], r["service"]): (r["events"], r["late_events"], r["max_delay_seconds"])
           for r in late_event_audit(events(spark, rows)).collect()}
    want = brute_late(rows)
    assert set(got) == set(want)
    for k, (n, l, d) in want.items():
        assert got[k][0] == n and got[k][1] == l and abs(got[k][2] - d) < 1e-6, k
    assert sum(v[1] for v in want.values()) > 0


def test_a_percentile_of_zero_can_be_null(spark):
    df = spark.sql("SELECT timestamp '2026-03-02 12:00:00' AS event_time, 'a' AS service, latency_ms, 0 AS is_error "
                   "FROM VALUES (0), (0), (0), (9) AS t(latency_ms)")
    assert tuple(window_metrics(df).first())[-3:] == (0.0, 9.0, 9.0)
    row = window_metrics(df, zero_as_null=True).first()
    assert tuple(row)[-3:] == (None, 9.0, 9.0) and row.avg_latency_ms == 2.25
