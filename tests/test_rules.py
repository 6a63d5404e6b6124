"""Detection rules at their boundaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pulsemark.config import Rules
from pulsemark.functions import time as T
from pulsemark.operators.baseline import rolling_baseline, service_baseline
from pulsemark.operators.detect import backfill_anomalies, detect_anomalies, drop_open
from pulsemark.operators.rules import attach_sla, score

SLA = [("checkout", 300.0), ("payments", 400.0), ("search", 150.0), ("draft", None)]


def sla(spark):
    return spark.createDataFrame(SLA, "service string, sla_ms double")


def scored(spark, rows):
    schema = ("service string, request_count bigint, error_rate double, avg_latency_ms double, "
              "baseline_error_rate double, baseline_latency_ms double")
    df = spark.createDataFrame(rows, schema)
    df = df.join(sla(spark), "service", "left").withColumn("sla_ms", F.coalesce("sla_ms", F.lit(200.0)))
    return {(r["service"], r["request_count"], r["error_rate"], r["avg_latency_ms"], r["anomaly_type"]):
            (r["severity"], r["description"], r["baseline_value"]) for r in score(df).collect()}


def test_error_surge_boundaries(spark):
    rows = [("any", 9, 1.0, 1.0, None, None), ("any", 20, 0.15, 1.0, None, None), ("any", 10, 0.2, 1.0, None, None),
            ("any", 100, 0.25, 1.0, None, None), ("any", 100, 0.30, 1.0, None, None), ("any", 100, 0.31, 1.0, None, None),
            ("any", 100, 0.07, 1.0, 0.02, None), ("any", 100, 0.10, 1.0, 0.02, None), ("any", 100, 0.13, 1.0, 0.02, None),
            ("any", 100, 0.01, 1.0, 0.0, None), ("any", 100, 0.0, 1.0, 0.0, None), ("any", 100, None, 1.0, None, None)]
    got = {k[1:3]: v[0] for k, v in scored(spark, rows).items() if k[4] == "error_surge"}
    assert got == {(10, 0.2): "medium", (100, 0.25): "high", (100, 0.30): "high", (100, 0.31): "critical",
                   (100, 0.07): "medium", (100, 0.10): "high", (100, 0.13): "critical", (100, 0.01): "critical"}


def test_latency_spike_boundaries(spark):
    rows = [("checkout", 10, 0.0, 600.0, None, 150.0), ("checkout", 10, 0.0, 900.0, None, 150.0),
            ("checkout", 10, 0.0, 1200.0, None, None), ("checkout", 10, 0.0, 1200.1, None, None),
            ("payments", 10, 0.0, 800.0, None, None), ("payments", 10, 0.0, 801.0, None, None),
            ("search", 10, 0.0, 300.0, None, None), ("search", 10, 0.0, 301.0, None, None),
            ("other", 10, 0.0, 400.0, None, None), ("other", 10, 0.0, 401.0, None, None),
            ("draft", 10, 0.0, 401.0, None, None)]
    got = {(k[0], k[3]): v[0] for k, v in scored(spark, rows).items() if k[4] == "latency_spike"}
    assert got == {("checkout", 900.0): "medium", ("checkout", 1200.0): "high", ("checkout", 1200.1): "critical",
                   ("payments", 801.0): "medium", ("search", 301.0): "medium", ("other", 401.0): "medium",
                   ("draft", 401.0): "medium"}


def test_two_rows_and_text(spark):
    got = scored(spark, [("search", 10, 0.5, 350.25, None, None), ("search", 10, 0.25, 1.0, 0.02, None),
                         ("checkout", 10, 0.0, 950.0, None, 150.0)])
    assert got[("search", 10, 0.5, 350.25, "latency_spike")][1] == "Avg latency 350.2ms exceeds threshold 300.0ms"
    assert got[("search", 10, 0.5, 350.25, "error_surge")][2] is None
    assert got[("search", 10, 0.25, 1.0, "error_surge")][1] == \
        "Error rate 25.00% exceeds threshold 6.00% (baseline: 2.00%)"
    assert got[("checkout", 10, 0.0, 950.0, "latency_spike")][1] == \
        "Avg latency 950.0ms exceeds threshold 600.0ms (baseline: 150.0ms)"


def test_attach_sla(spark):
    metrics = spark.createDataFrame([("checkout",), ("Checkout",), ("draft",), (None,), ("checkout",)], "service string")
    got = {r["service"]: (r["sla_ms"], r["latency_threshold_ms"], r["listed"]) for r in attach_sla(metrics, sla(spark)).collect()}
    assert got == {"checkout": (300.0, 600.0, True), "Checkout": (200.0, 400.0, False), "draft": (200.0, 400.0, True)}


METRIC_SCHEMA = ("id bigint, window_start timestamp, window_end timestamp, service string, request_count bigint, "
                 "error_rate double, avg_latency_ms double")


def metric_rows(spark, rows):
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def test_baseline_window_bounds(spark):
    noon = datetime(2026, 3, 2, 12, 0)
    starts = {1: noon - timedelta(minutes=5), 2: noon - timedelta(minutes=60), 3: noon - timedelta(minutes=6),
              4: noon - timedelta(minutes=61), 5: noon - timedelta(minutes=4)}
    rows = [(i, s, s + timedelta(minutes=1), "svc", 10, 0.01 * i, 100.0 * i) for i, s in starts.items()]
    base = service_baseline(metric_rows(spark, rows), T.to_micros(noon)).first()
    # 11:00 and 11:54 are baseline; 11:55 is recent; 10:59 and 11:56 neither.
    assert base["baseline_windows"] == 2
    assert abs(base["baseline_error_rate"] - 0.025) < 1e-12
    assert base["baseline_median_latency_ms"] == 250.0


def brute_rolling(rows):
    out = {}
    for rid, ws, _, svc, _, er, lat in rows:
        if svc is None:
            continue
        frame = [r for r in rows if r[3] == svc and timedelta(minutes=5) <= ws - r[1] <= timedelta(minutes=59)]
        ers = [r[5] for r in frame if r[5] is not None]
        lats = sorted(r[6] for r in frame if r[6] is not None)
        med = None
        if lats:
            n = len(lats)
            med = lats[n // 2] if n % 2 else (lats[n // 2 - 1] + lats[n // 2]) / 2
        out[rid] = (len(frame), sum(ers) / len(ers) if ers else None, sum(lats) / len(lats) if lats else None, med)
    return out


def test_rolling_baseline_matches_brute_force(spark):
    # Made-up history: two services, gaps, a repeated key, NULL values and
    # rows on both sides of hour buckets.
    t0 = datetime(2026, 3, 1, 22, 30)
    rows, rid = [], 0
    for m in range(0, 150, 1):
        for svc in ("a", "b"):
            if (m * 7 + len(svc)) % 5 == 0:
                continue
            rid += 1
            ws = t0 + timedelta(minutes=m)
            er = None if m % 17 == 0 else (m % 9) / 100.0
            lat = None if m % 13 == 0 else float(100 + (m * 37) % 50)
            rows.append((rid, ws, ws + timedelta(minutes=1), svc, 10, er, lat))
    rows.append((rid + 1, t0 + timedelta(minutes=70), t0 + timedelta(minutes=71), "a", 10, 0.5, 900.0))
    rows.append((rid + 2, t0 + timedelta(minutes=70), t0 + timedelta(minutes=71), None, 10, 0.5, 900.0))
    got = {r["metric_id"]: (r["baseline_windows"], r["baseline_error_rate"], r["baseline_latency_ms"],
                            r["baseline_median_latency_ms"]) for r in rolling_baseline(metric_rows(spark, rows)).collect()}
    want = brute_rolling(rows)
    assert set(got) == set(want)
    for k, (n, er, lat, med) in want.items():
        g = got[k]
        assert g[0] == n
        for a, b in zip(g[1:], (er, lat, med)):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_rolling_equals_point_baseline(spark):
    t0 = datetime(2026, 3, 2, 0, 0)
    rows = [(i, t0 + timedelta(minutes=i), t0 + timedelta(minutes=i + 1), "s", 10, i / 1000.0, float(i)) for i in range(90)]
    df = metric_rows(spark, rows)
    rolling = {r["metric_id"]: r for r in rolling_baseline(df).collect()}
    for i in (4, 5, 30, 89):
        point = service_baseline(df, T.to_micros(t0 + timedelta(minutes=i + 1))).collect()
        r = rolling[i]
        if not point:
            assert r["baseline_windows"] == 0
        else:
            assert point[0]["baseline_windows"] == r["baseline_windows"]
            assert abs(point[0]["baseline_latency_ms"] - r["baseline_latency_ms"]) < 1e-9


def test_open_anomalies_suppress(spark):
    ws = datetime(2026, 3, 2, 0, 0)
    cand = spark.createDataFrame([(ws, "s", "error_surge", 1), (ws, "t", "error_surge", 2), (ws, "u", "error_surge", 3)],
                                 "window_start timestamp, service string, anomaly_type string, n int")
    log = spark.createDataFrame([(ws, "s", "error_surge", False), (ws, "t", "error_surge", True),
                                 (ws, "u", "error_surge", None)],
                                "window_start timestamp, service string, anomaly_type string, resolved boolean")
    assert sorted(r["n"] for r in drop_open(cand, log).collect()) == [2, 3]


def test_detect_is_idempotent_after_append(spark):
    t0 = datetime(2026, 3, 2, 0, 0)
    rows = [(i, t0 + timedelta(minutes=i), t0 + timedelta(minutes=i + 1), "checkout", 50, 0.01, 100.0) for i in range(60)]
    rows += [(100, t0 + timedelta(minutes=58), t0 + timedelta(minutes=59), "checkout", 50, 0.5, 2000.0),
             (101, t0 + timedelta(minutes=58), t0 + timedelta(minutes=59), "checkout", 50, 0.4, 1900.0)]
    m = metric_rows(spark, rows)
    as_of = T.to_micros(t0 + timedelta(minutes=60))
    empty = spark.createDataFrame([], "window_start timestamp, service string, anomaly_type string, resolved boolean")
    first = detect_anomalies(m, sla(spark), empty, as_of)
    got = first.collect()
    assert sorted(r["anomaly_type"] for r in got) == ["error_surge", "latency_spike"]
    # Equal keys keep the result of the greatest metric id (101).
    assert sorted(r["metric_value"] for r in got) == [0.4, 1900.0]
    log = first.select("window_start", "service", "anomaly_type", "resolved")
    assert detect_anomalies(m, sla(spark), log, as_of).count() == 0


def test_backfill_uses_window_end_and_rules(spark):
    t0 = datetime(2026, 3, 2, 0, 0)
    rows = [(i, t0 + timedelta(minutes=i), t0 + timedelta(minutes=i + 1), "search", 20, 0.01, 50.0) for i in range(30)]
    rows.append((99, t0 + timedelta(minutes=30), t0 + timedelta(minutes=31), "search", 20, 0.2, 50.0))
    out = backfill_anomalies(metric_rows(spark, rows), sla(spark), Rules()).collect()
    assert len(out) == 1
    r = out[0]
    assert r["metric_id"] == 99 and r["detected_at"] == t0 + timedelta(minutes=31)
    assert r["severity"] == "critical" and r["resolved"] is False and r["resolved_at"] is None
