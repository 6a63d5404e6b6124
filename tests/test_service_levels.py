"""Service-level jobs and alert notices against plain versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pulsemark.operators import service_levels
from pulsemark.plans import incidents as incident_jobs, ingest, service_levels as jobs

NOON = datetime(2026, 3, 2, 12)
at = lambda seconds: NOON + timedelta(seconds=seconds)


def test_daily_report_counts_every_request(spark, sf001):
    from pulsemark.sources.tables import Store

    targets = {r.service: r for r in Store(spark, sf001).sla_targets.collect()}
    spans = defaultdict(list)
    for i in incident_jobs.group_incidents(spark, sf001).collect():
        spans[i.service].append((i.started_at, i.ended_at))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for e in ingest.parse_events(spark, sf001).collect():
        target = targets.get(e.service)
        sla = 200.0 if target is None or target.sla_ms is None else target.sla_ms
        slow = not e.is_error and e.latency_ms is not None and e.latency_ms > sla
        covered = any(a <= e.event_time < b for a, b in spans[e.service])
        row = expected[e.event_time.date(), e.service, target and target.owner_team, sla]
        for i, more in enumerate((1, e.is_error, slow, bool(e.is_error or slow) and not covered)):
            row[i] += more
    found = jobs.sla_report(spark, sf001).collect()
    assert {(r.day, r.service, r.owner_team, r.sla_ms):
            [r.requests, r.failed_requests, r.slow_requests, r.undetected_requests] for r in found} == dict(expected)
    assert all(r.good_share == pytest.approx(1 - (r.failed_requests + r.slow_requests) / r.requests) for r in found)


def plain_silences(events: list[tuple], end: datetime) -> set[tuple]:
    times, found = defaultdict(list), set()
    for service, time in events:
        times[service].append(time)
    for service, seen in times.items():
        seen.sort()
        for before, after in zip(seen, [*seen[1:], None]):
            length = (after or end) - before
            if length > timedelta(minutes=2):
                n = sum(before - timedelta(minutes=60) < t <= before for t in seen)
                found.add((service, before, after, n, round(n / 60 * length.total_seconds() / 60, 6)))
    return found


def rounded(rows) -> set[tuple]:
    return {(*tuple(r)[:4], round(r.missed_requests, 6)) for r in rows}


def test_silences_of_odd_services(spark):
    events = [("a", at(0)), ("a", at(120)), ("a", at(241)), ("a", at(241)), ("once", at(50)), ("ahead", at(9000)),
              *(("hour", at(s)) for s in (0, 1, 30, 59, 60, 119, 3600, 3630, 3660, 3719, 7260))]
    table = spark.createDataFrame(events, "service string, event_time timestamp")
    assert rounded(service_levels.find_silences(table, at(7300)).collect()) == plain_silences(events, at(7300))
    assert service_levels.find_silences(table.limit(0), None).count() == 0


def test_silences_of_landed_telemetry(spark, sf001):
    from pulsemark.operators import parse
    from pulsemark.sources.tables import Store

    rows = parse.parse_events(Store(spark, sf001).raw_messages, keep_broker_time=True).collect()
    end = max(r.event_time for r in rows if r.event_time <= r.broker_time)
    found = rounded(jobs.find_silent_services(spark, sf001).collect())
    assert found == plain_silences([(r.service, r.event_time) for r in rows], end) and found
