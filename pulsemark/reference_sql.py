"""Reference SQL (DuckDB dialect) that states what the queries return.

Each constant restates one query over views named after the tables
(raw_messages, sla_targets, metric_history, anomaly_log, summary_log,
model_replies) with default parameters.  Tests run them with DuckDB and
compare the Spark results.  Timestamps are returned without a zone, in UTC.
"""

from __future__ import annotations

# Accepted telemetry events: one row per distinct (kafka_partition,
# kafka_offset) of topic raw_events whose value is a JSON object with a
# well-formed event_time string and a string service.
EVENTS = r"""
WITH rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, broker_time, value
  FROM raw_messages WHERE topic = 'raw_events'
), typed AS (
  SELECT *,
    CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM rec
), fields AS (
  SELECT kafka_partition, kafka_offset, broker_time, value, j,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS t,
    CASE WHEN json_type(j, '$.service') = 'VARCHAR' THEN json_extract_string(j, '$.service') END AS service,
    CASE WHEN json_type(j, '$.endpoint') = 'VARCHAR' THEN json_extract_string(j, '$.endpoint') END AS endpoint,
    CASE WHEN json_type(j, '$.latency_ms') IN ('UBIGINT', 'BIGINT')
          AND TRY_CAST(json_extract(j, '$.latency_ms') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.latency_ms') AS INTEGER) END AS latency_ms,
    CASE WHEN json_type(j, '$.status_code') IN ('UBIGINT', 'BIGINT')
          AND TRY_CAST(json_extract(j, '$.status_code') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.status_code') AS INTEGER) END AS status_code
  FROM typed
), decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(t AS TIMESTAMPTZ) END AS event_time
  FROM fields
), events AS (
  SELECT kafka_partition, kafka_offset, broker_time, event_time, service, endpoint, latency_ms, status_code,
         CASE WHEN status_code >= 400 THEN 1 ELSE 0 END AS is_error
  FROM decoded WHERE j IS NOT NULL AND event_time IS NOT NULL AND service IS NOT NULL
)
"""

PARSE_EVENTS = EVENTS + """
SELECT kafka_partition, kafka_offset, CAST(event_time AS TIMESTAMP) AS event_time, service, endpoint,
       latency_ms, status_code, is_error
FROM events
"""

REJECT_EVENTS = EVENTS.replace("), events AS (", "), unused AS (") + """
SELECT kafka_partition, kafka_offset, CAST(broker_time AS TIMESTAMP) AS broker_time, value,
  CASE WHEN j IS NULL THEN 'not_json' WHEN event_time IS NULL THEN 'bad_time' ELSE 'no_service' END AS reason
FROM decoded WHERE j IS NULL OR event_time IS NULL OR service IS NULL
"""

# Per (minute, service) measures; percentiles are the element at rank
# ceil(q * n) of the sorted non-NULL latencies.
_WINDOWS = EVENTS + """
, w AS (
  SELECT time_bucket(INTERVAL '{width}', event_time) AS window_start, service,
         count(*) AS request_count, sum(is_error) AS error_count, avg(latency_ms) AS avg_latency_ms,
         list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS l
  FROM events GROUP BY 1, 2
)
SELECT CAST(window_start AS TIMESTAMP) AS {start},
       CAST(window_start + INTERVAL '{width}' AS TIMESTAMP) AS {end}, service,
       CAST(request_count AS BIGINT) AS request_count, CAST(error_count AS BIGINT) AS error_count,
       CAST(error_count AS DOUBLE) / request_count AS error_rate, avg_latency_ms,
       CAST(l[greatest(1, CAST(ceil(0.5 * len(l)) AS BIGINT))] AS DOUBLE) AS p50_latency_ms,
       CAST(l[greatest(1, CAST(ceil(0.95 * len(l)) AS BIGINT))] AS DOUBLE) AS p95_latency_ms,
       CAST(l[greatest(1, CAST(ceil(0.99 * len(l)) AS BIGINT))] AS DOUBLE) AS p99_latency_ms
FROM w
"""



def _windows(width: str, start: str, end: str) -> str:
    return _WINDOWS.replace("{width}", width).replace("{start}", start).replace("{end}", end)


WINDOW_METRICS = _windows("1 minute", "window_start", "window_end")
HOURLY_SERVICE_ROLLUP = _windows("1 hour", "hour_start", "hour_end")

# Minted ids: 2**62 + the first 15 hex digits of md5 over 'kind|' and the
# length-prefixed key parts.
_ID_BASE = "4611686018427387904"


def _minted(kind: str, *parts: str) -> str:
    enc = " || '|' || ".join(f"coalesce(CAST(length(CAST({p} AS VARCHAR)) AS VARCHAR) || ':' || CAST({p} AS VARCHAR), '~')"
                             for p in parts)
    return f"(('0x' || substr(md5('{kind}' || '|' || {enc}), 1, 15))::BIGINT + {_ID_BASE})"


def _metric_id(service: str, micros: str) -> str:
    """2**62, the minute's number in 26 bits, and 9 hex digits of md5 over the service."""
    text = f"coalesce(CAST(length({service}) AS VARCHAR) || ':' || {service}, '~')"
    return (f"(({micros} // 60000000) % 67108864 * 68719476736 + ('0x' || substr(md5({text}), 1, 9))::BIGINT + {_ID_BASE})")


ASSIGN_METRIC_IDS = EVENTS + f"""
SELECT DISTINCT CAST(time_bucket(INTERVAL '1 minute', event_time) AS TIMESTAMP) AS window_start, service,
  {_metric_id("service", "epoch_us(time_bucket(INTERVAL '1 minute', event_time))")} AS id
FROM events
"""

LATE_EVENT_AUDIT = EVENTS + """
, ev AS (
  SELECT *, time_bucket(INTERVAL '1 minute', event_time) AS ws FROM events
), ranked AS (
  SELECT *, max(event_time) OVER (ORDER BY broker_time, kafka_partition, kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ev
)
SELECT CAST(ws AS TIMESTAMP) AS window_start, service, count(*) AS events,
       count(*) FILTER (WHERE prev_max >= ws + INTERVAL '1 minute' + INTERVAL '2 minutes') AS late_events,
       max(epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM ranked GROUP BY 1, 2
"""

SERVICE_ERROR_RATE = """
SELECT service, avg(error_rate) AS avg_error_rate, count(*) AS windows FROM metric_history GROUP BY service
"""

TABLE_COUNTS = """
SELECT 'metric_history' AS table_name, count(*) AS row_count FROM metric_history
UNION ALL SELECT 'anomaly_log', count(*) FROM anomaly_log
UNION ALL SELECT 'summary_log', count(*) FROM summary_log
"""

_METRIC_AS_OF = "(SELECT max(window_end) FROM metric_history)"
_ANOMALY_AS_OF = "(SELECT max(detected_at) FROM anomaly_log)"
_SUMMARY_AS_OF = "(SELECT max(created_at) FROM summary_log)"

ACTIVE_SERVICES = f"""
SELECT DISTINCT service FROM metric_history
WHERE service IS NOT NULL AND window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes'
"""

METRICS_FRESHNESS = f"""
SELECT count(*) FILTER (WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes') AS recent_rows,
       count(*) FILTER (WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes') > 0 AS fresh
FROM metric_history
"""

DETECTOR_ACTIVITY = f"""
SELECT count(*) FILTER (WHERE detected_at >= {_ANOMALY_AS_OF} - INTERVAL '10 minutes') AS recent_anomalies,
       true AS healthy
FROM anomaly_log
"""

_FEED_METRIC = """CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end,
  service, request_count, error_count, error_rate, avg_latency_ms, p95_latency_ms, p99_latency_ms"""

RECENT_METRICS = f"""
SELECT id, {_FEED_METRIC} FROM metric_history
WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes' ORDER BY window_start DESC
"""

METRICS_FEED = f"""
SELECT id, {_FEED_METRIC} FROM metric_history
WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '3 hours' ORDER BY window_start DESC
"""

TRAFFIC_SERIES = f"""
SELECT id AS metric_id, service, CAST(window_start AS TIMESTAMP) AS window_start, request_count, error_rate
FROM metric_history
WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '3 hours' AND service IS NOT NULL
ORDER BY service, window_start
"""

LATENCY_SERIES = f"""
SELECT id AS metric_id, stat, service || ' - ' || stat AS series, service,
       CAST(window_start AS TIMESTAMP) AS window_start, latency_ms
FROM (
  SELECT id, 'Avg' AS stat, service, window_start, avg_latency_ms AS latency_ms FROM metric_history
  WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '3 hours' AND service IS NOT NULL
  UNION ALL
  SELECT id, 'P95', service, window_start, p95_latency_ms FROM metric_history
  WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '3 hours' AND service IS NOT NULL
)
"""

_FEED_ANOMALY = """id, CAST(detected_at AS TIMESTAMP) AS detected_at, CAST(window_start AS TIMESTAMP) AS window_start,
  CAST(window_end AS TIMESTAMP) AS window_end, service, anomaly_type, severity, metric_name, metric_value,
  baseline_value, threshold_value, description"""

ANOMALY_FEED = f"""
SELECT {_FEED_ANOMALY}, resolved FROM anomaly_log
WHERE detected_at >= {_ANOMALY_AS_OF} - INTERVAL '3 hours' ORDER BY detected_at DESC
"""

ANOMALY_TIMELINE = f"""
SELECT id, CAST(detected_at AS TIMESTAMP) AS detected_at, service, severity, anomaly_type, description,
  CAST(CASE severity WHEN 'low' THEN 10 WHEN 'medium' THEN 20 WHEN 'high' THEN 30 WHEN 'critical' THEN 40 END AS INTEGER) AS weight,
  CASE severity WHEN 'low' THEN 'blue' WHEN 'medium' THEN 'yellow' WHEN 'high' THEN 'orange' WHEN 'critical' THEN 'red' END AS color
FROM anomaly_log WHERE detected_at >= {_ANOMALY_AS_OF} - INTERVAL '3 hours'
"""

ANOMALY_TABLE = f"""
SELECT id, strftime(CAST(detected_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS detected_at, service, anomaly_type,
       severity, description, resolved
FROM anomaly_log WHERE detected_at >= {_ANOMALY_AS_OF} - INTERVAL '3 hours' ORDER BY detected_at DESC
"""

INCIDENT_FEED = f"""
SELECT s.id, CAST(s.created_at AS TIMESTAMP) AS created_at, s.service,
       CAST(s.time_window_start AS TIMESTAMP) AS time_window_start,
       CAST(s.time_window_end AS TIMESTAMP) AS time_window_end, s.summary, s.possible_causes,
       s.affected_metrics, s.llm_model, a.severity, a.anomaly_type
FROM summary_log s JOIN anomaly_log a ON s.anomaly_id = a.id
WHERE s.created_at >= {_SUMMARY_AS_OF} - INTERVAL '3 hours' ORDER BY s.created_at DESC
"""

INCIDENT_CARDS = f"""
SELECT s.id,
  CASE a.severity WHEN 'low' THEN '🟢' WHEN 'medium' THEN '🟡' WHEN 'high' THEN '🟠' WHEN 'critical' THEN '🔴' ELSE '⚪' END
    || ' ' || s.service || ' - ' || a.anomaly_type || ' (' || strftime(CAST(s.created_at AS TIMESTAMP), '%Y-%m-%d %H:%M') || ')' AS title,
  strftime(CAST(s.time_window_start AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') || ' to '
    || strftime(CAST(s.time_window_end AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS window_text,
  upper(a.severity) AS severity_label, s.affected_metrics, s.summary, s.possible_causes, s.llm_model
FROM summary_log s JOIN anomaly_log a ON s.anomaly_id = a.id
WHERE s.created_at >= {_SUMMARY_AS_OF} - INTERVAL '3 hours'
"""

LATEST_METRICS = """
SELECT id, CAST(window_start AS TIMESTAMP) AS window_start, service, request_count, error_rate
FROM metric_history ORDER BY window_start DESC, service ASC NULLS LAST, id ASC LIMIT 5
"""

LATEST_ANOMALIES = """
SELECT id, CAST(detected_at AS TIMESTAMP) AS detected_at, service, anomaly_type, severity
FROM anomaly_log ORDER BY detected_at DESC, id ASC LIMIT 5
"""

OVERVIEW_KPIS = f"""
SELECT
  (SELECT CAST(coalesce(sum(request_count), 0) AS BIGINT) FROM metric_history
    WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '3 hours') AS total_requests,
  (SELECT coalesce(avg(error_rate), 0.0) FROM metric_history
    WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '3 hours') AS avg_error_rate,
  (SELECT count(*) FROM anomaly_log WHERE detected_at >= {_METRIC_AS_OF} - INTERVAL '3 hours') AS total_anomalies,
  (SELECT count(*) FROM anomaly_log WHERE detected_at >= {_METRIC_AS_OF} - INTERVAL '3 hours'
     AND resolved IS NOT TRUE) AS active_anomalies
"""

ANOMALY_COUNTS_BY_SERVICE = f"""
SELECT service, anomaly_type, severity, count(*) AS anomalies,
       count(*) FILTER (WHERE resolved IS NOT TRUE) AS open_anomalies,
       CAST(min(detected_at) AS TIMESTAMP) AS first_detected_at, CAST(max(detected_at) AS TIMESTAMP) AS last_detected_at
FROM anomaly_log WHERE detected_at >= {_ANOMALY_AS_OF} - INTERVAL '24 hours'
GROUP BY 1, 2, 3
"""

_QUALITY = """
  count(*) FILTER (WHERE {recent} (service IS NULL OR request_count IS NULL OR error_rate IS NULL)) AS null_count,
  count(*) FILTER (WHERE {recent} (request_count < 0 OR error_count < 0 OR avg_latency_ms < 0)) AS negative_count,
  count(*) FILTER (WHERE {recent} (avg_latency_ms > 30000 OR error_rate > 1.0)) AS outlier_count"""

QUALITY_REPORT = "SELECT " + _QUALITY.format(
    recent=f"window_start >= {_METRIC_AS_OF} - INTERVAL '1 hour' AND") + " FROM metric_history"

QUALITY_REPORT_LITERAL = f"""
SELECT
  count(*) FILTER (WHERE (service IS NULL OR request_count IS NULL OR error_rate IS NULL)
                   OR window_start >= {_METRIC_AS_OF} - INTERVAL '1 hour') AS null_count,
  count(*) FILTER (WHERE coalesce(request_count < 0 OR error_count < 0 OR avg_latency_ms < 0, false)
                   OR window_start >= {_METRIC_AS_OF} - INTERVAL '1 hour') AS negative_count,
  count(*) FILTER (WHERE coalesce(avg_latency_ms > 30000 OR error_rate > 1.0, false)
                   OR window_start >= {_METRIC_AS_OF} - INTERVAL '1 hour') AS outlier_count
FROM metric_history
"""

CONSTRAINT_CHECK = """
SELECT 'metric_history' AS table_name, 'not_null' AS rule,
  count(*) FILTER (WHERE window_start IS NULL OR window_end IS NULL OR service IS NULL OR request_count IS NULL
                   OR error_count IS NULL OR error_rate IS NULL OR avg_latency_ms IS NULL) AS violations
FROM metric_history
UNION ALL SELECT 'metric_history', 'duplicate_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM metric_history WHERE id IS NOT NULL GROUP BY id)
UNION ALL SELECT 'metric_history', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM metric_history WHERE service IS NOT NULL GROUP BY window_start, service)
UNION ALL SELECT 'anomaly_log', 'not_null',
  count(*) FILTER (WHERE detected_at IS NULL OR window_start IS NULL OR window_end IS NULL OR service IS NULL
                   OR anomaly_type IS NULL OR severity IS NULL OR metric_name IS NULL OR metric_value IS NULL)
FROM anomaly_log
UNION ALL SELECT 'anomaly_log', 'duplicate_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM anomaly_log WHERE id IS NOT NULL GROUP BY id)
UNION ALL SELECT 'summary_log', 'not_null',
  count(*) FILTER (WHERE anomaly_id IS NULL OR service IS NULL OR time_window_start IS NULL
                   OR time_window_end IS NULL OR summary IS NULL)
FROM summary_log
UNION ALL SELECT 'summary_log', 'duplicate_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM summary_log WHERE id IS NOT NULL GROUP BY id)
UNION ALL SELECT 'summary_log', 'orphan', count(*)
FROM summary_log s WHERE NOT EXISTS (SELECT 1 FROM anomaly_log a WHERE a.id = s.anomaly_id)
"""

HEALTH_REPORT = f"""
SELECT (SELECT count(*) FROM metric_history) AS metrics_count,
       (SELECT count(*) FROM anomaly_log) AS anomalies_count,
       (SELECT count(*) FROM summary_log) AS summaries_count,
       coalesce((SELECT list(DISTINCT service ORDER BY service) FROM metric_history
                 WHERE service IS NOT NULL AND window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes'),
                []::VARCHAR[]) AS active_services
"""

MONITORING_CHECKS = f"""
SELECT (SELECT count(*) FROM metric_history WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes') > 0 AS metrics_fresh,
       (SELECT count(*) FROM metric_history WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes') AS recent_metric_rows,
       (SELECT count(*) FROM anomaly_log WHERE detected_at >= {_METRIC_AS_OF} - INTERVAL '10 minutes') AS recent_anomalies,
       (SELECT count(*) FROM metric_history) AS metrics_count,
       (SELECT count(*) FROM anomaly_log) AS anomalies_count,
       (SELECT count(*) FROM summary_log) AS summaries_count,
       coalesce((SELECT list(DISTINCT service ORDER BY service) FROM metric_history
                 WHERE service IS NOT NULL AND window_start >= {_METRIC_AS_OF} - INTERVAL '5 minutes'),
                []::VARCHAR[]) AS active_services
"""

_METRIC_COLS = """id, CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end,
  service, request_count, error_count, error_rate, avg_latency_ms, p50_latency_ms, p95_latency_ms,
  p99_latency_ms, CAST(created_at AS TIMESTAMP) AS created_at"""
_SUMMARY_COLS = """id, CAST(created_at AS TIMESTAMP) AS created_at, anomaly_id, service,
  CAST(time_window_start AS TIMESTAMP) AS time_window_start, CAST(time_window_end AS TIMESTAMP) AS time_window_end,
  summary, possible_causes, affected_metrics, llm_model"""
_ANOMALY_COLS = _FEED_ANOMALY + ", resolved, CAST(resolved_at AS TIMESTAMP) AS resolved_at"

RETAIN_METRICS = f"""
SELECT {_METRIC_COLS} FROM metric_history WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '7 days'
"""

RETAIN_SUMMARIES = f"""
SELECT {_SUMMARY_COLS} FROM summary_log WHERE created_at >= {_METRIC_AS_OF} - INTERVAL '7 days'
"""

RETAIN_ANOMALIES = f"""
SELECT {_ANOMALY_COLS} FROM anomaly_log a
WHERE NOT coalesce(resolved = true AND resolved_at < {_METRIC_AS_OF} - INTERVAL '7 days', false)
   OR EXISTS (SELECT 1 FROM summary_log s WHERE s.anomaly_id = a.id
              AND s.created_at >= {_METRIC_AS_OF} - INTERVAL '7 days')
"""

RETENTION_CLEANUP = f"""
SELECT 'metric_history' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE NOT (window_start >= {_METRIC_AS_OF} - INTERVAL '7 days')) AS rows_deleted,
       count(*) FILTER (WHERE window_start >= {_METRIC_AS_OF} - INTERVAL '7 days') AS rows_after
FROM metric_history
UNION ALL
SELECT 'anomaly_log', (SELECT count(*) FROM anomaly_log),
       (SELECT count(*) FROM anomaly_log) - (SELECT count(*) FROM ({RETAIN_ANOMALIES})),
       (SELECT count(*) FROM ({RETAIN_ANOMALIES}))
UNION ALL
SELECT 'summary_log', count(*),
       count(*) FILTER (WHERE NOT (created_at >= {_METRIC_AS_OF} - INTERVAL '7 days')),
       count(*) FILTER (WHERE created_at >= {_METRIC_AS_OF} - INTERVAL '7 days')
FROM summary_log
"""

SERVICE_BASELINE = f"""
SELECT service, count(*) AS baseline_windows, avg(error_rate) AS baseline_error_rate,
       avg(avg_latency_ms) AS baseline_latency_ms, median(avg_latency_ms) AS baseline_median_latency_ms
FROM metric_history
WHERE service IS NOT NULL
  AND window_start >= {_METRIC_AS_OF} - INTERVAL '60 minutes'
  AND window_start < {_METRIC_AS_OF} - INTERVAL '5 minutes'
GROUP BY service
"""

ROLLING_BASELINE = """
SELECT m.id AS metric_id, CAST(m.window_start AS TIMESTAMP) AS window_start, m.service,
       count(b.id) AS baseline_windows, avg(b.error_rate) AS baseline_error_rate,
       avg(b.avg_latency_ms) AS baseline_latency_ms, median(b.avg_latency_ms) AS baseline_median_latency_ms
FROM metric_history m
LEFT JOIN metric_history b
  ON b.service = m.service
 AND b.window_start >= m.window_start - INTERVAL '59 minutes'
 AND b.window_start <= m.window_start - INTERVAL '5 minutes'
WHERE m.service IS NOT NULL
GROUP BY m.id, m.window_start, m.service
"""

ATTACH_SLA = """
SELECT m.service, coalesce(s.sla_ms, 200.0) AS sla_ms, 2.0 * coalesce(s.sla_ms, 200.0) AS latency_threshold_ms,
       s.service IS NOT NULL AS listed
FROM (SELECT DISTINCT service FROM metric_history WHERE service IS NOT NULL) m
LEFT JOIN sla_targets s ON s.service = m.service
"""

PENDING_ANOMALIES = f"""
SELECT {_FEED_ANOMALY} FROM anomaly_log a
WHERE detected_at >= {_ANOMALY_AS_OF} - INTERVAL '10 minutes'
  AND NOT EXISTS (SELECT 1 FROM summary_log s WHERE s.anomaly_id = a.id)
ORDER BY detected_at DESC, id ASC LIMIT 5
"""

ANOMALY_CONTEXT = """
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY service, window_start, window_end
                               ORDER BY created_at DESC, id DESC) AS rn
  FROM metric_history WHERE service IS NOT NULL
)
SELECT a.id AS anomaly_id, a.service, CAST(a.window_start AS TIMESTAMP) AS window_start, m.id IS NOT NULL AS matched,
       m.request_count, m.error_count, m.error_rate, m.avg_latency_ms, m.p95_latency_ms, m.p99_latency_ms
FROM anomaly_log a
LEFT JOIN m ON m.service = a.service AND m.window_start = a.window_start AND m.window_end = a.window_end AND m.rn = 1
"""


def _scored(metrics_cte: str, keep_metric_id: bool = True, open_filter: bool = False) -> str:
    """Anomalies of metric rows `m` (id, window_start, window_end, service,
    request_count, error_rate, avg_latency_ms): rolling baseline over windows
    starting 5 to 59 minutes earlier, SLA default 200 ms, 10-request gate."""
    keep = "metric_id, " if keep_metric_id else ""
    suppress = """
  AND NOT EXISTS (SELECT 1 FROM anomaly_log a WHERE a.window_start = c.window_start AND a.service = c.service
                  AND a.anomaly_type = c.anomaly_type AND a.resolved = false)""" if open_filter else ""
    return metrics_cte + f"""
, b AS (
  SELECT m.id AS metric_id, m.window_start, m.window_end, m.service, m.request_count, m.error_rate, m.avg_latency_ms,
         avg(x.error_rate) AS ber, avg(x.avg_latency_ms) AS bl
  FROM m LEFT JOIN m x ON x.service = m.service
   AND x.window_start >= m.window_start - INTERVAL '59 minutes' AND x.window_start <= m.window_start - INTERVAL '5 minutes'
  WHERE m.service IS NOT NULL
  GROUP BY m.id, m.window_start, m.window_end, m.service, m.request_count, m.error_rate, m.avg_latency_ms
), s AS (
  SELECT b.*, coalesce(t.sla_ms, 200.0::DOUBLE) AS sla_ms FROM b LEFT JOIN sla_targets t ON t.service = b.service
), c AS (
  SELECT metric_id, window_start, window_end, service, 'error_surge' AS anomaly_type, 'error_rate' AS metric_name,
         error_rate AS v, ber AS base, coalesce(ber, 0.05::DOUBLE) * 3.0::DOUBLE AS t, request_count FROM s
  UNION ALL
  SELECT metric_id, window_start, window_end, service, 'latency_spike', 'avg_latency_ms',
         avg_latency_ms, bl, 2.0::DOUBLE * sla_ms, request_count FROM s
)
SELECT {keep}{_minted("anomaly", "metric_id", "anomaly_type")} AS id, CAST(window_end AS TIMESTAMP) AS detected_at,
  CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end, service, anomaly_type,
  CASE WHEN v > t * 2.0::DOUBLE THEN 'critical' WHEN v > t * 1.5::DOUBLE THEN 'high' ELSE 'medium' END AS severity,
  metric_name, v AS metric_value, base AS baseline_value, t AS threshold_value,
  CASE WHEN anomaly_type = 'error_surge' THEN
    'Error rate ' || printf('%.2f', v * 100.0::DOUBLE) || '% exceeds threshold ' || printf('%.2f', t * 100.0::DOUBLE) || '%'
    || coalesce(' (baseline: ' || printf('%.2f', base * 100.0::DOUBLE) || '%)', '')
  ELSE
    'Avg latency ' || printf('%.1f', v) || 'ms exceeds threshold ' || printf('%.1f', t) || 'ms'
    || coalesce(' (baseline: ' || printf('%.1f', base) || 'ms)', '')
  END AS description,
  false AS resolved, CAST(NULL AS TIMESTAMP) AS resolved_at
FROM c WHERE request_count >= 10 AND v > t{suppress}
"""


_STORED_METRICS = """
WITH m AS (SELECT id, window_start, window_end, service, request_count, error_rate, avg_latency_ms FROM metric_history)
"""

BACKFILL_ANOMALIES = _scored(_STORED_METRICS)
NEW_ANOMALIES = _scored(_STORED_METRICS, open_filter=True)

# Metric rows computed from the landed telemetry, with their stable ids.
_RAW_METRICS = EVENTS + f"""
, m AS (
  SELECT {_metric_id("service", "epoch_us(window_start)")} AS id, window_start,
         window_start + INTERVAL '1 minute' AS window_end, service, request_count,
         CAST(error_count AS DOUBLE) / request_count AS error_rate, avg_latency_ms
  FROM (SELECT time_bucket(INTERVAL '1 minute', event_time) AS window_start, service, count(*) AS request_count,
               sum(is_error) AS error_count, avg(latency_ms) AS avg_latency_ms
        FROM events GROUP BY 1, 2)
)
"""

INCIDENT_BACKFILL_FROM_RAW = _scored(_RAW_METRICS, keep_metric_id=False)


def reference_sql() -> dict[str, str]:
    """{query name: DuckDB SQL} for every query restated here."""
    return {
        "parse_events": PARSE_EVENTS,
        "reject_events": REJECT_EVENTS,
        "window_metrics": WINDOW_METRICS,
        "hourly_service_rollup": HOURLY_SERVICE_ROLLUP,
        "assign_metric_ids": ASSIGN_METRIC_IDS,
        "late_event_audit": LATE_EVENT_AUDIT,
        "service_error_rate": SERVICE_ERROR_RATE,
        "table_counts": TABLE_COUNTS,
        "active_services": ACTIVE_SERVICES,
        "metrics_freshness": METRICS_FRESHNESS,
        "detector_activity": DETECTOR_ACTIVITY,
        "recent_metrics": RECENT_METRICS,
        "metrics_feed": METRICS_FEED,
        "traffic_series": TRAFFIC_SERIES,
        "latency_series": LATENCY_SERIES,
        "anomaly_feed": ANOMALY_FEED,
        "anomaly_timeline": ANOMALY_TIMELINE,
        "anomaly_table": ANOMALY_TABLE,
        "incident_feed": INCIDENT_FEED,
        "incident_cards": INCIDENT_CARDS,
        "latest_metrics": LATEST_METRICS,
        "latest_anomalies": LATEST_ANOMALIES,
        "overview_kpis": OVERVIEW_KPIS,
        "anomaly_counts_by_service": ANOMALY_COUNTS_BY_SERVICE,
        "quality_report": QUALITY_REPORT,
        "quality_report_literal": QUALITY_REPORT_LITERAL,
        "constraint_check": CONSTRAINT_CHECK,
        "health_report": HEALTH_REPORT,
        "monitoring_checks": MONITORING_CHECKS,
        "retain_metrics": RETAIN_METRICS,
        "retain_summaries": RETAIN_SUMMARIES,
        "retain_anomalies": RETAIN_ANOMALIES,
        "retention_cleanup": RETENTION_CLEANUP,
        "service_baseline": SERVICE_BASELINE,
        "rolling_baseline": ROLLING_BASELINE,
        "attach_sla": ATTACH_SLA,
        "pending_anomalies": PENDING_ANOMALIES,
        "anomaly_context": ANOMALY_CONTEXT,
        "backfill_anomalies": BACKFILL_ANOMALIES,
        "new_anomalies": NEW_ANOMALIES,
        "incident_backfill_from_raw": INCIDENT_BACKFILL_FROM_RAW,
    }
