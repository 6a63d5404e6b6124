"""Settings with the pipeline's defaults.

All thresholds live here so that a job can be re-tuned without editing the
operators.  The values below are the ones the detector, narrator and
maintenance jobs use unless told otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Anomaly rules.

    error surge: error_rate > error_multiplier * (baseline error rate, or
    default_error_rate without history) and request_count >= min_requests.
    latency spike: avg_latency_ms > latency_multiplier * SLA, where a service
    without an SLA entry (or with a NULL one) gets default_sla_ms.
    """

    error_multiplier: float = 3.0
    default_error_rate: float = 0.05
    latency_multiplier: float = 2.0
    default_sla_ms: float = 200.0
    min_requests: int = 10
    # Detector look-backs: candidates are the last `recent`; the baseline
    # covers [as_of - baseline_span, as_of - recent).
    recent: timedelta = timedelta(minutes=5)
    baseline_span: timedelta = timedelta(minutes=60)
    # Severity grades, applied to value / threshold with strict comparisons.
    critical_factor: float = 2.0
    high_factor: float = 1.5


@dataclass(frozen=True)
class NarrationSettings:
    """Language-model call and reply-parsing settings."""

    model: str = "phi"
    temperature: float = 0.3
    max_tokens: int = 300
    timeout_seconds: float = 60.0
    look_back: timedelta | None = timedelta(minutes=10)
    limit: int | None = 5
    summary_fallback_chars: int = 200
    causes_fallback: str = "Multiple potential factors may have contributed to this anomaly."
    actions_fallback: str = "Monitor service health and investigate underlying infrastructure."
    # Section headers are substring matches on the lower-cased line.
    causes_keywords: tuple[str, ...] = ("possible",)
    causes_second_keywords: tuple[str, ...] = ("cause", "root")
    actions_keywords: tuple[str, ...] = ("recommend", "action")


@dataclass(frozen=True)
class StreamSettings:
    """Ingest stream settings."""

    topic: str = "raw_events"
    window: timedelta = timedelta(minutes=1)
    watermark: timedelta = timedelta(minutes=2)
    trigger_interval: str = "30 seconds"
    # Partitions of a query's state, each a task and files of its own in every
    # micro-batch; None takes the session's number of shuffle partitions.  A
    # checkpoint keeps the number it was started with.
    state_partitions: int | None = None


@dataclass(frozen=True)
class Maintenance:
    """Retention and health-check settings."""

    retention: timedelta = timedelta(days=7)
    quality_look_back: timedelta | None = timedelta(hours=1)
    freshness_window: timedelta = timedelta(minutes=5)
    detector_window: timedelta = timedelta(minutes=10)
    outlier_latency_ms: float = 30000.0
    outlier_error_rate: float = 1.0


DASHBOARD_HOURS = 3
TELEMETRY_TOPIC = "raw_events"
