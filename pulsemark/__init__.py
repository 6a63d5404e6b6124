"""pulsemark: service-telemetry analytics on Spark.

Request events become per-service one-minute metrics; metrics are scored for
error surges and latency spikes against rolling baselines and SLAs; anomalies
are narrated by a pluggable language-model backend that only ever sees
aggregates; report, data-quality, health and retention jobs run over the
stored tables.  Every stage is a DataFrame -> DataFrame function, so batch
backfills and Structured Streaming jobs share the same code.
"""

__version__ = "0.1.0"
