"""Structured Streaming jobs: ingest with watermark and upsert, detection
inside the ingest stream, and narration as a second stream."""
