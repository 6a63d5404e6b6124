"""Readers and writers: stored tables, the landed topic, quarantine and
message sinks."""
