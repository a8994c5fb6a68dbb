"""Streaming sinks: idempotent batch tables, keyed change logs and snapshots."""
