"""Structured Streaming jobs: ingestion with quarantine, per-key state, warm-up backfill and alarms."""
