"""Structured Streaming jobs: replayable sources, idempotent sinks keyed by batch id,
and the streaming forms of word counts, topic ingestion, per-sensor counts, latest
temperatures and late-data window counts."""
