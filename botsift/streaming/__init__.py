"""Structured Streaming jobs: incremental features, late-row counting, dump
ingest and scoring, each restartable from its checkpoint folder."""
