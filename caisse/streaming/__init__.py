"""Structured Streaming jobs: continuous ingest, live windows, alerts, top-k."""
