"""Structured Streaming jobs: event-time window counts, message decoding,
file-arrival ledgers and loads, and event-triggered exports."""
