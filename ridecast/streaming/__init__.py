"""Structured Streaming jobs: running daily totals, station-day weather and request scoring."""
