"""Structured Streaming jobs: keyed-state screening, intake streams, live reports and per-batch job streams."""
