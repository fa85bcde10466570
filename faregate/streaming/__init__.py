"""Incremental variants of the loads and dashboards, on Structured Streaming."""
