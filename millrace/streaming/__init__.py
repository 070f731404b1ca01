"""Shared Structured Streaming components: sources, idempotent sinks and windowed aggregations."""
