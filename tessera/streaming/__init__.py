"""Structured Streaming: sources, windowed and running aggregations, a replay-safe sink."""
