"""Batch entry points: each reads named catalog tables, applies operators and publishes tables."""
