"""Triggered streaming entry points: each run processes the available data, checkpoints its progress and stops."""
