"""Structured Streaming jobs that are idempotent across restarts and replays."""
