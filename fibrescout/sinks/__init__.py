"""Sinks for publishing results. All writes are idempotent."""
