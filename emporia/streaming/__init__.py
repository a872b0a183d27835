"""Structured Streaming forms of the store's change-driven jobs."""
