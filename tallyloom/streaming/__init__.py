"""Restartable Structured Streaming components for file sources."""
