"""Structured Streaming jobs: file drops as they arrive, with state kept in written tables."""
