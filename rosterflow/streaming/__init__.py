"""Structured Streaming jobs: live views kept current from a change log."""
