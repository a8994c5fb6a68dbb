"""Structured Streaming jobs: keyed comments, word totals and live figures."""
