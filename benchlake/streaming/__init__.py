"""Structured Streaming jobs: landed files into the canonical table, run events into the audit."""
