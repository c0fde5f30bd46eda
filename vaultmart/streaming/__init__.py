"""Structured Streaming jobs: extracts applied as they arrive, and a watermarked weekly sum."""
