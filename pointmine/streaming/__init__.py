"""Structured Streaming jobs: landing of raw item lines with per-batch state."""
