"""Structured Streaming jobs: detection, alert consumers and live views."""
