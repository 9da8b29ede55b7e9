"""Structured Streaming jobs: 15-minute metrics and alerts, running daily KPIs and slices."""
