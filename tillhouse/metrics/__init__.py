"""Metric models: measures and dimensions defined once and queried at any grain."""
