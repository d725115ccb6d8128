"""Structured Streaming jobs. Each processes a stream's available data and resumes from its checkpoint on rerun."""
