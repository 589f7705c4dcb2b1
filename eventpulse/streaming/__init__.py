"""Structured Streaming jobs that keep summaries and tables current as input arrives."""
