"""Structured Streaming jobs that keep pipeline results current."""
