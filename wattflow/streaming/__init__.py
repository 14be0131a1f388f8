"""Incremental landing of feed archives with Structured Streaming."""
