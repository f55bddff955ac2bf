"""Structured Streaming jobs: live ingestion, raw landing, message codec."""
