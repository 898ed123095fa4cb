"""Structured Streaming ingestion of source tables."""

from retention.streaming.ingest import ingest_attempts

__all__ = ["ingest_attempts"]
