"""Structured Streaming versions of the ingest, minute load and hourly rollup."""
