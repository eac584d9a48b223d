"""Structured Streaming jobs: ingest bundles as they land and keep reports current."""
