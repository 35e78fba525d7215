"""Incremental jobs: streaming bar ingestion, streaming payment rollups and an
idempotent order upsert. Each survives a stop and restart without losing or
repeating input."""
