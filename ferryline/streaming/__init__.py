"""Structured Streaming jobs: continuous landing ingest, action application and arrival counts."""
