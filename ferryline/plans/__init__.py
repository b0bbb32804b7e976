"""Multi-step jobs: batch ingest, publish, export and report writing."""
