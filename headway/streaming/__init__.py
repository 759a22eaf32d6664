"""Structured Streaming jobs: snapshot ingest, live long result and streamed revisions."""
