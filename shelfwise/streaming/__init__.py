"""Structured Streaming jobs: landing-file ingest and running store sales."""
