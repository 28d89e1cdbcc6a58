"""Batch jobs that ingest orders from source files into the typed raw table."""
