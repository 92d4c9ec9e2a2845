"""Batch jobs that modify a warehouse: fetch, ingest, load, build and maintenance."""
