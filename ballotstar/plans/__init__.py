"""Warehouse jobs that ingest raw responses, query sources, and build and publish star schemas."""
