"""Typed table scans, payload parsing and reading ingest."""
