"""Exact substring deduplication against earlier documents, using byte-level suffix arrays built by induced sorting."""
