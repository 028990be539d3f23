"""Whole jobs (catalog, processing, load, refresh) and the named queries."""
