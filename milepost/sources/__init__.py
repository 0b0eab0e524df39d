"""Data sources and sinks: schemas, files, catalog tables and scratch storage."""
