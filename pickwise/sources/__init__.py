"""Schemas, readers, writers and intermediate storage for jobs."""
