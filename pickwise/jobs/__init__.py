"""Batch jobs that connect operators to the files they read, overwrite or update."""
