"""Shared test utilities: row builders, a small synthetic season and comparison helpers."""
