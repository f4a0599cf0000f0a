"""Declarative data quality checks, source freshness, and quarantine of invalid order lines."""
