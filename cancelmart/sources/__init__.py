"""Schemas and readers for the source tables."""

from cancelmart.sources.reader import SchemaError, Sources

__all__ = ["SchemaError", "Sources"]
