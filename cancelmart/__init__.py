"""Spark jobs that build a validated fact table of canceled orders from order change feeds."""

__version__ = "0.1.0"
