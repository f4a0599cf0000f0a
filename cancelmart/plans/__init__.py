"""Fact table pipeline: order table, lookups, report, mart, publishing and scheduled refresh."""
