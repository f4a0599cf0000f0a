"""Audits of dropped rows, duplicates, defaulted values and late-arriving data in the fact table."""
