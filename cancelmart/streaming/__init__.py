"""Structured Streaming jobs on the order feeds. Each can be stopped and resumed at any time."""
