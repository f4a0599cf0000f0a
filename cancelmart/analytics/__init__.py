"""Business reports on cancellations. Amounts are never summed across currencies."""
