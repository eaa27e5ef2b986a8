"""Spark jobs for a retailer's pricing data: price areas, the price-change audit trail and ticket triage."""

__version__ = "0.1.0"
