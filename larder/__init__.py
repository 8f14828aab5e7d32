"""Grocery order analytics on Spark: from CSV exports to features, segments, rules and models."""

__version__ = "0.1.0"
