"""Tillhouse: a retail data warehouse on open-source Spark, from raw feeds to sales metrics."""

__version__ = "0.1.0"
