"""Spark jobs for a property brokerage: ingestion, data integrity, change processing and reporting."""

__version__ = "0.1.0"
