"""Delivery-operations data processing on Spark: ingestion, warehousing, checks and analytics."""

__version__ = "0.1.0"
