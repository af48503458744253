"""A retail order warehouse on Spark: ingestion, models, quality checks, reports and streaming."""

__version__ = "0.1.0"
