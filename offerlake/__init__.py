"""Collect job offers from paginated JSON feeds and turn them into tables, reports and models with Spark."""

__version__ = "0.1.0"
