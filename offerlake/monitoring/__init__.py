"""Monitoring of the feeds and the raw zone for failures, drift and data loss."""
