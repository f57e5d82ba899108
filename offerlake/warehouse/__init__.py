"""Warehouse tables for reporting: current offers, offer history, data quality tests and the star schema."""
