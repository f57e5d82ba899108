"""Data sources and sinks: input tables, feeds, the raw zone and lake tables."""
