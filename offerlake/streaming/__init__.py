"""Structured Streaming jobs. Late data is never dropped, and results do not depend on micro-batch boundaries."""
