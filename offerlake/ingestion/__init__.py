"""Fetch search results from the feeds, validate the responses, and land them in the raw zone."""
