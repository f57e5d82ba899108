"""Request planning for the feeds: pagination, retries, backfills, time windows and keywords."""
