"""Scheduled jobs. Each writes to a warehouse and is safe to rerun after a failure."""
