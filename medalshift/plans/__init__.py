"""Batch jobs that wire operators and stored tables together."""
