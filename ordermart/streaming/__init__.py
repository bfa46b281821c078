"""Structured Streaming versions of the staging, cleaning, routing and counting jobs."""
