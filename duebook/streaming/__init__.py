"""Structured Streaming jobs that apply the batch transformations to incoming data.

Each ``start_`` function takes a streaming DataFrame and a ``progress`` checkpoint directory, and returns the running
query. When restarted with the same checkpoint, the query resumes without data loss or duplicates.
Without an ``interval``, it processes all available data and then stops.
"""
