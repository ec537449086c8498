"""Batch jobs. Each takes input and output locations and is safe to rerun after an interruption."""
