"""Cluster utilities for all jobs: session tuning, shared working storage and skew handling."""
