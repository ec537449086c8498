"""Detect license notices in text."""
