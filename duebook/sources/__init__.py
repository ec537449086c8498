"""Readers and writers for deliveries, landed files, zones, reports and working storage.

Locations are URIs on any Hadoop-compatible file system.
"""
