"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to scratch storage; use :mod:`duebook.plans` to persist the outputs.
Queries that generate record keys also take a ``salt``. The default is public, so pass a secret salt for real data.
The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests to compare against.
"""
