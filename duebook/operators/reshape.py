"""Helpers for combining DataFrames and reshaping them from wide to long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | float | None]],
) -> Column:
    """Return a generator column that expands each input row into one row per record.

    All records must have the same keys, which become the output column names. Plain values become literals.
    """
    record_list = list(records)
    values = [F.lit(value) for record in record_list for value in record.values()]
    return F.stack(F.lit(len(record_list)), *values).alias(*record_list[0])


def explode_metrics(metrics: Mapping[str, object]) -> Column:
    """Return a generator column with one (``metric``, ``value``) row per entry, casting the values to strings."""
    return explode_records(
        {"metric": metric, "value": F.lit(value).cast("string")}
        for metric, value in metrics.items()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge ``dfs`` into one row per key, taking the maximum of each value column. Key matching is null-safe.

    If a DataFrame lacks a key, its count (bigint) columns default to 0 and its other columns to null.
    """
    union_df = union_by_name(dfs)
    value_dtypes = {name: dtype for name, dtype in union_df.dtypes if name not in keys}
    merged_df = union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in value_dtypes]
    )
    return merged_df.fillna(
        {name: 0 for name, dtype in value_dtypes.items() if dtype == "bigint"}
    )
