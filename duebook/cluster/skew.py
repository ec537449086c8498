"""Skew-aware joins, group aggregates and row numbering.

Typical skewed keys are blank obligation numbers, a guarantee fund or one huge file. Plain aggregations
tolerate skew through partial aggregation before the shuffle; joins and windows need special handling.
Sampling and size checks only select the execution plan. Every plan returns the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from duebook.cluster.session import (
    BROADCAST_BYTES,
    SKEW_THRESHOLD_ROWS,
    get_shuffle_partitions,
)
from duebook.cluster.workspace import materialise, create_small_dataframe
from duebook.functions.sql_text import sql_name

# Expected number of sampled rows for a key exactly at the skew threshold.
_SAMPLES_PER_SKEWED_KEY = 50
# Any key beyond this limit holds under 0.01% of the rows and uses the regular plan.
_MAX_SKEWED_KEYS = 10_000
_SALT_BUCKETS_PER_PARTITION = 2
_MAX_ROWS_PER_TASK = 2_000_000

_BYTES_PER_FIELD = 16
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def sample_for_skew_detection(rows: DataFrame) -> DataFrame:
    """Return a sample of ``rows`` just large enough to detect skew."""
    return rows.sample(
        min(1.0, _SAMPLES_PER_SKEWED_KEY / SKEW_THRESHOLD_ROWS.of(rows.sparkSession)),
        seed=0,
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(sql_name, keys))})"


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _max_salt_buckets(rows: DataFrame) -> int:
    return _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to the number of salt buckets it needs.

    Reads only the key columns and shuffles only a sample of their hashes.
    """
    samples_per_bucket = min(
        _SAMPLES_PER_SKEWED_KEY, SKEW_THRESHOLD_ROWS.of(rows.sparkSession)
    )
    counts_df = (
        sample_for_skew_detection(rows.select(*keys))
        .groupBy(F.expr(_key_hash_sql(keys)))
        .count()
    )
    top_keys = (
        counts_df.filter(F.col("count") > samples_per_bucket)
        .orderBy(F.desc("count"))
        .take(_MAX_SKEWED_KEYS)
    )
    return {
        key: min(math.ceil(size / samples_per_bucket), _max_salt_buckets(rows))
        for key, size in top_keys
    }


class TaskSizes(NamedTuple):
    """Row counts for a whole scan and for its largest task."""

    total: int
    largest: int

    @classmethod
    def of(cls, rows: DataFrame) -> TaskSizes:
        """Compute the task sizes of ``rows``. For a Parquet table, this reads no columns."""
        counts_df = rows.groupBy(F.spark_partition_id()).count()
        return cls(
            *counts_df.selectExpr(
                "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
            ).first()
        )


def rebalance_if_skewed(rows: DataFrame, sizes: TaskSizes | None = None) -> DataFrame:
    """Repartition ``rows`` evenly if one task reads over a quarter of them while cores are idle.

    An unsplittable file is read by a single task, but the more expensive downstream work can run in parallel.
    """
    total, largest = sizes or TaskSizes.of(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_rows_per_task = SKEW_THRESHOLD_ROWS.of(rows.sparkSession) / 10
    if largest <= max(total / 4, 2 * total / cores, 4 * min_rows_per_task):
        return rows
    rows_per_task = min(max(total / cores, min_rows_per_task), _MAX_ROWS_PER_TASK)
    return rows.repartition(math.ceil(total / rows_per_task))


def can_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether the estimated size is within the broadcast threshold."""
    varlen_cols = [
        sql_name(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    size_exprs = [f"sum(octet_length(string({name})))" for name in varlen_cols]
    byte_sizes = rows.selectExpr(
        f"count(*) * {_BYTES_PER_FIELD * len(rows.columns)}", *size_exprs
    ).first()
    return sum(size or 0 for size in byte_sizes) <= BROADCAST_BYTES.of(
        rows.sparkSession
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    A lookup that is small enough is broadcast to avoid shuffling ``rows``; otherwise
    a salted join is used. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Both sides are read more than once, so materialise them first if they are expensive to compute.
    """
    if can_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(rows, lookup_df, keys, how)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with skewed keys salted across several tasks, replicating the lookup rows for those keys only."""
    skewed_keys = find_skewed_keys(rows, keys)
    if not skewed_keys:
        return rows.join(lookup_df, list(keys), how)

    # Safe to broadcast: at most _MAX_SKEWED_KEYS rows, regardless of input size.
    buckets_df = F.broadcast(
        create_small_dataframe(
            rows.sparkSession, skewed_keys.items(), "_hash bigint, _pieces int"
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hash", F.expr(_key_hash_sql(keys)))
            .join(buckets_df, "_hash", "left")
            .fillna({"_pieces": 1})
        )

    # Derive the salt from the input partition rather than row order, so it is stable across task retries.
    salted_df = with_bucket_count(rows).withColumn(
        "_salt", F.spark_partition_id() % F.col("_pieces")
    )
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_df = with_bucket_count(cast_lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )
    helper_cols = ("_hash", "_pieces")
    return (
        salted_df.drop(*helper_cols)
        .join(replicated_df.drop(*helper_cols), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add the aggregates ``aggs`` to each row, computed over its group. ``group_cols`` must not contain nulls.

    Non-skewed groups use a window. Skewed groups are aggregated and joined back without shuffling their rows.
    """
    skewed_keys = find_skewed_keys(rows, group_cols)
    window_aggs = {
        name: agg.over(Window.partitionBy(*group_cols)) for name, agg in aggs.items()
    }
    if not skewed_keys:
        return rows.withColumns(window_aggs)
    is_skewed = _key_hash_in(group_cols, skewed_keys)
    skewed_df = rows.filter(is_skewed)
    # Safe to broadcast: at most _MAX_SKEWED_KEYS rows, regardless of input size.
    skewed_aggs_df = F.broadcast(
        skewed_df.groupBy(*group_cols).agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
    )
    return (
        rows.filter(~is_skewed)
        .withColumns(window_aggs)
        .unionByName(skewed_df.join(skewed_aggs_df, list(group_cols)))
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, sorted by ``order``.

    Non-skewed groups use a window and skewed groups use a distributed sort. Every row is shuffled once.
    """
    skewed_keys = find_skewed_keys(rows, group_cols)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order))
        .cast("bigint")
    )
    if not skewed_keys:
        return rows.withColumn(output_col, row_number)
    is_skewed = _key_hash_in(group_cols, skewed_keys)
    num_partitions = min(
        max(sum(skewed_keys.values()), get_shuffle_partitions(rows.sparkSession)),
        _max_salt_buckets(rows),
    )
    non_skewed_df = rows.filter(~is_skewed).withColumn(output_col, row_number)
    return non_skewed_df.unionByName(
        _with_distributed_row_number(
            rows.filter(is_skewed), group_cols, order, output_col, num_partitions
        )
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered as in :func:`with_row_number`.

    Spark applies a small limit within each task, before the shuffle. For a larger limit it would sort a whole
    group in one task, so skewed groups use a distributed sort instead.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
    else:
        ranked_df = with_row_number(
            materialise(rows, "contenders"), group_cols, order, output_col
        )
    return ranked_df.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _with_distributed_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    num_partitions: int,
) -> DataFrame:
    """Number rows within sorted range partitions, then offset by the group's row count in preceding partitions.

    The input partition id is the last range key, so even exact duplicates spread across several partitions.
    Spark resamples the range boundaries on every evaluation; materialising the result keeps them stable.
    """
    partitioned_df = rows.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *group_cols, *order, "_origin")
    indexed_df = partitioned_df.sortWithinPartitions(*group_cols, *order).select(
        *rows.columns,
        F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().alias("_count"),
    )
    materialised_df = materialise(indexed_df, "slices").withColumn(
        "_group", F.struct(*group_cols)
    )
    # Safe to broadcast: at most one row per partition plus one per skewed key, regardless of input size.
    offsets_df = F.broadcast(
        compute_partition_offsets(materialised_df, "_group", "_slice", "_count")
    )
    joined_df = materialised_df.join(offsets_df, ["_group", "_slice"])
    return joined_df.select(
        *rows.columns, (F.col("_count") + F.col("shift")).alias(output_col)
    )


def compute_partition_offsets(
    rows: DataFrame, group_col: str, part: str, count: str
) -> DataFrame:
    """Return, per group and ``part``, the offset ``shift`` from local index ``count`` to 1-based group row number."""
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(part)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    partition_stats_df = rows.groupBy(group_col, part).agg(
        F.count("*").alias("size"), F.min(count).alias("start")
    )
    return partition_stats_df.select(
        group_col, part, (preceding_rows + 1 - F.col("start")).alias("shift")
    )
