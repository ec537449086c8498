"""DataFrame helpers that use only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import TaskSizes, join_lookup

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RANDOM_BITS = 53


def text_or_empty(name: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name)), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def fingerprint(*columns: str) -> list[Column]:
    """Return a 128-bit hash of ``columns``, split into ``high`` and ``low``, for cheap duplicate detection."""
    return [F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low")]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(packed_df: DataFrame, *output_cols: str) -> DataFrame:
    """Unpack the :func:`pack_row` struct and append ``output_cols``, which replace fields of the same name."""
    replaced_cols = {name.lower() for name in output_cols}
    retained_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return packed_df.select(
        *[F.col("row")[name].alias(name) for name in retained_cols], *output_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns.

    The struct passes through a generator. Spark would otherwise copy its expression into each downstream filter.
    """
    packed_df = df.select(pack_row(), F.inline(F.array(struct)))
    return unpack_row(packed_df, *packed_df.columns[1:])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files would leave most cores idle; otherwise return it without a shuffle."""
    total_size, max_task_size = TaskSizes.of(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if max_task_size * num_cores > 2 * total_size else df
    )


def balanced_sample(df: DataFrame, stratum: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows, balanced across non-null ``stratum`` values as far as their sizes allow.

    The sample and its order depend only on row content, not on partitioning.
    """
    sizes = df.groupBy(stratum).agg(F.count("*").alias("stratum_size"))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(*df.columns), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    ranked_df = join_lookup(df, sizes, [stratum]).select(
        *df.columns, (uniform * F.col("stratum_size")).alias("place")
    )
    return (
        ranked_df.filter(F.col("place") < limit)
        .distinct()
        .orderBy("place")
        .limit(limit)
        .drop("place")
    )
