"""Data profiling for raw deliveries. Values are profiled as delivered, and no PII values are exposed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import with_row_number
from duebook.cluster.workspace import materialise
from duebook.functions.keys import fingerprint
from duebook.functions.measures import count_rows
from duebook.functions.parsing import is_blank
from duebook.functions.sql_text import sql_name
from duebook.operators.reshape import explode_records
from duebook.schema import CODE_COLUMNS, INTEGER_COLUMNS, PERSONAL_COLUMNS, RAW_COLUMNS

# With 2**14 registers, an HLL sketch is nearly exact up to 1,000 distinct values and within about 1% above that.
_SKETCH_BITS = 14


def drop_personal_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*PERSONAL_COLUMNS)


def column_totals(raw: DataFrame) -> DataFrame:
    """Return one row with the row count, blank counts per column and approximate distinct counts per code column.

    Each task shuffles only one partially aggregated row.
    """
    blank_counts = [
        f"count_if({is_blank(name)}) AS blank_{name}" for name in RAW_COLUMNS
    ]
    # Prefix each value because HLL sketches ignore empty strings.
    sketches = {
        name: f"hll_sketch_agg(concat('=', {name}), {_SKETCH_BITS})"
        for name in CODE_COLUMNS
    }
    distinct_counts = [
        f"hll_sketch_estimate({sketch}) AS distinct_{name}"
        for name, sketch in sketches.items()
    ]
    return raw.selectExpr("count(*) AS total", *blank_counts, *distinct_counts)


def null_profile(totals_df: DataFrame) -> DataFrame:
    """Report the null, empty or space-only values per column, given the output of :func:`column_totals`."""
    per_column = explode_records(
        {"column_name": name, "null_count": F.col(f"blank_{name}")}
        for name in RAW_COLUMNS
    )
    null_counts_df = totals_df.select(per_column, "total")
    return null_counts_df.select(
        "column_name",
        "null_count",
        F.try_divide("null_count", "total").alias("null_pct"),
    )


def cardinality_profile(totals_df: DataFrame) -> DataFrame:
    """Report the approximate distinct count per code column, given the output of :func:`column_totals`."""
    return totals_df.select(
        explode_records(
            {"column_name": name, "approx_distinct": F.col(f"distinct_{name}")}
            for name in CODE_COLUMNS
        )
    )


def duplicate_totals(raw: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows (``copies``), distinct rows (``different``) and duplicate groups (``repeated``) by ``group_cols``.

    PII columns are ignored. Rows are compared by a 128-bit hash, which is much cheaper to shuffle than the full row.
    Even with a trillion rows, the probability of a collision is about one in 10**15.
    """
    hash_cols = [
        fingerprint(drop_personal_columns(raw).columns, i).alias(f"half_{i}")
        for i in (0, 1)
    ]
    hash_counts_df = raw.groupBy(*hash_cols, *group_cols).count()
    return hash_counts_df.groupBy(*group_cols).agg(
        count_rows("count").alias("copies"),
        F.count("*").alias("different"),
        F.count_if(F.col("count") > 1).alias("repeated"),
    )


def duplicate_profile(totals_df: DataFrame) -> DataFrame:
    """Summarise :func:`duplicate_totals` in one row. Duplicates are rows that match on all non-PII columns."""
    return totals_df.agg(
        count_rows("copies").alias("total_rows"),
        count_rows("repeated").alias("duplicate_groups"),
        (count_rows("copies") - count_rows("different")).alias("duplicate_rows"),
    )


def count_values(
    rows: DataFrame, columns: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute value counts for each of ``columns`` in a single scan, casting the values to strings."""
    pii_cols = [name for name in columns if name in PERSONAL_COLUMNS]
    if pii_cols:
        raise ValueError(
            f"A distribution would show personal data: {', '.join(pii_cols)}"
        )
    id_cols = [copies] if copies else []
    return (
        rows.selectExpr(
            *id_cols, *[f"string({name}) AS {name}" for name in map(sql_name, columns)]
        )
        .unpivot(id_cols, list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count_rows(copies).alias("count"))
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Add ``sort_order`` to the output of :func:`count_values`, ranking each column's values by descending frequency.

    Ties are broken by value: nulls first, integers numerically, strings by code point.
    High-cardinality columns, such as one accidentally populated with IDs, are ranked across multiple tasks.
    """
    numeric_value = F.when(
        F.col("column_name").isin(*INTEGER_COLUMNS), F.col("value").try_cast("bigint")
    )
    order_by = [F.desc("count"), numeric_value, "value"]
    return with_row_number(
        materialise(counts, "values"), ["column_name"], order_by, "sort_order"
    )
