"""Data drift metrics comparing a new delivery with the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.cluster.workspace import materialise, create_small_dataframe
from duebook.functions.measures import count_rows
from duebook.functions.risk import code_or_missing
from duebook.operators.reshape import union_by_name
from duebook.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

_DECILES = [step / 10 for step in range(1, 10)]

# Added to every bin count to keep the stability index finite when a bin is empty in one dataset.
_SMOOTHING = 0.5


def _count_frequencies(
    reference_df: DataFrame, current_df: DataFrame, value_exprs: dict[str, Column]
) -> DataFrame:
    """Count rows per predictor and value in the training data (``old``) and the delivery (``new``)."""
    columns = [expr.alias(name) for name, expr in value_exprs.items()]
    combined_df = union_by_name(
        df.select(F.lit(is_new).alias("new"), *columns)
        for is_new, df in enumerate((reference_df, current_df))
    )
    return (
        combined_df.unpivot("new", list(value_exprs), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum(1 - F.col("new")).alias("old"), F.sum("new").alias("new"))
    )


def _bin_share(rows: Column) -> Column:
    """Return each bin's share of its predictor's total ``rows``. Each window partition has at most eleven bins."""
    return F.try_divide(rows, F.sum(rows).over(Window.partitionBy("column_name")))


def _aggregate_by_predictor(
    frequencies_df: DataFrame, predictors: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each of ``predictors``, even if both datasets are empty."""
    predictors_df = create_small_dataframe(
        frequencies_df.sparkSession,
        [(name,) for name in predictors],
        "column_name string",
    )
    return (
        union_by_name([frequencies_df, predictors_df])
        .groupBy("column_name")
        .agg(*aggregates)
    )


def category_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    predictors: Sequence[str] = CATEGORICAL_PREDICTORS,
) -> DataFrame:
    """Count new and disappeared values and measure the distribution shift for each categorical predictor.

    ``share_shift`` is the total variation distance between the two datasets, or null if either is empty.
    A predictor's values are never collected into a single partition, regardless of cardinality.
    """
    old_count, new_count = F.col("old"), F.col("new")
    codes = {name: code_or_missing(name) for name in predictors}
    frequencies_df = materialise(
        _count_frequencies(reference_df, current_df, codes), "values"
    )
    # One row per predictor, so small enough to broadcast.
    totals_df = frequencies_df.groupBy("column_name").agg(
        F.sum(old_count).alias("all_old"), F.sum(new_count).alias("all_new")
    )
    share_diff = F.abs(
        F.try_divide(new_count, "all_new") - F.try_divide(old_count, "all_old")
    )
    return _aggregate_by_predictor(
        frequencies_df.join(F.broadcast(totals_df), "column_name").withColumn(
            "gap", share_diff
        ),
        predictors,
        F.count_if(old_count == 0).alias("unseen_values"),
        count_rows("new", old_count == 0).alias("unseen_rows"),
        F.count_if(new_count == 0).alias("vanished_values"),
        (F.sum("gap") / 2).alias("share_shift"),
    )


def numeric_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    predictors: Sequence[str] = NUMERIC_PREDICTORS,
) -> DataFrame:
    """Compute both datasets' null rates and the population stability index (PSI) for each numeric predictor.

    Bins are the approximate deciles of ``reference_df``, plus one for nulls. By convention, a PSI below 0.1
    is stable and one above 0.25 calls for retraining. The PSI is null if either dataset is empty.
    """
    decile_exprs = [
        F.percentile_approx(F.col(name).cast("double"), _DECILES) for name in predictors
    ]
    deciles = zip(predictors, reference_df.agg(*decile_exprs).first(), strict=True)
    frequencies_df = _count_frequencies(
        reference_df,
        current_df,
        {name: _bin_index(name, bin_edges or [0.0]) for name, bin_edges in deciles},
    )

    old_count = F.col("old")
    new_count = F.col("new")
    is_null = F.col("value").isNull()
    old_share = _bin_share(old_count + _SMOOTHING)
    new_share = _bin_share(new_count + _SMOOTHING)
    return _aggregate_by_predictor(
        frequencies_df.withColumn(
            "term", (new_share - old_share) * F.ln(new_share / old_share)
        ),
        predictors,
        F.count("term").alias("bins"),
        F.try_divide(count_rows("old", is_null), F.sum(old_count)).alias(
            "zone_null_share"
        ),
        F.try_divide(count_rows("new", is_null), F.sum(new_count)).alias(
            "delivery_null_share"
        ),
        F.when((F.sum(old_count) > 0) & (F.sum(new_count) > 0), F.sum("term")).alias(
            "stability_index"
        ),
    )


def _bin_index(column: str, bin_edges: Sequence[float]) -> Column:
    """Return the number of distinct ``bin_edges`` that the value exceeds, or null for a null value."""
    return F.expr(
        " + ".join(
            f"int({column} > double('{edge!r}'))" for edge in sorted(set(bin_edges))
        )
    )
