"""Validate and profile predictors before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cluster.workspace import create_small_dataframe
from duebook.functions.measures import count_rows
from duebook.operators.reshape import explode_records, union_by_name
from duebook.schema import (
    LABEL_COLUMN,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    refuse_unsafe_predictors,
    require_columns,
)

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def validate_predictors(df: DataFrame, predictors: Sequence[str] = PREDICTORS) -> None:
    """Raise ``ValueError`` listing any predictors that contain personal data, leak the label or are missing."""
    refuse_unsafe_predictors(predictors)
    require_columns(df, predictors, "predictors")


def predictor_screen(
    labelled_df: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Profile each predictor's null count, distinct count and the frequency of its most common value."""
    validate_predictors(labelled_df, predictors)
    dtypes = dict(labelled_df.select(*predictors).dtypes)
    # Use one value column per data type so that casting cannot merge distinct values.
    value_cols = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(sorted(set(dtypes.values())))
    }
    unpivot_expr = explode_records(
        {"column_name": name}
        | {
            value_col: (
                F.col(name) if dtype == predictor_dtype else F.lit(None).cast(dtype)
            )
            for dtype, value_col in value_cols.items()
        }
        for name, predictor_dtype in dtypes.items()
    )
    frequencies_df = (
        labelled_df.select(unpivot_expr)
        .groupBy("column_name", *value_cols.values())
        .count()
    )
    all_predictors_df = create_small_dataframe(
        labelled_df.sparkSession, [(name,) for name in dtypes], "column_name string"
    )

    has_value = F.expr(
        " OR ".join(f"{value_col} IS NOT NULL" for value_col in value_cols.values())
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    return (
        union_by_name([frequencies_df, all_predictors_df])
        .groupBy("column_name")
        .agg(
            F.when(is_string, "categorical").otherwise("numeric").alias("kind"),
            count_rows("count", ~has_value).alias("null_rows"),
            F.count_if(has_value).alias("distinct_values"),
            F.max(F.when(has_value, F.col("count")).otherwise(0)).alias(
                "top_value_rows"
            ),
            (F.count_if(has_value) < 2).alias("is_constant"),
        )
    )


def predictor_quantiles(
    labelled_df: DataFrame, predictors: Sequence[str] = NUMERIC_PREDICTORS
) -> DataFrame:
    """Compute the range, mean and approximate quantiles of each numeric predictor, per label."""
    unpivoted_df = labelled_df.select(
        LABEL_COLUMN, *[F.col(name).cast("double") for name in predictors]
    ).unpivot(LABEL_COLUMN, list(predictors), "column_name", "value")
    stats_df = unpivoted_df.groupBy(LABEL_COLUMN, "column_name").agg(
        F.count("value").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.percentile_approx("value", list(_QUANTILES.values())).alias("quantiles"),
    )
    quantile_cols = {
        name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)
    }
    return stats_df.withColumns(quantile_cols).drop("quantiles")
