"""Classification metrics and misclassification costs for a score table.

Works on both fresh scores and those stored by past runs. All runs and models are evaluated in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.measures import count_rows, ratio_or_zero, sum_or_zero
from duebook.schema import RANDOM_FOREST, LOGISTIC_REGRESSION, RUN_MODEL_KEY

# Indexed by 2 * actual_label + prediction.
OUTCOME_COLUMNS = ("tn", "fp", "fn", "tp")
EXPOSURE_COLUMNS = ("fn_saldo_expuesto", "fp_saldo_expuesto")
PRECISION_AND_RECALL = ("precision_positive", "recall_positive")
QUALITY_METRICS = ("accuracy", *PRECISION_AND_RECALL, "f1_positive")

_BALANCE_COLUMN = "valor_saldo_total"


def _outcome_index() -> Column:
    return F.col("actual_label") * 2 + F.col("prediction").cast("int")


def score_inventory(scores_df: DataFrame) -> DataFrame:
    """Compute control totals per run and model. More rows than distinct keys indicates duplicate scores."""
    return scores_df.groupBy(*RUN_MODEL_KEY).agg(
        F.count("*").alias("score_rows"),
        F.count_distinct("record_key").alias("distinct_keys"),
        F.count_if(F.col("actual_label") == 1).alias("positive_rows"),
        F.count_if(F.col("prediction") == 1).alias("flagged_rows"),
        F.avg("risk_probability").alias("mean_probability"),
    )


def confusion_matrix(scores_df: DataFrame) -> DataFrame:
    """Count scores by run, model, actual label and prediction."""
    return scores_df.groupBy(
        *RUN_MODEL_KEY,
        "actual_label",
        F.col("prediction").cast("int").alias("prediction"),
    ).count()


def prediction_metrics(
    scores_df: DataFrame,
    group_keys: Sequence[str] = RUN_MODEL_KEY,
    count_col: str | None = None,
) -> DataFrame:
    """Compute :func:`prediction_aggregates` and :data:`QUALITY_METRICS` for each group."""
    aggregates = [
        expr.alias(name)
        for name, expr in prediction_aggregates(scores_df, count_col).items()
    ]
    return with_quality_metrics(scores_df.groupBy(*group_keys).agg(*aggregates))


def prediction_aggregates(
    scores_df: DataFrame, count_col: str | None = None
) -> dict[str, Column]:
    """Build aggregates for ``test_rows``, :data:`OUTCOME_COLUMNS` and, if balances are present, :data:`EXPOSURE_COLUMNS`."""
    is_outcome = {
        name: _outcome_index() == index for index, name in enumerate(OUTCOME_COLUMNS)
    }
    exposure_outcomes = ("fn", "fp") if _BALANCE_COLUMN in scores_df.columns else ()
    return {
        "test_rows": count_rows(count_col),
        **{
            name: count_rows(count_col, condition)
            for name, condition in is_outcome.items()
        },
        **{
            f"{outcome}_saldo_expuesto": sum_or_zero(
                _BALANCE_COLUMN, is_outcome[outcome]
            )
            for outcome in exposure_outcomes
        },
    }


def with_quality_metrics(totals_df: DataFrame) -> DataFrame:
    """Add :data:`QUALITY_METRICS` to the totals from :func:`prediction_aggregates`. A zero denominator gives 0."""
    tn, fp, fn, tp = map(F.col, OUTCOME_COLUMNS)
    return totals_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, F.col("test_rows")),
            "precision_positive": ratio_or_zero(tp, tp + fp),
            "recall_positive": ratio_or_zero(tp, tp + fn),
            "f1_positive": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def threshold_sweep(scores_df: DataFrame) -> DataFrame:
    """Evaluate each decision threshold from 1% to 99%, flagging only scores strictly above it.

    Scores are pre-aggregated by the number of thresholds they exceed, so the
    thresholds are applied to 200 rows per model rather than to every score.
    """
    score = F.col("risk_probability")
    nearest_pct = F.rint(score * 100)
    thresholds_exceeded = (
        F.when(score > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    histogram_df = scores_df.groupBy(
        *RUN_MODEL_KEY, "actual_label", thresholds_exceeded.alias("exceeded")
    ).agg(F.count("*").alias("copies"), F.sum(_BALANCE_COLUMN).alias(_BALANCE_COLUMN))
    predictions_df = histogram_df.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99)))
    ).withColumn("prediction", F.col("exceeded") >= F.col("threshold_pct"))
    group_keys = (*RUN_MODEL_KEY, "threshold_pct")
    return prediction_metrics(predictions_df, group_keys, "copies").select(
        *group_keys, *OUTCOME_COLUMNS, *PRECISION_AND_RECALL, *EXPOSURE_COLUMNS
    )


def score_calibration(scores_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Measure how well the scores are calibrated as probabilities, per run and model.

    Class weights inflate scores above the true risk, so ``expected_risk_saldo`` (score times balance) overestimates the
    provision. ``calibration_error`` is the size-weighted mean gap between score and risk rate over equal-width bins.
    """
    score = F.col("risk_probability")
    label = F.col("actual_label")
    sum_exprs = {
        "copies": F.lit(1),
        "scores": score,
        "risks": label,
        "squares": (score - label) * (score - label),
        "expected": score * F.col(_BALANCE_COLUMN),
        "actual": label * F.col(_BALANCE_COLUMN),
    }
    binned_df = scores_df.groupBy(
        *RUN_MODEL_KEY, F.least(F.floor(score * num_bins), F.lit(num_bins - 1))
    ).agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
    row_count = F.sum("copies")
    return binned_df.groupBy(*RUN_MODEL_KEY).agg(
        row_count.alias("test_rows"),
        (F.sum("scores") / row_count).alias("mean_probability"),
        (F.sum("risks") / row_count).alias("risk_rate"),
        (F.sum("squares") / row_count).alias("brier_score"),
        (F.sum(F.abs(F.col("scores") - F.col("risks"))) / row_count).alias(
            "calibration_error"
        ),
        sum_or_zero("expected").alias("expected_risk_saldo"),
        sum_or_zero("actual").alias("risk_saldo"),
    )


def model_agreement(scores_df: DataFrame) -> DataFrame:
    """Count records per run and pair of model outcomes, with the mean absolute difference between the two scores."""

    def value_for_model(model: str, value: Column) -> Column:
        return F.max(F.when(F.col("model") == model, value))

    def outcome_for_model(model: str) -> Column:
        return F.coalesce(
            F.elt(
                value_for_model(model, _outcome_index()) + 1,
                *map(F.lit, OUTCOME_COLUMNS),
            ),
            F.lit("unscored"),
        )

    score = F.col("risk_probability")
    outcomes_df = (
        scores_df.filter(F.col("model").isin(LOGISTIC_REGRESSION, RANDOM_FOREST))
        .groupBy("run_id", "record_key")
        .agg(
            outcome_for_model(LOGISTIC_REGRESSION).alias("logistic_outcome"),
            outcome_for_model(RANDOM_FOREST).alias("forest_outcome"),
            F.abs(
                value_for_model(LOGISTIC_REGRESSION, score)
                - value_for_model(RANDOM_FOREST, score)
            ).alias("gap"),
        )
    )
    return outcomes_df.groupBy("run_id", "logistic_outcome", "forest_outcome").agg(
        F.count("*").alias("registros"), F.avg("gap").alias("mean_probability_gap")
    )
