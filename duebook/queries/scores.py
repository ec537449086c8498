"""Queries on the model scores produced by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.workspace import create_workspace
from duebook.operators import evaluation, ranking, tracing
from duebook.operators.evaluation import (
    EXPOSURE_COLUMNS,
    OUTCOME_COLUMNS,
    QUALITY_METRICS,
)
from duebook.operators.target import labelled_rows
from duebook.plans.score import report_metrics
from duebook.queries.inputs import RUNS, SCORES, TRUSTED
from duebook.schema import RUN_MODEL_KEY
from duebook.sources.score_zone import publish_scores, read_scores


def publish_score_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all scores, republish the latest run to simulate a rerun, and summarize the stored scores."""
    scores_df = SCORES.read(spark, data_dir)
    zone_path = create_workspace(spark, "score-zone")
    publish_scores(scores_df, zone_path)
    latest_run_id = scores_df.agg(F.max("run_id")).first()[0]
    publish_scores(scores_df.filter(F.col("run_id") == latest_run_id), zone_path)
    return evaluation.score_inventory(read_scores(spark, zone_path))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores by actual and predicted class for each run and model."""
    return evaluation.confusion_matrix(SCORES.read(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and positive-class precision, recall and F1 for each run and model."""
    metrics_df = evaluation.prediction_metrics(SCORES.read(spark, data_dir))
    return metrics_df.select(
        *RUN_MODEL_KEY, "test_rows", *OUTCOME_COLUMNS, *QUALITY_METRICS
    )


def error_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total balance of false negatives and false positives."""
    return evaluation.prediction_metrics(SCORES.read(spark, data_dir)).select(
        *RUN_MODEL_KEY, "fn", "fp", *EXPOSURE_COLUMNS
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run and model."""
    return ranking.curve_areas(SCORES.read(spark, data_dir)).select(
        *RUN_MODEL_KEY, "positives", "negatives", "auc_roc"
    )


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each run and model."""
    return ranking.curve_areas(SCORES.read(spark, data_dir)).select(
        *RUN_MODEL_KEY, "curve_points", "auc_pr"
    )


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full metrics report for all runs and models."""
    return report_metrics(
        spark, SCORES.location(data_dir), create_workspace(spark, "metrics")
    )


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by ROC AUC and compare their exposure with the best model's."""
    return ranking.model_ranking(ranking.metrics_table(SCORES.read(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error counts and exposure at each decision threshold from 1% to 99%."""
    return evaluation.threshold_sweep(SCORES.read(spark, data_dir))


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score thresholds that reach 80, 90, 95 and 99% recall, and their cost in false positives."""
    return ranking.threshold_for_recall(SCORES.read(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of each model's predicted probabilities against observed risk rates."""
    return evaluation.score_calibration(SCORES.read(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models' prediction outcomes record by record."""
    return evaluation.model_agreement(SCORES.read(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk rate and cumulative recall for each score decile."""
    return ranking.score_deciles(SCORES.read(spark, data_dir))


def _read_tracing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        SCORES.read(spark, data_dir),
        RUNS.read(spark, data_dir),
        labelled_rows(TRUSTED.read(spark, data_dir)),
    )


def collections_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 flagged obligations per product, ranked by balance at risk."""
    return tracing.collections_worklist(*_read_tracing_inputs(spark, data_dir))


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's classification metrics by product, debtor type and sex."""
    return tracing.segment_model_quality(*_read_tracing_inputs(spark, data_dir))
