"""Test model metrics on datasets small enough to verify by hand or by pairwise comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from duebook.operators import evaluation, ranking
from tests.helpers import score_table


def test_quality_and_exposure_metrics_for_known_confusion_matrix(spark):
    scores_df = score_table(
        spark, [(0, 0.1)] * 10 + [(0, 0.9)] * 2 + [(1, 0.5)] * 4 + [(1, 0.9)] * 6
    )
    row = evaluation.prediction_metrics(scores_df).first()
    assert [row[name] for name in evaluation.OUTCOME_COLUMNS] == [10, 2, 4, 6]
    assert [row[name] for name in evaluation.QUALITY_METRICS] == pytest.approx(
        [16 / 22, 0.75, 0.6, 2 / 3]
    )
    assert [row[name] for name in evaluation.EXPOSURE_COLUMNS] == [40.0, 20.0]


def test_exposure_is_omitted_without_balance_column(spark):
    metrics_df = ranking.metrics_table(
        score_table(spark, [(1, 0.1), (0, 0.9)]).drop("valor_saldo_total")
    )
    assert set(metrics_df.columns).isdisjoint(evaluation.EXPOSURE_COLUMNS)
    assert metrics_df.select("fn", "fp").first() == (1, 1)


def test_positive_and_negative_zero_scores_are_tied(spark):
    areas = ranking.curve_areas(score_table(spark, [(1, 0.0), (0, -0.0)])).first()
    assert (areas.auc_roc, areas.curve_points) == (0.5, 1)


def test_undefined_metrics_default_to_zero_without_positive_predictions(spark):
    row = evaluation.prediction_metrics(score_table(spark, [(0, 0.1)])).first()
    assert [row[name] for name in evaluation.QUALITY_METRICS] == [1.0, 0.0, 0.0, 0.0]


@pytest.mark.usefixtures("as_if_huge")
def test_auc_is_exact_across_score_bands_and_ties(spark):
    rng = random.Random(5)
    pairs = [
        (label, rng.choice([0.5, rng.betavariate(1 + label, 2)]))
        for label in rng.choices([0, 1], k=600)
    ]
    positive_scores, negative_scores = (
        [score for label, score in pairs if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    scores_df = score_table(spark, pairs)
    exact_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk_probability",
        labelCol="actual_label",
        metricName="areaUnderPR",
        numBins=0,
    )
    expected = pytest.approx(
        (
            u_statistic / len(positive_scores) / len(negative_scores),
            exact_evaluator.evaluate(scores_df),
        ),
        abs=1e-12,
    )

    for df in (
        scores_df,
        scores_df.withColumn("risk_probability", F.col("risk_probability") / 2**40),
    ):
        assert (
            tuple(ranking.curve_areas(df).select("auc_roc", "auc_pr").first())
            == expected
        )


def test_score_equal_to_threshold_is_not_flagged(spark):
    sweep_df = evaluation.threshold_sweep(
        score_table(spark, [(1, percent / 100) for percent in range(101)])
    )
    assert dict(sweep_df.select("threshold_pct", "tp").collect()) == {
        percent: 100 - percent for percent in range(1, 100)
    }


def test_threshold_for_recall_includes_all_tied_scores(spark):
    scores_df = score_table(
        spark, [(1, 0.9), (1, 0.6), (1, 0.6), (0, 0.6), (1, 0.2), (0, 0.1)]
    )
    thresholds_df = ranking.threshold_for_recall(scores_df, [25, 50, 76]).orderBy(
        "recall_target_pct"
    )
    assert [(row.min_score, row.tp, row.fp) for row in thresholds_df.collect()] == [
        (0.9, 1, 0),
        (0.6, 3, 1),
        (0.2, 4, 1),
    ]


def test_true_probabilities_have_no_calibration_error(spark):
    row = evaluation.score_calibration(
        score_table(spark, [(1, 0.25)] + [(0, 0.25)] * 3 + [(1, 1.0)])
    ).first()
    assert (row.calibration_error, row.brier_score) == pytest.approx((0.0, 0.15))
    assert row.expected_risk_saldo == row.risk_saldo == 20.0
