"""Model analysis jobs: hyperparameter comparison, backtesting and explainability."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.cluster.workspace import (
    materialise,
    create_small_dataframe,
    temporary_tables,
)
from duebook.functions.keys import TEST, TRAIN
from duebook.functions.periods import (
    Period,
    in_period,
    is_calendar_period,
    month_number,
    period_columns,
)
from duebook.operators import classifiers
from duebook.operators.evaluation import PRECISION_AND_RECALL
from duebook.operators.explanations import EXPLANATION_SCHEMA, explain_records
from duebook.operators.modelling import model_frame, filter_split, stratified_sample
from duebook.operators.ranking import metrics_table
from duebook.operators.reshape import union_by_name
from duebook.plans.train import materialize_split
from duebook.schema import LOGISTIC_REGRESSION, MODELS, PERIOD_COLUMNS
from duebook.settings import (
    DEFAULT_EXPERIMENT,
    MODEL_PRESETS,
    Experiment,
    ModelSettings,
)
from duebook.sources.reports import Report, write_reports
from duebook.sources.score_zone import publish_scores, read_scores
from duebook.sources.tables import read_if_present, replace_table
from duebook.sources.zones import read_zone

logger = logging.getLogger(__name__)

_CONVERGED_TOLERANCE = 1e-9

_BACKTEST_SCHEMA = (
    "model string, anio int, mes int, train_rows bigint, test_rows bigint, positive_rows bigint, "
    "auc_roc double, precision_positive double, recall_positive double"
)


def _published_metrics(scores: DataFrame, score_zone: str, *run_ids: str) -> DataFrame:
    publish_scores(scores, score_zone)
    stored_scores = read_scores(scores.sparkSession, score_zone).filter(
        F.col("run_id").isin(*run_ids)
    )
    return metrics_table(stored_scores).withColumn(
        "positive_rows", F.col("tp") + F.col("fn")
    )


@temporary_tables()
def compare_settings(
    spark: SparkSession,
    zone: str,
    score_zone: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    settings: Mapping[str, ModelSettings] = MODEL_PRESETS,
) -> DataFrame:
    """Fit both models with each preset in ``settings``, on the same rows and features, and rank them by ROC AUC.

    Test scores are published with the preset name as their run id.
    """
    split_df = materialize_split(read_zone(spark, zone), experiment)
    training = classifiers.prepare_training(
        filter_split(split_df, TRAIN), experiment.predictors
    )
    estimators = {
        (preset, name): estimator
        for preset, hyperparameters in settings.items()
        for name, estimator in classifiers.build_estimators(
            hyperparameters, experiment.seed
        ).items()
    }
    models = classifiers.fit_models(training, estimators)
    scores = union_by_name(
        classifiers.score_records(
            filter_split(split_df, TEST),
            {name: models[preset, name] for name in MODELS},
            preset,
        )
        for preset in settings
    )
    metrics = _published_metrics(scores, score_zone, *settings).withColumnRenamed(
        "run_id", "setting"
    )
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("auc_roc"), "setting", "model"))
        .alias("auc_rank")
    )
    return metrics.select(
        "setting",
        "model",
        "test_rows",
        "positive_rows",
        "auc_roc",
        "auc_pr",
        "f1_positive",
        rank,
    )


@temporary_tables()
def backtest_latest_period(
    spark: SparkSession,
    zone: str,
    score_zone: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train on all earlier months and test on the latest. Returns no rows if the training set lacks either class."""
    valid_period_df = read_zone(spark, zone).filter(is_calendar_period())
    model_df = model_frame(valid_period_df, experiment, keep=PERIOD_COLUMNS)
    model_df = materialise(
        stratified_sample(model_df, experiment.sample_fraction, experiment.seed),
        "model-rows",
    )
    latest_period_df = model_df.agg(F.max(month_number()).alias("month")).select(
        *period_columns(F.col("month"))
    )
    latest_period = Period(*latest_period_df.first())
    training = classifiers.prepare_training(
        model_df.filter(~in_period(latest_period)), experiment.predictors
    )
    if not training.has_both_labels:
        return create_small_dataframe(spark, [], _BACKTEST_SCHEMA)

    models = classifiers.fit_models(
        training, classifiers.build_estimators(experiment.models, experiment.seed)
    )
    scores = classifiers.score_records(
        model_df.filter(in_period(latest_period)), models, experiment.run_id
    )
    return _published_metrics(scores, score_zone, experiment.run_id).select(
        "model",
        F.lit(latest_period.anio).alias("anio"),
        F.lit(latest_period.mes).alias("mes"),
        F.lit(training.size).cast("bigint").alias("train_rows"),
        "test_rows",
        "positive_rows",
        "auc_roc",
        *PRECISION_AND_RECALL,
    )


@temporary_tables()
def converged_coefficients(
    spark: SparkSession,
    zone: str,
    output: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit logistic regression until convergence or ``max_iterations``, and return its intercept and coefficients.

    They are written to ``output`` with a convergence report. Returns no rows if the training set lacks either class.
    """
    split_df = materialize_split(read_zone(spark, zone), experiment)
    training = classifiers.prepare_training(
        filter_split(split_df, TRAIN), experiment.predictors, exact_medians=True
    )
    terms, convergence = [], (0, False, None)
    if training.has_both_labels:
        estimator = classifiers.logistic_estimator(max_iterations, _CONVERGED_TOLERANCE)
        lr_model = classifiers.fit_models(training, {LOGISTIC_REGRESSION: estimator})[
            LOGISTIC_REGRESSION
        ].stages[-1]
        names = ["intercept", *training.preparation.feature_names]
        values = [lr_model.intercept, *lr_model.coefficients.toArray().tolist()]
        terms = [
            (index, *term)
            for index, term in enumerate(zip(names, values, strict=True), start=-1)
        ]
        iterations = lr_model.summary.totalIterations
        convergence = (
            iterations,
            iterations < max_iterations,
            lr_model.summary.objectiveHistory[-1],
        )
    logger.info(
        "Logistic fit: %d iterations, converged: %s, objective: %s", *convergence
    )

    coefficients = create_small_dataframe(
        spark, terms, "feature_index int, feature_name string, coefficient double"
    )
    reports = {
        "coefficients": Report(coefficients, ["feature_index"]),
        "convergence": Report(
            create_small_dataframe(
                spark,
                [convergence],
                "iterations int, converged boolean, objective double",
            )
        ),
    }
    return write_reports(reports, output)["coefficients"]


@temporary_tables()
def explain_test_scores(
    spark: SparkSession,
    zone: str,
    output: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Fit logistic regression and write each predictor's contribution to each test record's score under the run id.

    Returns the stored contributions, which are empty if the training set lacks either class.
    """
    split_df = materialize_split(read_zone(spark, zone), experiment)
    training = classifiers.prepare_training(
        filter_split(split_df, TRAIN), experiment.predictors
    )
    contributions = create_small_dataframe(spark, [], EXPLANATION_SCHEMA)
    max_iterations = experiment.models.lr_max_iter
    if training.has_both_labels:
        models = classifiers.fit_models(
            training,
            {LOGISTIC_REGRESSION: classifiers.logistic_estimator(max_iterations)},
        )
        contributions = explain_records(
            filter_split(split_df, TEST), models[LOGISTIC_REGRESSION], training
        )
    run_path = f"{output}/run_id={experiment.run_id}"
    replace_table(contributions, run_path)
    return read_if_present(spark, run_path, EXPLANATION_SCHEMA)
