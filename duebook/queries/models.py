"""Queries that train and apply the two classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.workspace import create_workspace, create_small_dataframe
from duebook.functions.periods import Period
from duebook.operators.target import labelled_rows
from duebook.plans import studies
from duebook.plans.forecast import forecast_risk
from duebook.plans.monthly import Layout, run_month
from duebook.plans.score import score_delivery
from duebook.plans.train import fit_run, train_and_compare
from duebook.queries.inputs import RAW, TRUSTED
from duebook.schema import (
    RANDOM_FOREST,
    LOGISTIC_REGRESSION,
    SCORE_COLUMNS,
    SCORE_SCHEMA,
)
from duebook.settings import (
    DEFAULT_CUTOFF,
    DEFAULT_SALT,
    LIGHT_MODEL_SETTINGS,
    Experiment,
)
from duebook.sources.reports import write_report


def _held_out_scores(
    spark: SparkSession, data_dir: str, salt: str, model: str
) -> DataFrame:
    trusted_df = TRUSTED.read(spark, data_dir)
    if labelled_rows(trusted_df).isEmpty():
        return create_small_dataframe(spark, [], SCORE_SCHEMA)
    return (
        fit_run(trusted_df, Experiment(salt=salt), [model])
        .held_out_scores()
        .select(*SCORE_COLUMNS)
    )


def logistic_scores(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Train the class-weighted logistic regression baseline and score the test set."""
    return _held_out_scores(spark, data_dir, salt, LOGISTIC_REGRESSION)


def forest_scores(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Train the class-weighted random forest and score the test set."""
    return _held_out_scores(spark, data_dir, salt, RANDOM_FOREST)


def logistic_coefficients(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the intercept and coefficients of the converged logistic regression model."""
    output_dir = create_workspace(spark, "coefficients")
    return studies.converged_coefficients(
        spark, TRUSTED.location(data_dir), output_dir, Experiment(salt=salt)
    )


def explain_scores(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the predictor contributions and top reasons for each logistic regression test score."""
    output_dir = create_workspace(spark, "explanations")
    return studies.explain_test_scores(
        spark, TRUSTED.location(data_dir), output_dir, Experiment(salt=salt)
    )


def feature_diagnostics(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Train both models and report their per-feature diagnostics."""
    run = fit_run(TRUSTED.read(spark, data_dir), Experiment(salt=salt))
    return write_report(run.diagnostics(), create_workspace(spark, "diagnostics"))


def train_compare_models(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Run the training job on the trusted zone and return evaluation metrics for both models."""
    layout = Layout(create_workspace(spark, "training"))
    output_dirs = layout.analytics("training"), layout.models, layout.scores
    return train_and_compare(
        spark, TRUSTED.location(data_dir), *output_dirs, Experiment(salt=salt)
    )["metrics"]


def compare_model_settings(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Compare default and lightweight hyperparameters to assess whether the extra training cost is justified."""
    output_dir = create_workspace(spark, "settings")
    return studies.compare_settings(
        spark, TRUSTED.location(data_dir), output_dir, Experiment(salt=salt)
    )


def latest_period_backtest(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Run an out-of-time backtest: train on earlier months and evaluate on the latest month."""
    output_dir = create_workspace(spark, "backtest")
    return studies.backtest_latest_period(
        spark, TRUSTED.location(data_dir), output_dir, Experiment(salt=salt)
    )


def forecast_next_month_risk(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Predict next-month risk probability for healthy obligations in the trusted zone's last two months."""
    period = Period.of(DEFAULT_CUTOFF).previous
    output_dir = create_workspace(spark, "forecast")
    return forecast_risk(
        spark, TRUSTED.location(data_dir), period, output_dir, Experiment(salt=salt)
    ).drop("run_id")


def score_new_delivery(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Save models trained on the trusted zone, then load them and score the delivery."""
    layout = Layout(create_workspace(spark, "scoring"))
    experiment = Experiment(salt=salt)
    fit_run(TRUSTED.read(spark, data_dir), experiment).save(layout.models)
    return score_delivery(
        spark, RAW.location(data_dir), layout.models, layout.scores, experiment
    )


def full_run(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Run the full monthly pipeline on the delivery with lightweight settings and return its completion record."""
    experiment = Experiment(run_id="official", salt=salt, models=LIGHT_MODEL_SETTINGS)
    return run_month(
        spark,
        RAW.location(data_dir),
        Layout(create_workspace(spark, "month")),
        experiment,
    )
