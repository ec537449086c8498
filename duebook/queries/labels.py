"""Queries on the risk label, the modelling dataset and its predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.keys import TRAIN
from duebook.operators import drift, modelling, predictors, target
from duebook.operators.cleaning import clean_delivery
from duebook.queries.inputs import RAW, TRUSTED
from duebook.settings import (
    DEFAULT_EXPERIMENT,
    DEFAULT_SALT,
    CombinedTarget,
    Experiment,
)

SAMPLE_FRACTION = 0.1


def _read_labelled_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return target.labelled_rows(TRUSTED.read(spark, data_dir))


def _read_labelled_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return target.labelled_rows(clean_delivery(RAW.read(spark, data_dir)))


def target_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count, balance and arrears flagged by each candidate target rule."""
    return target.compare_target_rules(TRUSTED.read(spark, data_dir))


def target_combined_rule(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the combined target label and its three input signals for each model row."""
    return modelling.combined_labels(
        TRUSTED.read(spark, data_dir), CombinedTarget(), Experiment(salt=salt)
    )


def target_signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and balances for each combination of the arrears, sub-state and rating signals."""
    return target.signal_overlap(
        _read_labelled_trusted(spark, data_dir), CombinedTarget()
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution (healthy vs. at risk) of the model rows."""
    return target.label_distribution(
        _read_labelled_trusted(spark, data_dir), DEFAULT_EXPERIMENT.run_id
    )


def label_rate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk rate for each code value."""
    return target.label_rate_by_code(_read_labelled_trusted(spark, data_dir))


def predictor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the predictors are present and allowed, and report null counts and constant columns."""
    return predictors.predictor_screen(_read_labelled_trusted(spark, data_dir))


def predictor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and quantiles of each numeric predictor by label."""
    return predictors.predictor_quantiles(_read_labelled_trusted(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical predictor drift between the trusted zone and the delivery."""
    return drift.category_drift(
        _read_labelled_trusted(spark, data_dir),
        _read_labelled_delivery(spark, data_dir),
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric predictor drift between the trusted zone and the delivery."""
    return drift.numeric_drift(
        _read_labelled_trusted(spark, data_dir),
        _read_labelled_delivery(spark, data_dir),
    )


def model_frame(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Build the anonymised modelling dataset: record key, label and allowed predictors."""
    return modelling.model_frame(TRUSTED.read(spark, data_dir), Experiment(salt=salt))


def stratified_sample(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return a reproducible 10% sample of the model rows, stratified by label."""
    model_df = modelling.model_frame(
        TRUSTED.read(spark, data_dir), Experiment(salt=salt), predictors=()
    )
    return modelling.stratified_sample(
        model_df, SAMPLE_FRACTION, DEFAULT_EXPERIMENT.seed
    )


def train_test_split(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Assign each model row to the training or test set."""
    return modelling.build_split_frame(
        TRUSTED.read(spark, data_dir), Experiment(salt=salt), predictors=()
    )


def split_overlap(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Count test rows that share an obligation or debtor with the training set; this leakage inflates test metrics."""
    return modelling.split_overlap(TRUSTED.read(spark, data_dir), Experiment(salt=salt))


def class_weights(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Compute balanced class weights from the training set."""
    return modelling.class_weights(
        modelling.filter_split(train_test_split(spark, data_dir, salt), TRAIN)
    )


def split_summary(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the audit record for a training run with the default settings."""
    return modelling.split_summary(
        train_test_split(spark, data_dir, salt), DEFAULT_EXPERIMENT
    )
