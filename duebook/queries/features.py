"""Queries for each feature engineering step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.workspace import materialise, create_workspace
from duebook.functions.keys import TRAIN
from duebook.operators import features
from duebook.operators.modelling import filter_split, build_split_frame
from duebook.plans.feature_tables import store_feature_vectors, store_imputed_rows
from duebook.queries.inputs import TRUSTED
from duebook.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from duebook.settings import DEFAULT_SALT, Experiment


def _split(
    spark: SparkSession, data_dir: str, salt: str, predictors: Sequence[str]
) -> DataFrame:
    return build_split_frame(
        TRUSTED.read(spark, data_dir), Experiment(salt=salt), predictors
    )


def category_index(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the frequency-ordered index of each categorical value, fitted on the training set."""
    return features.category_index(
        _split(spark, data_dir, salt, CATEGORICAL_PREDICTORS)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return the active one-hot indices for each model row."""
    split_df = materialise(
        _split(spark, data_dir, salt, CATEGORICAL_PREDICTORS), "codes"
    )
    return features.one_hot_indices(split_df)


def impute_medians(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Impute null numeric predictors with training-set medians and summarise the imputation per predictor."""
    return store_imputed_rows(
        spark,
        TRUSTED.location(data_dir),
        create_workspace(spark, "imputed"),
        Experiment(salt=salt),
    )


def scale_numerics(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Scale numeric predictors to unit standard deviation, as required by the logistic regression model."""
    split_df = materialise(_split(spark, data_dir, salt, NUMERIC_PREDICTORS), "numbers")
    return features.scale_numerics(
        split_df,
        features.learn_numerics(filter_split(split_df, TRAIN), exact_medians=True),
    )


def assemble_features(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Write both models' feature vectors and return the name and summary statistics of each feature."""
    output_dir = create_workspace(spark, "features")
    return store_feature_vectors(
        spark, TRUSTED.location(data_dir), output_dir, Experiment(salt=salt)
    )
