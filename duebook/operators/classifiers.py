"""Training, scoring and diagnostics for the two classifiers: a logistic regression baseline and a random forest."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import FOREST_BYTES, run_concurrently
from duebook.cluster.workspace import create_small_dataframe
from duebook.operators.features import (
    FEATURES,
    SCALED_FEATURES,
    FeaturePreprocessor,
    learn_preparation,
)
from duebook.operators.modelling import class_weights
from duebook.operators.predictors import validate_predictors
from duebook.operators.reshape import explode_records
from duebook.schema import (
    RANDOM_FOREST,
    LABEL_COLUMN,
    LOGISTIC_REGRESSION,
    MODELS,
    PREDICTORS,
    SCORE_WITH_BALANCE_SCHEMA,
)
from duebook.settings import ModelSettings

L2_PENALTY = 0.01
DECISION_THRESHOLD = 0.5

# Tree splits depend only on the order of values, so only logistic regression needs scaled features.
FEATURES_COLUMN_BY_MODEL = {
    LOGISTIC_REGRESSION: SCALED_FEATURES,
    RANDOM_FOREST: FEATURES,
}

_WEIGHT_COLUMN = "class_weight"

# A logistic regression iteration does little work per row, so smaller tasks would be dominated by overhead.
_LOGISTIC_ROWS_PER_TASK = 100_000
# These two determine which rows each tree samples, so they must not depend on settings or the cluster.
_TRAIN_ROWS_PER_TASK = 250_000
_MIN_TRAIN_TASKS = 8
# A random forest caches one integer per row and feature, regardless of vector sparsity.
_FOREST_BYTES_PER_VALUE = 4

# The forest's label metadata declares both classes, which saves a scan and keeps two probabilities if one class
# has no rows. Logistic regression must not use it: it would treat an all-negative portfolio as all-positive.
_DECLARED_LABEL = "declared_label"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Weighted training rows with their fitted preprocessor and class counts. Reusable across models."""

    rows: DataFrame
    preparation: FeaturePreprocessor
    label_rows: Mapping[int, int]

    @property
    def size(self) -> int:
        return sum(self.label_rows.values())

    @property
    def has_both_labels(self) -> bool:
        return all(self.label_rows.values())


def prepare_training(
    train_df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    exact_medians: bool = False,
) -> TrainingSet:
    """Compute class weights and fit the preprocessor. ``train_df`` is read several times and should be materialised."""
    validate_predictors(train_df, predictors)
    class_stats, preprocessor = run_concurrently(
        train_df.sparkSession,
        class_weights(train_df).collect,
        partial(learn_preparation, train_df, predictors, exact_medians),
    )
    weights = {row[LABEL_COLUMN]: row[_WEIGHT_COLUMN] for row in class_stats}
    weighted_df = train_df.withColumn(
        _WEIGHT_COLUMN,
        F.when(F.col(LABEL_COLUMN) == 1, weights[1]).otherwise(weights[0]),
    )
    return TrainingSet(
        weighted_df,
        preprocessor,
        {row[LABEL_COLUMN]: row.train_rows for row in class_stats},
    )


def logistic_estimator(
    max_iterations: int, tolerance: float = 1e-6
) -> LogisticRegression:
    columns = {
        "featuresCol": FEATURES_COLUMN_BY_MODEL[LOGISTIC_REGRESSION],
        "labelCol": LABEL_COLUMN,
        "weightCol": _WEIGHT_COLUMN,
    }
    return LogisticRegression(
        maxIter=max_iterations, tol=tolerance, regParam=L2_PENALTY, **columns
    )


def forest_estimator(trees: int, max_depth: int, seed: int) -> RandomForestClassifier:
    columns = {
        "featuresCol": FEATURES_COLUMN_BY_MODEL[RANDOM_FOREST],
        "labelCol": _DECLARED_LABEL,
        "weightCol": _WEIGHT_COLUMN,
    }
    return RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, seed=seed, **columns
    )


def build_estimators(
    settings: ModelSettings, seed: int, model_names: Sequence[str] = MODELS
) -> dict[str, Estimator]:
    """Build an unfitted estimator for each of ``model_names``."""
    factories = {
        LOGISTIC_REGRESSION: partial(logistic_estimator, settings.lr_max_iter),
        RANDOM_FOREST: partial(
            forest_estimator, settings.rf_trees, settings.rf_max_depth, seed
        ),
    }
    return {name: factories[name]() for name in model_names}


def _repartition_deterministically(training: TrainingSet) -> DataFrame:
    """Partition and sort the training rows using only their keys and row count, since the forest samples per partition."""
    num_partitions = max(
        math.ceil(training.size / _TRAIN_ROWS_PER_TASK), _MIN_TRAIN_TASKS
    )
    return training.rows.repartition(num_partitions, "record_key").sortWithinPartitions(
        "record_key"
    )


def _plan_fit_batches[Name](
    training: TrainingSet, estimators: Mapping[Name, Estimator]
) -> list[list[Name]]:
    """Group estimator names into batches that can be fitted concurrently. Each large forest gets its own batch.

    Each fit caches its own copy of the rows and reads it on every pass. If the copies do not all fit in memory,
    they evict one another to disk, forcing every forest to reload all its rows at each tree level.
    """
    forest_bytes = (
        training.size
        * len(training.preparation.feature_names)
        * _FOREST_BYTES_PER_VALUE
    )
    if forest_bytes < FOREST_BYTES.of(training.rows.sparkSession):
        return [list(estimators)]
    forests = [
        name
        for name, estimator in estimators.items()
        if isinstance(estimator, RandomForestClassifier)
    ]
    return [
        [name for name in estimators if name not in forests],
        *([name] for name in forests),
    ]


def fit_models[Name](
    training: TrainingSet, estimators: Mapping[Name, Estimator]
) -> dict[Name, PipelineModel]:
    """Fit the estimators, concurrently where memory allows, and return each as a pipeline with its preprocessing.

    Every fit reads the feature vectors two or three times, so they are built once, cached and shared.
    If an executor is lost, its partitions are recomputed from the materialised training rows.
    """
    if not training.size:
        raise ValueError("There are no train rows to fit a model on")
    encoder = training.preparation.encoding()
    scaler = training.preparation.scaling()
    features_df = (
        encoder.transform(_repartition_deterministically(training))
        .select(FEATURES, LABEL_COLUMN, _WEIGHT_COLUMN)
        .persist()
    )
    try:
        logistic_partitions = math.ceil(features_df.count() / _LOGISTIC_ROWS_PER_TASK)
        declared_label = F.col(LABEL_COLUMN).alias(
            _DECLARED_LABEL, metadata=_BINARY_LABEL_METADATA
        )
        input_df = scaler.transform(features_df).select("*", declared_label)
        fit_fns = {
            name: partial(
                estimator.fit,
                (
                    input_df.coalesce(logistic_partitions)
                    if isinstance(estimator, LogisticRegression)
                    else input_df
                ),
            )
            for name, estimator in estimators.items()
        }
        models = dict.fromkeys(estimators)
        for batch in _plan_fit_batches(training, estimators):
            models.update(
                zip(
                    batch,
                    run_concurrently(
                        features_df.sparkSession, *[fit_fns[name] for name in batch]
                    ),
                    strict=True,
                )
            )
    finally:
        features_df.unpersist()
    stages = {FEATURES: encoder.stages, SCALED_FEATURES: [*encoder.stages, scaler]}
    return {
        name: PipelineModel([*stages[model.getFeaturesCol()], model])
        for name, model in models.items()
    }


def with_risk_predictions(
    df: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each row once per model, with ``model``, ``prediction`` and ``risk_probability`` added.

    Rows with unseen codes or null predictors are also scored. The models must have been fitted
    together so that they share their preprocessing stages, which are applied only once.
    """
    validate_predictors(df)
    if len({model.stages[0].uid for model in models.values()}) > 1:
        raise ValueError(
            f"These models were not fitted together; train the run again: {', '.join(models)}"
        )
    shared_stages = {
        stage.uid: stage for model in models.values() for stage in model.stages[:-1]
    }
    scored_df = PipelineModel(list(shared_stages.values())).transform(df)
    model_scores = []
    for index, (name, model) in enumerate(models.items()):
        classifier = model.stages[-1]
        probability_col = f"probability_{index}"
        output_params = {
            classifier.probabilityCol: probability_col,
            classifier.rawPredictionCol: "",
            classifier.predictionCol: "",
        }
        scored_df = classifier.transform(scored_df, output_params)
        model_scores.append(
            {"model": name, "risk_probability": vector_to_array(probability_col)[1]}
        )
    return scored_df.select(*df.columns, explode_records(model_scores)).withColumn(
        "prediction", verdict()
    )


def verdict() -> Column:
    """Return the predicted label: 1.0 if ``risk_probability`` exceeds the decision threshold, otherwise 0.0."""
    return (F.col("risk_probability") > DECISION_THRESHOLD).cast("double")


def score_records(
    df: DataFrame, models: Mapping[str, PipelineModel], run_id: str
) -> DataFrame:
    """Score each record with each model, keeping its balance for computing misclassification costs."""
    scored_df = with_risk_predictions(df, models).withColumns(
        {"run_id": F.lit(run_id), "actual_label": F.col(LABEL_COLUMN)}
    )
    return scored_df.select(*SCORE_WITH_BALANCE_SCHEMA.names)


def feature_diagnostics(
    spark: SparkSession,
    models: Mapping[str, PipelineModel],
    feature_names: Sequence[str],
    run_id: str,
) -> DataFrame:
    """Return logistic regression coefficients and random forest importances with readable feature names."""
    rows = []
    for name, model in models.items():
        classifier = model.stages[-1]
        if isinstance(classifier, LogisticRegressionModel):
            metric = "coefficient"
            values = classifier.coefficients
        else:
            metric = "importance"
            values = classifier.featureImportances
        for index, (feature, value) in enumerate(
            zip(feature_names, values.toArray().tolist(), strict=True)
        ):
            rows.append((run_id, name, metric, index, feature, value, abs(value)))
    schema = (
        "run_id string, model string, metric string, feature_index int, feature_name string, "
        "value double, absolute_value double"
    )
    return create_small_dataframe(spark, rows, schema)
