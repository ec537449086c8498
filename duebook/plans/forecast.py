"""Early-warning job: predict which currently healthy obligations will be at risk next month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import (
    materialise,
    create_small_dataframe,
    temporary_tables,
)
from duebook.functions.periods import Period, in_period, in_periods, up_to_period
from duebook.operators import classifiers
from duebook.operators.modelling import stratified_sample
from duebook.operators.outlook import build_forecast_examples
from duebook.operators.ranking import metrics_table
from duebook.schema import LABEL_COLUMN, PERIOD_COLUMNS, RUN_MODEL_KEY
from duebook.settings import DEFAULT_EXPERIMENT, Experiment
from duebook.sources.model_store import save_model
from duebook.sources.reports import Report, write_report
from duebook.sources.tables import read_if_present, replace_partitions
from duebook.sources.zones import read_zone

_FORECAST_SCHEMA = "run_id string, model string, record_key string, anio int, mes int, next_label int, risk_probability double"


@temporary_tables()
def forecast_risk(
    spark: SparkSession,
    zone: str,
    current: Period,
    output: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Score the healthy obligations in the ``current`` and previous months, and return the stored scores.

    Both models are trained on all earlier months. The previous month, whose outcomes are now known, is the holdout
    set for the quality report. Later months are not read. Writes ``models``, ``scores`` and ``quality`` to ``output``,
    each under the run id. If the training data lacks either class, returns an empty DataFrame and writes nothing.
    """
    run_id = experiment.run_id
    previous = current.previous
    history = read_zone(spark, zone, experiment.periods).filter(up_to_period(current))
    examples = materialise(build_forecast_examples(history, experiment), "examples")
    labelled_df = examples.filter(
        up_to_period(previous.previous) & F.col(LABEL_COLUMN).isNotNull()
    )
    sampled_df = stratified_sample(
        labelled_df, experiment.sample_fraction, experiment.seed
    )
    training = classifiers.prepare_training(sampled_df, experiment.predictors)
    if not training.has_both_labels:
        return create_small_dataframe(spark, [], _FORECAST_SCHEMA)

    models = classifiers.fit_models(
        training, classifiers.build_estimators(experiment.models, experiment.seed)
    )
    recent_df = examples.filter(in_periods([previous, current])).withColumnRenamed(
        LABEL_COLUMN, "next_label"
    )
    scores = classifiers.with_risk_predictions(recent_df, models).select(
        F.lit(run_id).alias("run_id"),
        "model",
        "record_key",
        *PERIOD_COLUMNS,
        "next_label",
        "risk_probability",
    )
    save_tasks = [
        partial(save_model, spark, model, f"{output}/models", run_id, name)
        for name, model in models.items()
    ]
    run_concurrently(
        spark,
        partial(replace_partitions, scores, f"{output}/scores", *RUN_MODEL_KEY),
        *save_tasks,
    )

    stored_scores = read_if_present(spark, f"{output}/scores", _FORECAST_SCHEMA).filter(
        F.col("run_id") == run_id
    )
    holdout_scores = (
        stored_scores.filter(in_period(previous))
        .withColumnRenamed("next_label", "actual_label")
        .dropna()
    )
    metrics = metrics_table(
        holdout_scores.withColumn("prediction", classifiers.verdict())
    )
    write_report(Report(metrics, RUN_MODEL_KEY), f"{output}/quality/{run_id}")
    return stored_scores
