"""Queries that replay a table through a streaming job and return the job's stored output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.workspace import create_workspace
from duebook.operators.validation import period_totals
from duebook.plans.train import fit_run
from duebook.queries.inputs import LINES, RAW, SCORES, TRUSTED
from duebook.schema import (
    RANDOM_FOREST,
    LINE_SCHEMA,
    SCORE_WITH_BALANCE_SCHEMA,
    RAW_SCHEMA,
    TRUSTED_SCHEMA,
)
from duebook.settings import DEFAULT_SALT, Experiment
from duebook.sources.model_store import load_model
from duebook.sources.tables import read_if_present
from duebook.streaming import corrections, loads, monitors
from duebook.streaming.arrivals import replay_table


def _create_output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    workspace = create_workspace(spark, "stream")
    return f"{workspace}/output", f"{workspace}/progress"


def stream_trusted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stream the delivery into an empty trusted zone, and return totals per period."""
    zone_path, checkpoint_path = _create_output_and_checkpoint_paths(spark)
    replay_table(
        RAW.read(spark, data_dir),
        RAW_SCHEMA,
        partial(loads.start_trusted_load, zone=zone_path, progress=checkpoint_path),
    )
    return period_totals(read_if_present(spark, zone_path, TRUSTED_SCHEMA))


def stream_delinquency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full delivery and return the final delinquency buckets for each period."""
    output_path, checkpoint_path = _create_output_and_checkpoint_paths(spark)
    raw_df = RAW.read(monitors.monitor_session(spark), data_dir)
    replay_table(
        raw_df,
        RAW_SCHEMA,
        partial(
            monitors.start_bucket_monitor, output=output_path, progress=checkpoint_path
        ),
    )
    return read_if_present(
        spark, output_path, monitors.buckets_by_period(raw_df).schema
    )


def stream_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scores and return the final classification metrics and exposure for each model."""
    output_path, checkpoint_path = _create_output_and_checkpoint_paths(spark)
    scores_df = SCORES.read(monitors.monitor_session(spark), data_dir)
    replay_table(
        scores_df,
        SCORE_WITH_BALANCE_SCHEMA,
        partial(
            monitors.start_score_monitor, output=output_path, progress=checkpoint_path
        ),
    )
    return read_if_present(spark, output_path, monitors.score_metrics(scores_df).schema)


def stream_latest_corrections(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Stream correction lines out of order and return the latest correction per obligation and period."""
    output_path = create_workspace(spark, "stream")
    start_query = partial(
        corrections.start_latest_corrections, output=output_path, salt=salt
    )
    replay_table(
        LINES.read(spark, data_dir),
        LINE_SCHEMA,
        start_query,
        comes_first=F.col("line_no") == 1,
    )
    return corrections.read_latest_corrections(spark, output_path)


def stream_scoring(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Score the streamed delivery with a saved random forest and aggregate the stored scores by risk class."""
    model_store_path = create_workspace(spark, "models")
    experiment = Experiment(salt=salt)
    fit_run(TRUSTED.read(spark, data_dir), experiment, [RANDOM_FOREST]).save(
        model_store_path
    )
    models = {
        RANDOM_FOREST: load_model(
            spark, model_store_path, experiment.run_id, RANDOM_FOREST
        )
    }

    output_path, checkpoint_path = _create_output_and_checkpoint_paths(spark)
    start_query = partial(
        loads.start_scoring,
        models=models,
        output=output_path,
        progress=checkpoint_path,
        experiment=experiment,
    )
    replay_table(RAW.read(spark, data_dir), RAW_SCHEMA, start_query)
    return (
        read_if_present(spark, output_path, loads.LIVE_SCORE_SCHEMA)
        .groupBy("risk_class")
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if(F.col("prediction") == 1).alias("flagged_rows"),
            F.avg("risk_probability").alias("mean_probability"),
        )
    )
