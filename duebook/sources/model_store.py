"""Save and load fitted models, including their feature preprocessing, by run ID and model name.

Each is a ``PipelineModel`` with only built-in Spark stages, so it can be loaded without this library.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def model_location(store: str, run_id: str, name: str) -> str:
    return f"{store}/{run_id}/{name}"


def save_model(
    spark: SparkSession, model: PipelineModel, store: str, run_id: str, name: str
) -> None:
    model.write().session(spark).overwrite().save(model_location(store, run_id, name))


def load_model(
    spark: SparkSession, store: str, run_id: str, name: str
) -> PipelineModel:
    return PipelineModel.read().session(spark).load(model_location(store, run_id, name))
