"""Append-only streams that write one output row per input row.

Spark's file sink commits a batch's files to its metadata log only after the batch completes,
so readers see every row exactly once, even if a batch is retried.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.keys import obligation_key
from duebook.functions.risk import is_active, risk_class
from duebook.operators.classifiers import with_risk_predictions
from duebook.operators.cleaning import clean_delivery
from duebook.schema import PERIOD_COLUMNS
from duebook.settings import DEFAULT_CUTOFF, DEFAULT_EXPERIMENT, Experiment
from duebook.sources.zones import prepare_zone_for_streaming
from duebook.streaming.arrivals import start_query

LIVE_SCORE_SCHEMA = "model string, record_key string, anio int, mes int, risk_class string, prediction double, risk_probability double"


def start_trusted_load(
    raw: DataFrame,
    zone: str,
    progress: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean raw rows and append them to ``zone``, partitioned by period. This stream must be the zone's only writer."""
    prepare_zone_for_streaming(raw.sparkSession, zone)
    writer = (
        clean_delivery(raw, cutoff)
        .writeStream.format("parquet")
        .partitionBy(*PERIOD_COLUMNS)
        .option("path", zone)
    )
    return start_query(writer, progress, interval)


def start_scoring(
    raw: DataFrame,
    models: Mapping[str, PipelineModel],
    output: str,
    progress: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Score all active rows with the fitted ``models``, including rows excluded from training by a special code.

    Duplicates cannot be numbered in an unbounded stream, so all rows of an obligation share the same key.
    """
    scored_df = with_risk_predictions(
        clean_delivery(raw, cutoff).filter(is_active()), models
    ).select(
        "model",
        obligation_key(experiment.salt),
        *PERIOD_COLUMNS,
        risk_class(experiment.target).alias("risk_class"),
        "prediction",
        "risk_probability",
    )
    return start_query(
        scored_df.writeStream.format("parquet").option("path", output),
        progress,
        interval,
    )
