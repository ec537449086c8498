"""Scoring jobs: score a new delivery with saved models, evaluate stored scores and build the collections worklist."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import materialise, temporary_tables
from duebook.operators.classifiers import score_records
from duebook.operators.cleaning import clean_delivery
from duebook.operators.modelling import model_frame
from duebook.operators.ranking import metrics_table
from duebook.operators.target import labelled_rows
from duebook.operators.tracing import WORKLIST_LENGTH, collections_worklist
from duebook.schema import MODELS, PERIOD_COLUMNS, RUN_MODEL_KEY
from duebook.settings import DEFAULT_CUTOFF, DEFAULT_EXPERIMENT, Experiment
from duebook.sources.deliveries import read_delivery
from duebook.sources.model_store import load_model
from duebook.sources.reports import Report, write_report
from duebook.sources.score_zone import publish_scores, read_score_table, read_scores
from duebook.sources.tables import read_table, replace_table
from duebook.sources.zones import read_zone


@temporary_tables()
def score_delivery(
    spark: SparkSession,
    source: str,
    model_store: str,
    score_zone: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    names: Sequence[str] = MODELS,
) -> DataFrame:
    """Score the delivery at ``source`` with the experiment's saved models, and return the stored scores.

    Nothing is fitted on the delivery. Use a separate ``score_zone`` to avoid overwriting the run's test scores.
    """
    run_id = experiment.run_id
    model_df = model_frame(
        clean_delivery(read_delivery(spark, source).checked_rows(), cutoff), experiment
    )
    materialised_df, *models = run_concurrently(
        spark,
        partial(materialise, model_df, "model-rows"),
        *[partial(load_model, spark, model_store, run_id, name) for name in names],
    )
    publish_scores(
        score_records(materialised_df, dict(zip(names, models, strict=True)), run_id),
        score_zone,
    )
    return read_scores(spark, score_zone).filter(
        (F.col("run_id") == run_id) & F.col("model").isin(*names)
    )


def report_metrics(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and return evaluation metrics for every run and model in the score table at ``source``."""
    return write_report(
        Report(metrics_table(read_score_table(spark, source)), RUN_MODEL_KEY), output
    )


@temporary_tables()
def store_worklist(
    spark: SparkSession,
    zone: str,
    score_zone: str,
    output: str,
    experiment: Experiment,
    length: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Write and return a published run's collections worklist. Requires the run's salt to join scores to source rows."""
    labelled_df = labelled_rows(
        read_zone(spark, zone, experiment.periods), experiment.target
    )
    run_columns = {
        "run_id": F.lit(experiment.run_id),
        "key_salt": F.lit(experiment.salt),
    }
    scores = read_scores(spark, score_zone).filter(F.col("run_id") == experiment.run_id)
    worklist = collections_worklist(
        scores,
        labelled_df.select(*PERIOD_COLUMNS).distinct().withColumns(run_columns),
        labelled_df,
        length,
    )
    replace_table(worklist, output)
    return read_table(spark, output)
