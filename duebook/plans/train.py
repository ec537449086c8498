"""Training job: fit two models on the trusted zone and save them with anonymised scores and comparison reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import materialise, temporary_tables
from duebook.functions.keys import TEST, TRAIN
from duebook.operators import classifiers
from duebook.operators.evaluation import confusion_matrix
from duebook.operators.modelling import filter_split, build_split_frame, split_summary
from duebook.operators.ranking import metrics_table
from duebook.operators.target import label_distribution
from duebook.schema import LABEL_COLUMN, MODELS, RUN_MODEL_KEY
from duebook.settings import DEFAULT_EXPERIMENT, Experiment
from duebook.sources.model_store import save_model
from duebook.sources.reports import Report, write_reports
from duebook.sources.score_zone import publish_scores
from duebook.sources.zones import read_zone


@dataclass(frozen=True)
class FittedRun:
    """An experiment's materialised train/test split and the models fitted on its training set."""

    experiment: Experiment
    split: DataFrame
    feature_names: Sequence[str]
    models: Mapping[str, PipelineModel]

    def held_out_scores(self) -> DataFrame:
        return classifiers.score_records(
            filter_split(self.split, TEST), self.models, self.experiment.run_id
        )

    def diagnostics(self) -> Report:
        diagnostics_df = classifiers.feature_diagnostics(
            self.split.sparkSession,
            self.models,
            self.feature_names,
            self.experiment.run_id,
        )
        return Report(
            diagnostics_df, ["model", F.desc("absolute_value"), "feature_index"]
        )

    def save(self, model_store: str) -> None:
        spark = self.split.sparkSession
        run_id = self.experiment.run_id
        run_concurrently(
            spark,
            *[
                partial(save_model, spark, model, model_store, run_id, name)
                for name, model in self.models.items()
            ],
        )


def materialize_split(
    trusted: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Materialise the experiment's train/test split so later passes do not recompute record keys."""
    return materialise(build_split_frame(trusted, experiment), "model-rows")


def fit_run(
    trusted: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    model_names: Sequence[str] = MODELS,
) -> FittedRun:
    """Fit the models in ``model_names`` using the same split, weights and features."""
    split_df = materialize_split(trusted, experiment)
    training = classifiers.prepare_training(
        filter_split(split_df, TRAIN), experiment.predictors
    )
    models = classifiers.fit_models(
        training,
        classifiers.build_estimators(experiment.models, experiment.seed, model_names),
    )
    return FittedRun(experiment, split_df, training.preparation.feature_names, models)


@temporary_tables()
def train_and_compare(
    spark: SparkSession,
    zone: str,
    reports: str,
    model_store: str,
    score_zone: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> dict[str, DataFrame]:
    """Train both models on the ``zone``, and return the written comparison reports by name.

    Every output is stored under the run id, so a rerun overwrites its own outputs without affecting other runs.
    """
    run = fit_run(read_zone(spark, zone), experiment)

    def evaluate() -> dict[str, DataFrame]:
        scores = materialise(run.held_out_scores(), "scores")
        comparison_reports = {
            "label_distribution": Report(
                label_distribution(run.split, experiment.run_id), [LABEL_COLUMN]
            ),
            "split_summary": Report(split_summary(run.split, experiment)),
            "metrics": Report(metrics_table(scores), RUN_MODEL_KEY),
            "confusion_matrix": Report(
                confusion_matrix(scores), [*RUN_MODEL_KEY, "actual_label", "prediction"]
            ),
            "feature_diagnostics": run.diagnostics(),
        }
        write_task = partial(
            write_reports, comparison_reports, f"{reports}/{experiment.run_id}"
        )
        return run_concurrently(
            spark, write_task, partial(publish_scores, scores, score_zone)
        )[0]

    written_reports, _ = run_concurrently(
        spark, evaluate, partial(run.save, model_store)
    )
    return written_reports
