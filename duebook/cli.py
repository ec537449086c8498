"""Command-line interface with one subcommand per job. Only aggregates are ever printed."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.session import build_session
from duebook.functions.periods import Period
from duebook.operators.evaluation import score_inventory
from duebook.operators.validation import period_totals
from duebook.plans import (
    clean,
    export,
    feature_tables,
    forecast,
    ingest,
    maintain,
    monthly,
    profile,
    score,
    studies,
    train,
    validate,
    workbooks,
)
from duebook.queries.index import discover_queries
from duebook.schema import (
    RANDOM_FOREST,
    LINE_SCHEMA,
    MODELS,
    SCORE_WITH_BALANCE_SCHEMA,
    RAW_SCHEMA,
)
from duebook.settings import (
    DEFAULT_CUTOFF,
    DEFAULT_EXPERIMENT,
    DEFAULT_SALT,
    TARGET_RULES,
    Experiment,
    ModelSettings,
)
from duebook.sources.model_store import load_model
from duebook.sources.score_zone import publish_scores, read_score_table, read_scores
from duebook.sources.tables import read_table, replace_table
from duebook.streaming import corrections, loads, monitors
from duebook.streaming.arrivals import read_file_stream

logger = logging.getLogger(__name__)

# Read the salt from the environment: command-line arguments are visible to other users and in cluster logs.
SALT_VARIABLE = "DUEBOOK_KEY_SALT"

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]
Options = Callable[[argparse.ArgumentParser], None]

_LOCATIONS = {
    "source": "what to read",
    "output": "where to write",
    "zone": "the trusted zone",
    "catalog": "the table of known codes",
    "set-aside": "where rows of other periods go",
    "quarantine": "where unusable files, lines and corrections go",
    "reports": "where reports go",
    "models": "the model store",
    "scores": "the score zone",
    "base": "the folder that holds all zones",
    "tables": "the folder of tables, each stored as <name>.parquet",
    "inbox": "the folder in which Parquet files arrive",
    "progress": "where the stream keeps its progress",
}

COMMANDS: list[tuple[Job, Sequence[str | Options]]] = []


def _register_command(*arguments: str | Options) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand with the given location arguments and option groups."""

    def register(job: Job) -> Job:
        COMMANDS.append((job, arguments))
        return job

    return register


def _cutoff_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        type=datetime.date.fromisoformat,
        default=DEFAULT_CUTOFF,
        help="cut-off date",
    )


def _periods_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--periods",
        nargs="+",
        type=Period.parse,
        metavar="YYYY-MM",
        help="read only these months",
    )


def _interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )


def _buckets_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        type=int,
        default=corrections.DEFAULT_BUCKETS,
        help="folders per month",
    )


def _spelling_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--any-spelling",
        action="store_true",
        help="also know headers like FechaDeNacimiento",
    )


def _current_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--current",
        required=True,
        type=Period.parse,
        metavar="YYYY-MM",
        help="the latest month",
    )


def _model_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        choices=MODELS,
        default=RANDOM_FOREST,
        help="the saved model to apply",
    )


def _query_option(parser: argparse.ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of the queries below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{query.__doc__}" for name, query in queries.items()
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", required=True, help="names the run's reports, models and scores"
    )
    parser.add_argument(
        "--target",
        choices=TARGET_RULES,
        default=DEFAULT_EXPERIMENT.target.name,
        help="risk rule",
    )


def _training_options(parser: argparse.ArgumentParser) -> None:
    _run_options(parser)
    _periods_option(parser)
    defaults = DEFAULT_EXPERIMENT
    parser.add_argument(
        "--test-size",
        type=float,
        default=defaults.test_size,
        help="share of rows held out",
    )
    parser.add_argument(
        "--sample-fraction",
        type=float,
        default=defaults.sample_fraction,
        help="share of rows used",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=defaults.seed,
        help="seed of the sample and the forest",
    )
    parser.add_argument(
        "--lr-max-iter",
        type=int,
        default=defaults.models.lr_max_iter,
        help="logistic iterations",
    )
    parser.add_argument(
        "--rf-trees",
        type=int,
        default=defaults.models.rf_trees,
        help="trees in the forest",
    )
    parser.add_argument(
        "--rf-max-depth",
        type=int,
        default=defaults.models.rf_max_depth,
        help="depth of each tree",
    )
    parser.add_argument(
        "--predictors",
        nargs="+",
        default=defaults.predictors,
        metavar="NAME",
        help="use only these",
    )


def key_salt() -> str:
    """Return the secret salt used to anonymize record keys. Warn and use the default if it is unset."""
    if not os.environ.get(SALT_VARIABLE):
        logger.warning(
            "%s is not set, so anyone who can list obligation numbers can reverse the keys",
            SALT_VARIABLE,
        )
    return os.environ.get(SALT_VARIABLE) or DEFAULT_SALT


def _build_experiment(args: Arguments, **training_params) -> Experiment:
    return Experiment(
        args.run_id, TARGET_RULES[args.target], key_salt(), **training_params
    )


def _build_training_experiment(args: Arguments) -> Experiment:
    model_settings = ModelSettings(args.lr_max_iter, args.rf_trees, args.rf_max_depth)
    params = {
        name: getattr(args, name)
        for name in ("seed", "test_size", "sample_fraction", "predictors", "periods")
    }
    return _build_experiment(args, models=model_settings, **params)


@_register_command("source", "output", _spelling_option)
def export_sheets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export workbooks to TSV files with ISO dates."""
    return export.export_workbooks(
        spark, args.source, args.output, any_spelling=args.any_spelling
    )


@_register_command("source", "base", _cutoff_option)
def load_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate workbooks, land the accepted ones and build the trusted zone from them."""
    return period_totals(
        workbooks.load_workbooks(
            spark, args.source, monthly.Layout(args.base, args.cutoff)
        )
    )


@_register_command("source", "output")
def ingest_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest landed TSV files and list those rejected for an invalid header."""
    return ingest.ingest_files(spark, args.source, args.output).refused_files


@_register_command("source", "reports", _cutoff_option)
def profile_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report nulls, duplicates, cardinalities and distributions of a delivery."""
    return profile.profile_delivery(spark, args.source, args.reports, args.cutoff)[
        "summary"
    ]


@_register_command("source", "zone", _cutoff_option)
def build_zone(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the trusted zone with a cleaned delivery."""
    return period_totals(
        clean.build_trusted_zone(spark, args.source, args.zone, args.cutoff)
    )


@_register_command("source", "catalog", "output", _cutoff_option)
def quarantine_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split a delivery into valid and quarantined rows."""
    validated_df = clean.quarantine_delivery(
        spark, args.source, args.catalog, args.output, args.cutoff
    )
    return validated_df.groupBy("reasons").count()


@_register_command("source", "zone", "set-aside", _cutoff_option)
def load_period(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add or replace one month of the trusted zone."""
    return maintain.load_period(
        spark, args.source, args.zone, args.set_aside, args.cutoff
    )


@_register_command("source", "zone", "reports")
def preview_corrections(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report what correction files would change, without changing the zone."""
    return maintain.preview_corrections(spark, args.source, args.zone, args.reports)


@_register_command("source", "zone", "quarantine")
def apply_corrections(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge correction files into the trusted zone."""
    return maintain.upsert_corrections(spark, args.source, args.zone, args.quarantine)


@_register_command("zone", "reports", _periods_option)
def validate_zone(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report data quality and risk indicators for the trusted zone."""
    return validate.validate_zone(spark, args.zone, args.reports, args.periods)[
        "active_mora_buckets"
    ]


@_register_command("zone", "output", _training_options)
def impute_medians(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the model input rows with numeric nulls imputed."""
    return feature_tables.store_imputed_rows(
        spark, args.zone, args.output, _build_training_experiment(args)
    )


@_register_command("zone", "output", _training_options)
def store_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save the feature vectors and preprocessing for both models."""
    return feature_tables.store_feature_vectors(
        spark, args.zone, args.output, _build_training_experiment(args)
    )


@_register_command("zone", "reports", "models", "scores", _training_options)
def train_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, save and compare both models."""
    reports = train.train_and_compare(
        spark,
        args.zone,
        args.reports,
        args.models,
        args.scores,
        _build_training_experiment(args),
    )
    return reports["metrics"]


@_register_command("zone", "scores", _training_options)
def compare_settings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the lightweight and default model settings."""
    return studies.compare_settings(
        spark, args.zone, args.scores, _build_training_experiment(args)
    )


@_register_command("zone", "scores", _training_options)
def backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on the earlier months and test on the latest."""
    return studies.backtest_latest_period(
        spark, args.zone, args.scores, _build_training_experiment(args)
    )


@_register_command("zone", "reports", _training_options)
def explain_logistic(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the coefficients of the converged logistic model."""
    return studies.converged_coefficients(
        spark, args.zone, args.reports, _build_training_experiment(args)
    )


@_register_command("zone", "output", _training_options)
def explain_scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the feature contributions for each logistic test score and count the main reasons."""
    explanations_df = studies.explain_test_scores(
        spark, args.zone, args.output, _build_training_experiment(args)
    )
    return (
        explanations_df.selectExpr("get(reasons, 0) AS main_reason")
        .groupBy("main_reason")
        .count()
    )


@_register_command("zone", "output", _current_option, _training_options)
def forecast_risk(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score how likely each performing obligation is to be at risk a month later."""
    scores_df = forecast.forecast_risk(
        spark, args.zone, args.current, args.output, _build_training_experiment(args)
    )
    return scores_df.groupBy("model", "anio", "mes").count()


@_register_command("source", "models", "scores", _run_options, _cutoff_option)
def score_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a delivery with a run's saved models."""
    return score_inventory(
        score.score_delivery(
            spark,
            args.source,
            args.models,
            args.scores,
            _build_experiment(args),
            args.cutoff,
        )
    )


@_register_command("source", "scores")
def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a score table to the score zone, without its balances."""
    publish_scores(read_score_table(spark, args.source), args.scores)
    return score_inventory(read_scores(spark, args.scores))


@_register_command("source", "reports")
def report_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare all runs and models in a score table."""
    return score.report_metrics(spark, args.source, args.reports)


@_register_command("zone", "scores", "output", _run_options, _periods_option)
def worklist(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a run's flagged obligations with the highest balance at risk per product."""
    worklist_df = score.store_worklist(
        spark,
        args.zone,
        args.scores,
        args.output,
        _build_experiment(args, periods=args.periods),
    )
    return worklist_df.groupBy("model", "tipo_de_obligacion").count()


@_register_command("source", "base", _cutoff_option)
def prepare_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land, profile, clean and validate a delivery."""
    return monthly.prepare_snapshot(
        spark, args.source, monthly.Layout(args.base, args.cutoff)
    )


@_register_command("source", "base", _training_options, _cutoff_option)
def run_month(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run every stage, from a delivery to saved models and scores."""
    return monthly.run_month(
        spark,
        args.source,
        monthly.Layout(args.base, args.cutoff),
        _build_training_experiment(args),
    )


@_register_command(_query_option, "tables", "output")
def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the result of a predefined query as Parquet."""
    query = discover_queries()[args.query]
    salt_kwargs = (
        {"salt": key_salt()} if "salt" in inspect.signature(query).parameters else {}
    )
    replace_table(query(spark, args.tables, **salt_kwargs), args.output)
    return read_table(spark, args.output).selectExpr("count(*) AS stored_rows")


@_register_command("inbox", "zone", "progress", _cutoff_option, _interval_option)
def stream_load(spark: SparkSession, args: Arguments) -> None:
    """Append incoming raw rows to a trusted zone."""
    raw_df = read_file_stream(spark, args.inbox, RAW_SCHEMA)
    loads.start_trusted_load(
        raw_df, args.zone, args.progress, args.cutoff, args.interval
    ).awaitTermination()


@_register_command("inbox", "output", "progress", _cutoff_option, _interval_option)
def stream_buckets(spark: SparkSession, args: Arguments) -> None:
    """Update delinquency buckets from a stream of raw rows."""
    raw_df = read_file_stream(monitors.monitor_session(spark), args.inbox, RAW_SCHEMA)
    monitors.start_bucket_monitor(
        raw_df, args.output, args.progress, args.cutoff, args.interval
    ).awaitTermination()


@_register_command("inbox", "output", "progress", _interval_option)
def stream_metrics(spark: SparkSession, args: Arguments) -> None:
    """Update metrics from a stream of scores."""
    scores_df = read_file_stream(
        monitors.monitor_session(spark), args.inbox, SCORE_WITH_BALANCE_SCHEMA
    )
    monitors.start_score_monitor(
        scores_df, args.output, args.progress, args.interval
    ).awaitTermination()


@_register_command("inbox", "output", _interval_option, _buckets_option)
def stream_corrections(spark: SparkSession, args: Arguments) -> None:
    """Keep the latest incoming correction per obligation and period."""
    lines_df = read_file_stream(spark, args.inbox, LINE_SCHEMA)
    corrections.start_latest_corrections(
        lines_df, args.output, key_salt(), args.interval, args.buckets
    ).awaitTermination()


@_register_command(
    "inbox",
    "models",
    "output",
    "progress",
    _run_options,
    _model_option,
    _cutoff_option,
    _interval_option,
)
def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score incoming raw rows with a saved model."""
    raw_df = read_file_stream(spark, args.inbox, RAW_SCHEMA)
    models = {args.model: load_model(spark, args.models, args.run_id, args.model)}
    query = loads.start_scoring(
        raw_df,
        models,
        args.output,
        args.progress,
        _build_experiment(args),
        args.cutoff,
        args.interval,
    )
    query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Loan-portfolio analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job, arguments in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            if callable(argument):
                argument(subparser)
            else:
                subparser.add_argument(
                    f"--{argument}",
                    required=True,
                    metavar="URI",
                    help=_LOCATIONS[argument],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    summary_df = args.job(build_session(f"duebook {args.command}"), args)
    if summary_df is not None:
        summary_df.show(summary_df.count(), truncate=False)
