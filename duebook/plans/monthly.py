"""Monthly pipeline: run every stage from delivery to scores under one base path.

Each stage reads the previous stage's output, and the run aborts on the first failure.
All outputs are overwritten rather than appended to, so a failed run can be recovered by rerunning it.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.filesystem import is_write_committed
from duebook.cluster.workspace import create_small_dataframe, temporary_tables
from duebook.functions.risk import is_active
from duebook.plans.clean import store_cleaned
from duebook.plans.profile import write_profile
from duebook.plans.train import train_and_compare
from duebook.plans.validate import validate_zone
from duebook.schema import LABEL_COLUMN, RUN_MODEL_KEY, TRUSTED_COLUMNS
from duebook.settings import DEFAULT_CUTOFF, Experiment
from duebook.sources.deliveries import land_delivery, read_delivery
from duebook.sources.reports import Report, write_report
from duebook.sources.score_zone import read_scores

logger = logging.getLogger(__name__)


class ZoneCheckError(RuntimeError):
    """Raised when the trusted zone fails row count reconciliation or schema checks."""


@dataclass(frozen=True)
class Layout:
    """Zone paths for one cut-off date. Runs with different cut-offs can share a base path."""

    base: str
    cutoff: datetime.date = DEFAULT_CUTOFF

    @property
    def raw(self) -> str:
        return f"{self.base}/raw/{self.cutoff}"

    @property
    def trusted(self) -> str:
        return f"{self.base}/trusted/{self.cutoff}"

    def analytics(self, stage: str) -> str:
        return f"{self.base}/analytics/{self.cutoff}/{stage}"

    @property
    def models(self) -> str:
        return f"{self.base}/models"

    @property
    def scores(self) -> str:
        return f"{self.base}/scores"

    def completion_record(self, run_id: str) -> str:
        return f"{self.base}/completed_runs/{run_id}"


def check_zone(trusted: DataFrame, delivered_rows: int) -> int:
    """Return the zone's row count; raise :class:`ZoneCheckError` on a count mismatch, missing columns or a label column."""
    row_count = trusted.count()
    missing_columns = [name for name in TRUSTED_COLUMNS if name not in trusted.columns]
    violations = {
        f"has {row_count} rows where the delivery has {delivered_rows}": row_count
        != delivered_rows,
        f"lacks the columns {', '.join(missing_columns)}": bool(missing_columns),
        "holds a label, which only a training run may define": LABEL_COLUMN
        in trusted.columns,
    }
    if any(violations.values()):
        raise ZoneCheckError(
            "The trusted zone "
            + " and ".join(message for message, failed in violations.items() if failed)
        )
    return row_count


@temporary_tables()
def prepare_snapshot(
    spark: SparkSession, source: str, layout: Layout, reuse_landed: bool = False
) -> DataFrame:
    """Land, profile, clean, check and validate the delivery at ``source``; return one row of control totals.

    With ``reuse_landed``, landing is skipped if the raw zone already contains a committed delivery.
    """
    if reuse_landed and is_write_committed(spark, layout.raw):
        logger.warning(
            "Using the delivery that is already in %s; %s is not read",
            layout.raw,
            source,
        )
        source_delivery = landed_delivery = read_delivery(spark, layout.raw)
        landed_delivery.check_header()
    else:
        logger.info("Landing the delivery in %s", layout.raw)
        source_delivery = read_delivery(spark, source)
        landed_delivery = land_delivery(source_delivery.checked_rows(), layout.raw)

    logger.info("Profiling the delivery")
    duplicate_stats = write_profile(
        landed_delivery, layout.analytics("profile"), layout.cutoff
    )["duplicates"].first()

    logger.info("Building the trusted zone in %s", layout.trusted)
    trusted = store_cleaned(landed_delivery, layout.trusted, layout.cutoff)
    trusted_row_count = check_zone(trusted, source_delivery.sizes.total)

    logger.info("Validating the trusted zone")
    reports = validate_zone(spark, layout.trusted, layout.analytics("validation"))
    sentinel_row_count = reports["quality_checks"].first().numero_dias_mora_999
    return (
        reports["active_status"]
        .filter(is_active())
        .agg(
            F.lit(duplicate_stats.total_rows).cast("bigint").alias("raw_rows"),
            F.lit(duplicate_stats.duplicate_rows)
            .cast("bigint")
            .alias("duplicate_rows"),
            F.lit(trusted_row_count).cast("bigint").alias("trusted_rows"),
            F.lit(len(trusted.columns)).alias("trusted_columns"),
            F.lit(LABEL_COLUMN in trusted.columns).alias("has_label"),
            F.coalesce(F.sum("registros"), F.lit(0)).alias("active_rows"),
            F.sum("saldo_total").alias("active_saldo_total"),
            F.sum("mora_total").alias("active_mora_total"),
            F.lit(sentinel_row_count).cast("bigint").alias("numero_dias_mora_999"),
        )
    )


def run_month(
    spark: SparkSession, source: str, layout: Layout, experiment: Experiment
) -> DataFrame:
    """Prepare the delivery and train on it. Returns the run's completion record, one row per model.

    The record is written last and cleared at the start of a rerun, so a non-empty record means every stage succeeded.
    """
    completion_path = layout.completion_record(experiment.run_id)
    if is_write_committed(spark, completion_path):
        write_report(
            Report(create_small_dataframe(spark, [], "run_id string")), completion_path
        )
    control_totals = prepare_snapshot(spark, source, layout, reuse_landed=True).first()

    logger.info("Training run %s", experiment.run_id)
    reports = train_and_compare(
        spark,
        layout.trusted,
        layout.analytics("training"),
        layout.models,
        layout.scores,
        experiment,
    )
    summary = dict(reports["split_summary"].collect())
    counts = {
        "raw_rows": control_totals.raw_rows,
        "trusted_rows": control_totals.trusted_rows,
        "model_rows": summary["total_model_rows"],
        "train_rows": summary["train_rows"],
        "test_rows": summary["test_rows"],
    }
    score_counts = (
        read_scores(spark, layout.scores)
        .filter(F.col("run_id") == experiment.run_id)
        .groupBy(*RUN_MODEL_KEY)
        .agg(
            F.count("*").alias("score_rows"),
            F.sum("actual_label").alias("positive_rows"),
        )
    )
    completion_df = score_counts.join(reports["metrics"], list(RUN_MODEL_KEY)).select(
        *RUN_MODEL_KEY,
        *[F.lit(count).cast("bigint").alias(name) for name, count in counts.items()],
        "score_rows",
        "positive_rows",
        "accuracy",
        "auc_roc",
    )
    return write_report(Report(completion_df, ["model"]), completion_path)
