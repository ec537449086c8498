"""Validation job: build nine reports on data quality and risk indicators from the trusted zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.workspace import temporary_table
from duebook.functions.periods import Period
from duebook.operators import validation
from duebook.operators.reshape import union_by_name
from duebook.plans.profile import distribution_reports
from duebook.sources.reports import Report, write_reports
from duebook.sources.zones import read_zone

_COPIES_COLUMN = "copies"


def validate_zone(
    spark: SparkSession, zone: str, output: str, periods: Sequence[Period] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the reports in ``output`` and return the written reports by name.

    The zone is scanned once, restricted to ``periods`` if given.
    """
    with temporary_table(
        validation.pre_aggregate(read_zone(spark, zone, periods), _COPIES_COLUMN),
        "validation",
    ) as aggregated_df:
        return write_reports(_build_reports(aggregated_df), output)


def _build_reports(df: DataFrame) -> dict[str, Report]:
    distributions = validation.active_distributions(df, _COPIES_COLUMN)
    return {
        "active_status": Report(
            validation.active_status(df, _COPIES_COLUMN), ["credito_cerrado"]
        ),
        **distribution_reports(
            distributions, validation.SIGNAL_COLUMNS, "active_distribution"
        ),
        "active_estado_subestado": Report(
            validation.active_state_substate(df, _COPIES_COLUMN),
            [F.desc("registros"), "estado", "sub_estado"],
        ),
        "active_calificacion_mora": Report(
            validation.rating_delinquency(df, _COPIES_COLUMN), ["calificacion"]
        ),
        "active_mora_buckets": Report(
            validation.delinquency_buckets(df, _COPIES_COLUMN), ["bucket_dias_mora"]
        ),
        "quality_checks": Report(validation.quality_checks(df, _COPIES_COLUMN)),
    }


def collect_validation_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the counts and sums from all validation reports into a long-format table for comparing runs."""
    metric_columns = ("registros", "saldo_total", "mora_total")
    distribution_renames = {"value": "item", "count": "registros"}
    renames_by_report = {
        "active_status": {"credito_cerrado": "item"},
        "active_estado_subestado": {"estado": "item", "sub_estado": "sub_item"},
        "active_calificacion_mora": {"calificacion": "item"},
        "active_mora_buckets": {"bucket_dias_mora": "item"},
        **{
            f"active_distribution_{name}": distribution_renames
            for name in validation.SIGNAL_COLUMNS
        },
    }
    metrics_by_report = {
        name: reports[name].withColumnsRenamed(renames)
        for name, renames in renames_by_report.items()
    }
    metrics_by_report["quality_checks"] = reports["quality_checks"].unpivot(
        [], None, "item", "registros"
    )
    combined_df = union_by_name(
        df.withColumns({"report": F.lit(name), "item": F.col("item").cast("string")})
        for name, df in metrics_by_report.items()
    )
    return combined_df.select("report", "item", "sub_item", *metric_columns)
