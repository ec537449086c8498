"""Profiling job: summarise a raw delivery in seven reports that contain no personal data."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.filesystem import get_size_bytes
from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import materialise, temporary_tables
from duebook.operators import profiling
from duebook.operators.reshape import explode_metrics, union_by_name
from duebook.schema import STATUS_COLUMNS
from duebook.settings import DEFAULT_CUTOFF
from duebook.sources.deliveries import Delivery, read_delivery
from duebook.sources.reports import Report, write_reports


@temporary_tables()
def profile_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> dict[str, DataFrame]:
    """Profile the delivery at ``source``. A header mismatch is reported in the summary and does not fail the job."""
    return write_profile(read_delivery(spark, source), output, cutoff)


@temporary_tables()
def write_profile(
    delivery: Delivery, output: str, cutoff: datetime.date
) -> dict[str, DataFrame]:
    """Overwrite the reports in ``output`` and return the written reports by name. Runs two scans concurrently."""
    metadata = {
        "columns": len(delivery.rows.columns),
        "bytes": get_size_bytes(delivery.rows.sparkSession, delivery.location),
        "expected_columns_match": delivery.header_matches,
        "cut_off_date": cutoff,
    }
    column_totals, duplicate_totals = run_concurrently(
        delivery.rows.sparkSession,
        partial(materialise, profiling.column_totals(delivery.rows), "totals"),
        partial(
            materialise,
            profiling.duplicate_totals(delivery.rows, STATUS_COLUMNS),
            "repeats",
        ),
    )
    return write_reports(
        _build_reports(column_totals, duplicate_totals, metadata), output
    )


def _build_reports(
    column_totals: DataFrame,
    duplicate_totals: DataFrame,
    metadata: Mapping[str, object],
) -> dict[str, Report]:
    distributions = profiling.rank_values(
        profiling.count_values(duplicate_totals, STATUS_COLUMNS, "copies")
    )
    return {
        "summary": Report(
            column_totals.select(explode_metrics({"rows": F.col("total"), **metadata}))
        ),
        "nulls": Report(profiling.null_profile(column_totals)),
        "duplicates": Report(profiling.duplicate_profile(duplicate_totals)),
        "cardinality": Report(profiling.cardinality_profile(column_totals)),
        **distribution_reports(distributions, STATUS_COLUMNS, "distribution"),
    }


def distribution_reports(
    distributions: DataFrame, columns: Sequence[str], prefix: str
) -> dict[str, Report]:
    """Build one report per column from ranked value distributions, most frequent value first."""
    return {
        f"{prefix}_{name}": Report(
            distributions.filter(F.col("column_name") == name), ["sort_order"]
        )
        for name in columns
    }


def collect_profile_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the profile reports' exact metrics into a long-format table of ``report``, ``item`` and ``figure``."""
    counts = reports["summary"].filter(F.col("metric").isin("rows", "columns"))
    metrics_by_report = {
        "summary": counts.select("metric", F.col("value").cast("bigint")),
        "nulls": reports["nulls"].select("column_name", "null_count"),
        "duplicates": reports["duplicates"].select(
            F.lit("duplicate_rows"), "duplicate_rows"
        ),
        **{
            name: df.select("value", "count")
            for name, df in reports.items()
            if name.startswith("distribution_")
        },
    }
    return union_by_name(
        df.toDF("item", "figure").select(F.lit(name).alias("report"), "*")
        for name, df in metrics_by_report.items()
    )
