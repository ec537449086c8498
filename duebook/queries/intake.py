"""Ingestion and data quality queries for workbooks, landed files and the raw delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.workspace import materialise, create_workspace
from duebook.functions.measures import total_balance
from duebook.operators import delivery_audits, ingestion, profiling, sheets
from duebook.plans.clean import quarantine_delivery
from duebook.plans.export import export_lines
from duebook.plans.ingest import ingest_files
from duebook.plans.profile import profile_delivery, collect_profile_metrics
from duebook.queries.inputs import CATALOG, LINES, RAW, SHEETS
from duebook.schema import STATUS_COLUMNS


def inspect_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's dimensions and header mismatches without exposing cell values."""
    return sheets.inspect_workbooks(SHEETS.read(spark, data_dir))


def export_sheets_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the workbooks to TSV files with ISO dates and return the record written for each sheet row."""
    lines_df = materialise(
        sheets.sheet_rows_to_lines(SHEETS.read(spark, data_dir)), "sheet-lines"
    )
    export_lines(lines_df, create_workspace(spark, "export"))
    return lines_df


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header against the expected columns before ingestion."""
    return ingestion.header_check(LINES.read(spark, data_dir))


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files and return the loaded rows, rejecting invalid headers and quarantining malformed lines."""
    return ingest_files(
        spark, LINES.location(data_dir), create_workspace(spark, "ingest")
    ).loaded.drop("landed_at")


def profile_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job on the delivery and return the exact metrics from its reports."""
    return collect_profile_metrics(
        profile_delivery(
            spark, RAW.location(data_dir), create_workspace(spark, "profile")
        )
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each column of the delivery."""
    return profiling.null_profile(profiling.column_totals(RAW.read(spark, data_dir)))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the delivery, comparing only non-PII columns."""
    return profiling.duplicate_profile(
        profiling.duplicate_totals(RAW.read(spark, data_dir))
    )


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each code column of the delivery."""
    return profiling.cardinality_profile(
        profiling.column_totals(RAW.read(spark, data_dir))
    )


def profile_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delivery's states, sub-states and ratings by frequency."""
    return profiling.rank_values(
        profiling.count_values(RAW.read(spark, data_dir), STATUS_COLUMNS)
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in the delivery that are missing from the catalog."""
    return delivery_audits.unknown_codes(
        RAW.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric and date values that fail to parse and would become null during cleaning."""
    return delivery_audits.unparsable_values(RAW.read(spark, data_dir))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's dates by format, including those with ambiguous day/month order."""
    return delivery_audits.date_format_audit(RAW.read(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivery into valid and quarantined rows and aggregate counts and balances by failure reasons."""
    output_dir = create_workspace(spark, "quarantine")
    validation_df = quarantine_delivery(
        spark, RAW.location(data_dir), CATALOG.location(data_dir), output_dir
    )
    return validation_df.groupBy("reasons").agg(
        F.count("*").alias("registros"), total_balance()
    )
