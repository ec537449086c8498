"""Queries that build, update and validate the trusted zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.workspace import create_workspace
from duebook.operators import validation, zone_audits
from duebook.plans import clean, maintain
from duebook.plans.monthly import Layout, prepare_snapshot
from duebook.plans.validate import validate_zone, collect_validation_metrics
from duebook.plans.workbooks import load_workbooks
from duebook.queries.inputs import LINES, RAW, SHEETS, TRUSTED
from duebook.sources.zones import write_zone


def _create_temp_trusted_zone(spark: SparkSession, data_dir: str) -> str:
    """Copy the trusted table to a temporary zone that a job can modify, and return its path."""
    zone_path = create_workspace(spark, "zone")
    write_zone(TRUSTED.read(spark, data_dir), zone_path)
    return zone_path


def build_trusted_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivery, write it to a new trusted zone and return the stored rows."""
    return clean.build_trusted_zone(
        spark, RAW.location(data_dir), create_workspace(spark, "zone")
    )


def workbooks_to_trusted_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks with a valid header through the raw zone into a new trusted zone, and return its rows."""
    return load_workbooks(
        spark, SHEETS.location(data_dir), Layout(create_workspace(spark, "workbooks"))
    )


def prepare_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, profile, clean and validate the delivery, and return the control totals."""
    return prepare_snapshot(
        spark, RAW.location(data_dir), Layout(create_workspace(spark, "snapshot"))
    )


def load_period_into_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's month into the zone, quarantine late rows, and return totals per period."""
    zone_path = _create_temp_trusted_zone(spark, data_dir)
    return maintain.load_period(
        spark, RAW.location(data_dir), zone_path, create_workspace(spark, "set-aside")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the risk class changes that merging the correction files would cause."""
    report_path = create_workspace(spark, "preview")
    return maintain.preview_corrections(
        spark, LINES.location(data_dir), TRUSTED.location(data_dir), report_path
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections into the zone and return totals per period."""
    zone_path = _create_temp_trusted_zone(spark, data_dir)
    return maintain.upsert_corrections(
        spark, LINES.location(data_dir), zone_path, create_workspace(spark, "rejected")
    )


def validate_trusted_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job on the zone and return the counts and sums from its reports."""
    return collect_validation_metrics(
        validate_zone(
            spark, TRUSTED.location(data_dir), create_workspace(spark, "validation")
        )
    )


def active_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio totals for active and closed obligations."""
    return validation.active_status(TRUSTED.read(spark, data_dir))


def active_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states, sub-states, ratings and days past due of active obligations by frequency."""
    return validation.active_distributions(TRUSTED.read(spark, data_dir))


def active_state_substate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, balance, arrears and mean days past due of active obligations by state and sub-state."""
    return validation.active_state_substate(TRUSTED.read(spark, data_dir))


def rating_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency statistics for active obligations by rating."""
    return validation.rating_delinquency(TRUSTED.read(spark, data_dir))


def delinquency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active obligations into buckets by days past due."""
    return validation.delinquency_buckets(TRUSTED.read(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check on amounts, date order, age and the special code."""
    return validation.quality_checks(TRUSTED.read(spark, data_dir))


def closed_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the closed flag against the reported state and any outstanding balance or arrears."""
    return zone_audits.closed_flag_consistency(TRUSTED.read(spark, data_dir))


def special_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the special delinquency code: its distribution, balance and implied days past due."""
    return zone_audits.special_code_profile(TRUSTED.read(spark, data_dir))


def duplicate_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate obligations per period, distinguishing exact duplicates from conflicting records."""
    return zone_audits.duplicate_obligations(TRUSTED.read(spark, data_dir))


def ratio_divisor_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with undefined ratios by product and cause."""
    return zone_audits.ratio_divisor_checks(TRUSTED.read(spark, data_dir))
