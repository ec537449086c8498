"""Queries on portfolio composition, trends and debtors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.periods import Period
from duebook.operators import debtors, outlook, portfolio
from duebook.operators.cleaning import clean_delivery
from duebook.operators.target import labelled_rows
from duebook.queries.inputs import RAW, TRUSTED
from duebook.settings import DEFAULT_CUTOFF, DEFAULT_SALT


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery with the previous month to identify new, carried-over, closed and missing obligations."""
    delivery_df = clean_delivery(RAW.read(spark, data_dir), DEFAULT_CUTOFF)
    return portfolio.reconcile_delivery(
        TRUSTED.read(spark, data_dir), delivery_df, Period.of(DEFAULT_CUTOFF)
    )


def portfolio_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and at-risk balances per cut-off by product, loan type and purpose, with subtotals."""
    return portfolio.portfolio_segments(labelled_rows(TRUSTED.read(spark, data_dir)))


def vintage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk rate and at-risk balance by origination year and cut-off."""
    return portfolio.vintage_risk(labelled_rows(TRUSTED.read(spark, data_dir)))


def delinquency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend for each delinquency bucket."""
    return portfolio.delinquency_trend(TRUSTED.read(spark, data_dir))


def bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise month-over-month delinquency bucket transitions, including closed and missing obligations."""
    return portfolio.bucket_migration(TRUSTED.read(spark, data_dir))


def forward_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-, two- and three-month forward risk rates for healthy obligations by rating."""
    return outlook.forward_risk_rates(TRUSTED.read(spark, data_dir))


def debtor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest debtors' share of the active balance at each cut-off."""
    return debtors.debtor_concentration(TRUSTED.read(spark, data_dir))


def preventive_watchlist(
    spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Return healthy obligations whose debtor has another obligation already at risk."""
    return debtors.preventive_watchlist(
        labelled_rows(TRUSTED.read(spark, data_dir)), salt
    )


def distinct_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct debtor and obligation counts by product, per cut-off and overall."""
    return debtors.distinct_debtors(TRUSTED.read(spark, data_dir))
