"""Cleaning jobs that load a raw delivery into the trusted zone or split it into passed and quarantined rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.filesystem import get_size_bytes
from duebook.cluster.session import GATHER_BYTES
from duebook.cluster.workspace import temporary_tables
from duebook.functions.periods import Period
from duebook.operators.cleaning import clean_delivery
from duebook.operators.delivery_audits import REASON_OK, validate_rows
from duebook.settings import DEFAULT_CUTOFF
from duebook.sources.deliveries import Delivery, read_delivery
from duebook.sources.tables import read_if_present, read_table, replace_table
from duebook.sources.zones import rebalance_late_rows, read_zone, write_zone


@temporary_tables()
def build_trusted_zone(
    spark: SparkSession, source: str, zone: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean the delivery at ``source``, overwrite ``zone`` with the result and return the stored rows."""
    return store_cleaned(read_delivery(spark, source), zone, cutoff)


def store_cleaned(delivery: Delivery, zone: str, cutoff: datetime.date) -> DataFrame:
    """Same as :func:`build_trusted_zone`, but for a delivery that has already been opened."""
    spark = delivery.rows.sparkSession
    cleaned_df = clean_delivery(delivery.checked_rows(), cutoff)
    if get_size_bytes(spark, delivery.location) > GATHER_BYTES.of(spark):
        cleaned_df = rebalance_late_rows(cleaned_df, Period.of(cutoff))
    write_zone(cleaned_df, zone)
    return read_zone(spark, zone)


@temporary_tables()
def quarantine_delivery(
    spark: SparkSession,
    source: str,
    catalog: str,
    output: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Split a delivery into ``output/verdict=passed`` and ``output/verdict=quarantined``, and return both.

    Quarantined rows keep their delivered text in ``raw``. One write fills both folders,
    so each row is in exactly one of them, however the job is stopped or repeated.
    """
    validated_df = validate_rows(
        read_delivery(spark, source).checked_rows(), read_table(spark, catalog), cutoff
    )
    is_invalid = F.col("reasons") != REASON_OK
    output_df = validated_df.withColumns(
        {
            "raw": F.when(is_invalid, F.col("raw")),
            "verdict": F.when(is_invalid, "quarantined").otherwise("passed"),
        }
    )
    replace_table(output_df, output, "verdict")
    return read_if_present(spark, output, output_df.schema)
