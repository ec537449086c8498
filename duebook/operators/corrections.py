"""Late-arriving corrections: restated obligations that are upserted into the trusted zone for their period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.functions.measures import sum_or_zero
from duebook.functions.periods import is_reportable_period, period_end
from duebook.functions.risk import is_active, is_non_empty, risk_class
from duebook.operators.cleaning import clean_delivery
from duebook.operators.reshape import merge_on_keys
from duebook.schema import (
    OBLIGATION_KEY,
    LINEAGE_COLUMNS,
    PERIOD_COLUMNS,
    TRUSTED_COLUMNS,
)

# The only columns that correction_impact requires.
IMPACT_COLUMNS = (
    *OBLIGATION_KEY,
    "credito_cerrado",
    "numero_dias_mora",
    "valor_mora_total",
    "valor_saldo_total",
)


def clean_corrections(raw_df: DataFrame) -> DataFrame:
    """Clean loaded corrections, using the end of each row's period as its cut-off date.

    ``reason`` is null for a usable correction; otherwise it reports a missing obligation number or an invalid period.
    """
    reason = F.when(~is_non_empty("numero_de_obligacion"), "no_obligation_number").when(
        ~is_reportable_period(), "invalid_period"
    )
    return clean_delivery(raw_df, period_end(), keep=LINEAGE_COLUMNS).withColumn(
        "reason", reason
    )


def usable_corrections(corrections_df: DataFrame) -> DataFrame:
    return corrections_df.filter(F.col("reason").isNull()).drop("reason")


def rejected_corrections(corrections_df: DataFrame) -> DataFrame:
    return corrections_df.filter(F.col("reason").isNotNull())


def latest_version(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` from the last ingested row, as a struct to preserve nulls."""
    return F.max_by(F.struct(*columns), F.struct(*LINEAGE_COLUMNS))


def get_latest_corrections(
    usable_df: DataFrame, columns: Sequence[str] = TRUSTED_COLUMNS
) -> DataFrame:
    """Return the latest correction per obligation and period, with ``columns`` (all trusted columns by default)."""
    value_columns = [name for name in columns if name not in OBLIGATION_KEY]
    latest_df = usable_df.groupBy(*OBLIGATION_KEY).agg(
        latest_version(*value_columns).alias("latest")
    )
    return latest_df.select(*OBLIGATION_KEY, "latest.*").selectExpr(*columns)


def uncorrected_rows(zone: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Return the rows of ``zone`` with no correction. A correction replaces all rows for its obligation and period."""
    return join_lookup(
        zone, upserts_df.select(*OBLIGATION_KEY), OBLIGATION_KEY, "left_anti"
    ).select(*zone.columns)


def superseded_rows(zone: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Return the rows of ``zone`` that a correction replaces."""
    return join_lookup(
        zone, upserts_df.select(*OBLIGATION_KEY), OBLIGATION_KEY, "left_semi"
    )


def count_updates_and_inserts(zone: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Count, per period, the corrections that update existing keys in ``zone`` and those that insert new ones."""
    keys_df, matched_df = (
        df.select(*OBLIGATION_KEY)
        for df in (upserts_df, superseded_rows(zone, upserts_df))
    )
    flagged_keys_df = keys_df.withColumn("known", F.lit(False)).unionByName(
        matched_df.withColumn("known", F.lit(True))
    )
    return (
        flagged_keys_df.groupBy(*OBLIGATION_KEY)
        .agg(F.max("known").alias("known"))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count_if("known").alias("updated_keys"),
            F.count_if(~F.col("known")).alias("inserted_keys"),
        )
    )


def correction_impact(zone: DataFrame, upserts_df: DataFrame) -> DataFrame:
    """Preview the merge of ``upserts_df`` as obligation counts and balances per period and risk class transition.

    Each obligation takes the worst class and the maximum balance of its rows, or is ``absent`` if it has none.
    """
    # Class names sort from lowest to highest risk.
    obligation_class = F.when(is_active(), risk_class()).otherwise("closed")
    superseded_df = superseded_rows(zone, upserts_df)
    snapshots = [
        df.select(
            *OBLIGATION_KEY,
            obligation_class.alias(f"class_{suffix}"),
            F.col("valor_saldo_total").alias(f"saldo_{suffix}"),
        )
        for suffix, df in (("before", superseded_df), ("after", upserts_df))
    ]
    obligations_df = merge_on_keys(OBLIGATION_KEY, *snapshots).fillna(
        {"class_before": "absent"}
    )
    return obligations_df.groupBy(*PERIOD_COLUMNS, "class_before", "class_after").agg(
        F.count("*").alias("obligations"),
        *[sum_or_zero(name).alias(name) for name in ("saldo_before", "saldo_after")],
    )
