"""Aggregate reports on the trusted zone: volumes, delinquency and data quality violations.

Reports accept either trusted rows or the much smaller output of :func:`pre_aggregate`.
For pre-aggregated input, ``weight_col`` names the column that holds the source row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.measures import (
    count_rows,
    histogram_percentile,
    share_within,
    total_arrears,
    total_balance,
    cumulative_counts,
)
from duebook.functions.risk import (
    delinquency_bucket,
    has_implausible_age,
    has_special_code,
    is_active,
)
from duebook.operators.profiling import count_values, rank_values
from duebook.schema import PERIOD_COLUMNS, STATUS_COLUMNS

DAYS_PAST_DUE_COLUMN = "numero_dias_mora"
SIGNAL_COLUMNS = (*STATUS_COLUMNS, DAYS_PAST_DUE_COLUMN)


def quality_rules() -> dict[str, Column]:
    """Return each data quality rule's violation condition, keyed by counter name. Nulls are not violations."""
    origination_date = F.col("fecha_de_otorgamiento")
    return {
        "valor_limite_negativo": F.col("valor_limite") < 0,
        "saldo_negativo": F.col("valor_saldo_total") < 0,
        "mora_negativa": F.col("valor_mora_total") < 0,
        "cuota_negativa": F.col("valor_cuota") < 0,
        "otorgamiento_posterior_vencimiento": origination_date
        > F.col("fecha_de_vencimiento"),
        "cancelacion_anterior_otorgamiento": F.col("fecha_de_cancelacion")
        < origination_date,
        "edad_fuera_rango_18_100": has_implausible_age(),
        "numero_dias_mora_999": has_special_code(),
    }


def _rule_counters() -> list[Column]:
    return [
        F.count_if(is_violated).alias(name)
        for name, is_violated in quality_rules().items()
    ]


def pre_aggregate(trusted_df: DataFrame, weight_col: str) -> DataFrame:
    """Aggregate rows to the finest grain this module's reports need, so they can share a single scan."""
    amount_sums = [
        F.sum(name).alias(name) for name in ("valor_saldo_total", "valor_mora_total")
    ]
    return trusted_df.groupBy("credito_cerrado", *SIGNAL_COLUMNS).agg(
        F.count("*").alias(weight_col), *amount_sums, *_rule_counters()
    )


def quality_checks(trusted_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return one row with the total row count and the violation count for each of the :func:`quality_rules`."""
    violation_counts = (
        [count_rows(name).alias(name) for name in quality_rules()]
        if weight_col
        else _rule_counters()
    )
    return trusted_df.agg(count_rows(weight_col).alias("total_rows"), *violation_counts)


def _total_aggregates(weight_col: str | None) -> list[Column]:
    return [count_rows(weight_col).alias("registros"), total_balance(), total_arrears()]


def _mean_days_past_due(weight_col: str | None) -> Column:
    total_days = F.sum(
        F.col(DAYS_PAST_DUE_COLUMN).cast("double")
        * (F.col(weight_col) if weight_col else 1)
    )
    return F.try_divide(
        total_days, count_rows(weight_col, F.col(DAYS_PAST_DUE_COLUMN).isNotNull())
    ).alias("avg_dias_mora")


def active_status(trusted_df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Report row count, balance, arrears and share of rows for active and closed obligations."""
    totals_df = trusted_df.groupBy("credito_cerrado").agg(
        *_total_aggregates(weight_col)
    )
    return totals_df.withColumn("pct_registros", share_within("registros"))


def active_distributions(
    trusted_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Rank the state, sub-state, rating and days past due values of active rows by frequency."""
    return rank_values(
        count_values(trusted_df.filter(is_active()), SIGNAL_COLUMNS, weight_col)
    )


def active_state_substate(
    trusted_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Report row count, balance, arrears and mean days past due for active rows, by state and sub-state."""
    return (
        trusted_df.filter(is_active())
        .groupBy("estado", "sub_estado")
        .agg(*_total_aggregates(weight_col), _mean_days_past_due(weight_col))
    )


def rating_delinquency(
    trusted_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Report arrears and the mean, median and 95th percentile of days past due for active rows, by rating.

    Days past due has low cardinality, so a histogram gives exact percentiles and is cheaper than a sketch.
    """
    cumulative_count, non_null_count = cumulative_counts(
        DAYS_PAST_DUE_COLUMN, "frequency", "calificacion"
    )
    histogram_df = (
        trusted_df.filter(is_active())
        .groupBy("calificacion", DAYS_PAST_DUE_COLUMN)
        .agg(
            count_rows(weight_col).alias("frequency"),
            F.sum("valor_mora_total").alias("valor_mora_total"),
        )
        .withColumns({"reached": cumulative_count, "known": non_null_count})
    )
    percentiles = [
        histogram_percentile(
            F.col(DAYS_PAST_DUE_COLUMN), "reached", "known", percent
        ).alias(f"p{percent}_dias_mora")
        for percent in (50, 95)
    ]
    return histogram_df.groupBy("calificacion").agg(
        count_rows("frequency").alias("registros"),
        _mean_days_past_due("frequency"),
        *percentiles,
        total_arrears(),
    )


def delinquency_buckets(
    trusted_df: DataFrame,
    weight_col: str | None = None,
    per_period: bool = False,
    null_bucket: str | None = None,
) -> DataFrame:
    """Report row count, balance and arrears for the active portfolio, by days-past-due bucket."""
    group_cols = PERIOD_COLUMNS if per_period else ()
    return (
        trusted_df.filter(is_active())
        .groupBy(*group_cols, delinquency_bucket(null_bucket))
        .agg(*_total_aggregates(weight_col))
    )


def period_totals(trusted_df: DataFrame) -> DataFrame:
    """Compute a zone's control totals per period, used to reconcile a load."""
    return trusted_df.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("registros"),
        F.count_if(is_active()).alias("active_rows"),
        F.count_if(has_special_code()).alias("special_rows"),
        total_balance(),
        total_arrears(),
    )
