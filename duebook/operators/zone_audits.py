"""Trusted zone audits: inconsistencies, duplicates and the special delinquency code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.keys import fingerprint
from duebook.functions.measures import (
    count_rows,
    histogram_percentile,
    sum_or_zero,
    cumulative_counts,
)
from duebook.functions.risk import has_special_code, is_active, is_non_empty
from duebook.operators.cleaning import RATIOS
from duebook.operators.reshape import explode_records
from duebook.schema import OBLIGATION_KEY, PERIOD_COLUMNS

_RATIO_OUTCOMES = (
    "null_divisor",
    "zero_divisor",
    "negative_divisor",
    "null_numerator",
    "defined_rows",
)


def closed_flag_consistency(trusted_df: DataFrame) -> DataFrame:
    """Cross-check the date-based closed flag against the reported state, counting rows with outstanding amounts."""
    return trusted_df.groupBy("credito_cerrado", "estado", "sub_estado").agg(
        F.count("*").alias("registros"),
        F.count_if(F.col("valor_saldo_total") != 0).alias("rows_with_balance"),
        F.count_if(F.col("valor_mora_total") != 0).alias("rows_with_arrears"),
        F.count_if(F.col("fecha_de_cancelacion") > F.col("fecha_corte")).alias(
            "cancelled_after_cutoff"
        ),
    )


def special_code_profile(trusted_df: DataFrame) -> DataFrame:
    """Profile the special code among active rows by sub-state and rating, to help determine its meaning.

    Rows with the code do not report days past due, so the value is inferred from the arrears start date.
    Percentiles are exact and computed from a histogram of days.
    """
    group_cols = ("sub_estado", "calificacion")
    is_special, days = F.col("special"), F.col("days")
    implied_days = F.datediff("fecha_corte", "fecha_inicio_mora_k")
    days_past_due = F.when(has_special_code(), implied_days).otherwise(
        F.col("numero_dias_mora")
    )
    cumulative_count, non_null_count = cumulative_counts(
        "days", "frequency", *group_cols, "special"
    )
    histogram_df = (
        trusted_df.filter(is_active())
        .groupBy(
            *group_cols,
            has_special_code().alias("special"),
            days_past_due.alias("days"),
        )
        .agg(F.count("*").alias("frequency"), F.sum("valor_saldo_total").alias("saldo"))
        .withColumns({"reached": cumulative_count, "known": non_null_count})
    )

    def compute_percentile(condition: Column, percent: int) -> Column:
        return histogram_percentile(
            F.when(condition, days), "reached", "known", percent
        )

    return histogram_df.groupBy(*group_cols).agg(
        count_rows("frequency").alias("registros"),
        count_rows("frequency", is_special).alias("special_rows"),
        (count_rows("frequency", is_special) / count_rows("frequency")).alias(
            "special_share"
        ),
        sum_or_zero("saldo", is_special).alias("special_saldo"),
        compute_percentile(is_special, 50).alias("implied_p50_days"),
        compute_percentile(~is_special, 50).alias("other_p50_days"),
        compute_percentile(~is_special, 95).alias("other_p95_days"),
    )


def duplicate_obligations(trusted_df: DataFrame) -> DataFrame:
    """Count the duplicated obligations in each period, and how many of them have conflicting values.

    Rows are compared by a 64-bit hash, so only a few bytes per obligation are shuffled
    instead of full rows. Hashes are compared only within an obligation, so the probability
    of missing any given conflict is 2**-64, regardless of the size of the zone.
    """
    row_hash = fingerprint(
        name for name in trusted_df.columns if name not in OBLIGATION_KEY
    )
    obligations_df = (
        trusted_df.select(*OBLIGATION_KEY, row_hash.alias("version"))
        .groupBy(*OBLIGATION_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min("version") != F.max("version")).alias("conflicting"),
        )
    )
    has_obligation_id = is_non_empty("numero_de_obligacion")
    return obligations_df.groupBy(*PERIOD_COLUMNS).agg(
        count_rows("copies").alias("registros"),
        count_rows("copies", ~has_obligation_id).alias("unnumbered_rows"),
        F.count_if(has_obligation_id).alias("obligations"),
        F.count_if(has_obligation_id & (F.col("copies") > 1)).alias(
            "repeated_obligations"
        ),
        (count_rows("copies", has_obligation_id) - F.count_if(has_obligation_id)).alias(
            "surplus_rows"
        ),
        F.count_if(has_obligation_id & F.col("conflicting")).alias(
            "conflicting_obligations"
        ),
    )


def ratio_divisor_checks(trusted_df: DataFrame) -> DataFrame:
    """Report why each ratio is undefined, by product. Each row is counted under its first matching reason."""
    numerator = F.col("numerator")
    divisor = F.col("divisor")
    conditions = (
        divisor.isNull(),
        divisor == 0,
        divisor < 0,
        (divisor > 0) & numerator.isNull(),
        (divisor > 0) & numerator.isNotNull(),
    )
    operands = explode_records(
        {"ratio": name, "numerator": F.col(num_col), "divisor": F.col(div_col)}
        for name, (num_col, div_col) in RATIOS.items()
    )
    return (
        trusted_df.select(operands, "tipo_de_obligacion")
        .groupBy("ratio", "tipo_de_obligacion")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in zip(_RATIO_OUTCOMES, conditions, strict=True)
            ]
        )
    )
