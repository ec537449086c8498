"""Portfolio composition and month-over-month changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.measures import share_within, sum_or_zero, total_balance
from duebook.functions.periods import (
    Period,
    in_period,
    is_calendar_period,
    month_number,
    period_columns,
)
from duebook.functions.risk import (
    bucket_name,
    bucket_severity,
    code_or_missing,
    delinquency_bucket,
    is_active,
    is_non_empty,
)
from duebook.operators.reshape import union_by_name
from duebook.schema import LABEL_COLUMN, PERIOD_COLUMNS

SEGMENT_LEVELS = ("tipo_de_obligacion", "tipo_prestamo", "destino")

# Lower than every bucket severity, so an obligation's worst state is closed only if all its rows are closed.
_CLOSED = -1


def portfolio_segments(
    labelled_df: DataFrame, levels: Sequence[str] = SEGMENT_LEVELS
) -> DataFrame:
    """Roll up row counts, risk and balance by cut-off and ``levels``; ``depth`` is the number of grouped levels.

    Subtotals are rolled up from the leaf segments, so each input row is aggregated only once.
    """
    leaf_segments_df = labelled_df.groupBy(
        "fecha_corte", *map(code_or_missing, levels), LABEL_COLUMN
    ).agg(F.count("*").alias("copies"), F.sum("valor_saldo_total").alias("saldo"))
    grouping_sets = [
        ["fecha_corte", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    segments_df = leaf_segments_df.groupingSets(
        grouping_sets, "fecha_corte", *levels
    ).agg(
        F.sum("copies").alias("registros"),
        F.sum(F.col("copies") * F.col(LABEL_COLUMN)).alias("risk_rows"),
        sum_or_zero("saldo").alias("saldo_total"),
        sum_or_zero("saldo", F.col(LABEL_COLUMN) == 1).alias("risk_saldo"),
    )
    return segments_df.select(
        "fecha_corte",
        F.size(F.array_compact(F.array(*levels))).alias("depth"),
        *levels,
        "registros",
        "risk_rows",
        (F.col("risk_rows") / F.col("registros")).alias("risk_rate"),
        "saldo_total",
        "risk_saldo",
    )


def vintage_risk(labelled_df: DataFrame) -> DataFrame:
    """Compute risk by cut-off and origination year, both in absolute terms and relative to the whole portfolio.

    A ``relative_risk`` well above 1 in a recent vintage suggests looser underwriting rather than loan seasoning.
    """
    vintages_df = labelled_df.groupBy(
        "fecha_corte", F.year("fecha_de_otorgamiento").alias("grant_year")
    ).agg(
        F.count("*").alias("registros"),
        F.sum(LABEL_COLUMN).alias("risk_rows"),
        F.avg(LABEL_COLUMN).alias("risk_rate"),
        sum_or_zero("valor_saldo_total").alias("saldo_total"),
        sum_or_zero("valor_saldo_total", F.col(LABEL_COLUMN) == 1).alias("risk_saldo"),
    )
    cutoff_window = Window.partitionBy("fecha_corte")
    portfolio_rate = F.sum("risk_rows").over(cutoff_window) / F.sum("registros").over(
        cutoff_window
    )
    return vintages_df.withColumn(
        "relative_risk", F.try_divide("risk_rate", portfolio_rate)
    )


def delinquency_trend(trusted_df: DataFrame) -> DataFrame:
    """Summarise delinquency buckets by month, with each bucket's share and balance in the previous calendar month."""
    buckets_df = (
        trusted_df.filter(is_active() & is_calendar_period())
        .groupBy(*PERIOD_COLUMNS, delinquency_bucket())
        .agg(F.count("*").alias("registros"), total_balance())
    )
    share = share_within("registros", *PERIOD_COLUMNS).alias("pct_registros")
    shares_df = buckets_df.select(
        *PERIOD_COLUMNS, "bucket_dias_mora", "registros", share, "saldo_total"
    )
    previous_month_window = (
        Window.partitionBy("bucket_dias_mora")
        .orderBy(month_number())
        .rangeBetween(-1, -1)
    )
    return shares_df.withColumns(
        {
            f"previous_{name}": F.first(name).over(previous_month_window)
            for name in ("pct_registros", "saldo_total")
        }
    )


def _max_on_side(value: Column, after: bool) -> Column:
    """Return an aggregate for the maximum ``value`` over an obligation's rows where ``is_after`` equals ``after``."""
    return F.max(F.when(F.col("is_after") == after, value))


def bucket_migration(trusted_df: DataFrame) -> DataFrame:
    """Compute month-to-month transitions of open obligations to a delinquency bucket, closed or absent.

    Each row is used twice: as the start of its month's transition and as the end of the previous
    month's. This lets a single aggregation replace a deduplication and a self-join.
    """
    valid_df = trusted_df.filter(
        is_non_empty("numero_de_obligacion") & is_calendar_period()
    )
    severity = F.when(is_active(), bucket_severity()).otherwise(_CLOSED)
    transitions_df = (
        valid_df.withColumn("is_after", F.explode(F.lit([False, True])))
        .groupBy(
            "numero_de_obligacion",
            (month_number() - F.col("is_after").cast("int")).alias("month"),
        )
        .agg(
            _max_on_side(severity, after=False).alias("start"),
            _max_on_side(severity, after=True).alias("end"),
            _max_on_side(
                F.when(is_active(), F.col("valor_saldo_total")), after=False
            ).alias("saldo"),
        )
        .groupBy("month", "start", "end")
        .agg(
            F.count("*").alias("obligations"), sum_or_zero("saldo").alias("saldo_total")
        )
    )
    start_state = F.col("start")
    end_state = F.col("end")
    observed_transitions_df = transitions_df.withColumn(
        "has_next_month", F.count(end_state).over(Window.partitionBy("month")) > 0
    ).filter(F.col("has_next_month") & (start_state != _CLOSED))
    return observed_transitions_df.select(
        *period_columns(F.col("month")),
        bucket_name(start_state).alias("from_state"),
        F.when(end_state.isNull(), "absent")
        .when(end_state == _CLOSED, "closed")
        .otherwise(bucket_name(end_state))
        .alias("to_state"),
        "obligations",
        share_within("obligations", "month", "start").alias("share"),
        "saldo_total",
    )


def reconcile_delivery(
    trusted_df: DataFrame, delivery_df: DataFrame, period: Period
) -> DataFrame:
    """Reconcile the cleaned delivery for ``period`` with the trusted zone's previous month, by obligation.

    In each month an obligation is active, closed or absent. It is counted once, with its maximum balance.
    """
    combined_df = union_by_name(
        source_df.filter(
            in_period(source_period) & is_non_empty("numero_de_obligacion")
        ).select(
            "numero_de_obligacion",
            "credito_cerrado",
            "valor_saldo_total",
            F.lit(is_after).alias("is_after"),
        )
        for source_df, source_period, is_after in (
            (trusted_df, period.previous, False),
            (delivery_df, period, True),
        )
    )
    agg_exprs = []
    for suffix, after in (("before", False), ("after", True)):
        any_active = _max_on_side(is_active(), after)
        status = (
            F.when(any_active, "active").when(~any_active, "closed").otherwise("absent")
        )
        agg_exprs += [
            status.alias(f"status_{suffix}"),
            _max_on_side(F.col("valor_saldo_total"), after).alias(f"saldo_{suffix}"),
        ]
    obligations_df = combined_df.groupBy("numero_de_obligacion").agg(*agg_exprs)
    return obligations_df.groupBy("status_before", "status_after").agg(
        F.count("*").alias("obligations"),
        *[sum_or_zero(name).alias(name) for name in ("saldo_before", "saldo_after")],
    )
