"""Forward risk rates and forecast examples for healthy obligations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.keys import obligation_key
from duebook.functions.measures import count_rows, sum_or_zero
from duebook.functions.periods import is_calendar_period, month_number, period_columns
from duebook.functions.risk import has_special_code, is_active, is_non_empty, is_flagged
from duebook.operators.modelling import predictor_columns
from duebook.operators.predictors import validate_predictors
from duebook.operators.reshape import explode_records
from duebook.schema import LABEL_COLUMN, PERIOD_COLUMNS
from duebook.settings import (
    DEFAULT_EXPERIMENT,
    EXPERIMENTAL_RULE,
    Experiment,
    TargetRule,
)

# Row states in increasing precedence. An obligation's monthly state is the maximum over its rows.
_CLOSED, _SPECIAL, _HEALTHY, _AT_RISK = range(4)


def _monthly_states(
    trusted_df: DataFrame, rule: TargetRule, *extra_aggs: Column
) -> DataFrame:
    """Return one row per non-empty obligation number and calendar ``month``, with its ``state`` and ``extra_aggs``."""
    state = (
        F.when(~is_active(), _CLOSED)
        .when(has_special_code(), _SPECIAL)
        .when(is_flagged(rule), _AT_RISK)
    )
    valid_df = trusted_df.filter(
        is_non_empty("numero_de_obligacion") & is_calendar_period()
    )
    grouped = valid_df.withColumn("row_state", state.otherwise(_HEALTHY)).groupBy(
        "numero_de_obligacion", month_number().alias("month")
    )
    return grouped.agg(F.max("row_state").alias("state"), *extra_aggs)


def _if_healthy(value: Column) -> Column:
    return F.when(F.col("row_state") == _HEALTHY, value)


def _state_after_months(months: int) -> Column:
    """Return the state ``months`` calendar months later, or null if absent. Assumes one row per obligation and month."""
    obligation_window = Window.partitionBy("numero_de_obligacion").orderBy("month")
    return F.first("state").over(obligation_window.rangeBetween(months, months))


def forward_risk_rates(
    trusted_df: DataFrame,
    horizons: Sequence[int] = (1, 2, 3),
    rule: TargetRule = EXPERIMENTAL_RULE,
    min_known_fraction: float = 0.5,
) -> DataFrame:
    """Summarise the outcomes of healthy obligations at each horizon (in months), by month and worst rating.

    An outcome is known if the obligation is at risk, healthy or closed, and unknown if it has the special code or
    is absent. ``forward_rate`` is the at-risk share of known outcomes. It is null if less than ``min_known_fraction``
    of outcomes are known, so a sparse later month yields no rate. Groups where all obligations are absent are omitted.
    """
    extra_aggs = [
        F.max(_if_healthy(F.col(name))).alias(name)
        for name in ("calificacion", "valor_saldo_total")
    ]
    future_states = {
        f"after_{months}": _state_after_months(months) for months in horizons
    }
    transitions_df = (
        _monthly_states(trusted_df, rule, *extra_aggs)
        .withColumns(future_states)
        .filter(F.col("state") == _HEALTHY)
        .groupBy("month", "calificacion", *future_states)
        .agg(F.count("*").alias("copies"), F.sum("valor_saldo_total").alias("saldo"))
    )
    outcomes_df = transitions_df.select(
        "*",
        explode_records(
            {"horizon_months": n, "outcome": F.col(f"after_{n}")} for n in horizons
        ),
    )
    outcome = F.col("outcome")
    healthy_count = count_rows("copies")
    absent_count = count_rows("copies", outcome.isNull())
    known_count = count_rows("copies", outcome != _SPECIAL)
    at_risk_count = count_rows("copies", outcome == _AT_RISK)
    rates_df = outcomes_df.groupBy("month", "calificacion", "horizon_months").agg(
        healthy_count.alias("healthy_obligations"),
        known_count.alias("known_outcomes"),
        at_risk_count.alias("turned_risky"),
        count_rows("copies", outcome == _CLOSED).alias("closed"),
        count_rows("copies", outcome == _SPECIAL).alias("special_code"),
        absent_count.alias("absent"),
        F.when(
            known_count >= min_known_fraction * healthy_count,
            F.try_divide(at_risk_count, known_count),
        ).alias("forward_rate"),
        sum_or_zero("saldo", outcome == _AT_RISK).alias("turned_saldo"),
    )
    return (
        rates_df.filter("absent < healthy_obligations")
        .select(*period_columns(F.col("month")), "*")
        .drop("month")
    )


def build_forecast_examples(
    trusted_df: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Build one example per healthy obligation and month, using the key and predictors of its first model row.

    The label is the next calendar month's outcome: 1 if at risk, 0 if healthy or closed, and null otherwise.
    """
    validate_predictors(trusted_df)
    first_row = F.min(_if_healthy(F.struct(*predictor_columns()))).alias("first_row")
    states_df = _monthly_states(trusted_df, experiment.target, first_row).withColumn(
        "outcome", _state_after_months(1)
    )
    outcome = F.col("outcome")
    label = F.when(outcome != _SPECIAL, (outcome == _AT_RISK).cast("int")).alias(
        LABEL_COLUMN
    )
    healthy_df = states_df.filter(F.col("state") == _HEALTHY).select(
        "*", *period_columns(F.col("month"))
    )
    return healthy_df.select(
        obligation_key(experiment.salt), *PERIOD_COLUMNS, label, "first_row.*"
    )
