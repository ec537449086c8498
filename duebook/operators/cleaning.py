"""Clean raw text into trusted rows. All transformations are row-wise, so they support both batch and streaming."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.parsing import is_blank, parse_amount, parse_date, parse_integer
from duebook.functions.periods import full_months_between
from duebook.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    RAW_COLUMNS,
    TRUSTED_COLUMNS,
    require_columns,
)
from duebook.settings import DEFAULT_CUTOFF

COLUMN_KINDS = {
    **dict.fromkeys(INTEGER_COLUMNS, "integer"),
    **dict.fromkeys(AMOUNT_COLUMNS, "amount"),
    **dict.fromkeys(DATE_COLUMNS, "date"),
}

_PARSERS = {"integer": parse_integer, "amount": parse_amount, "date": parse_date}

# Maps each derived ratio to its (numerator, denominator) columns.
RATIOS = {
    "ratio_utilizacion": ("valor_saldo_total", "valor_limite"),
    "ratio_cuota_saldo": ("valor_cuota", "valor_saldo_total"),
}


def typed_value_sql(column: str) -> str:
    """Return SQL that trims a raw ``column`` and parses it to its trusted type, giving null if it is unparsable."""
    trimmed_sql = f"trim({column})"
    return (
        _PARSERS[COLUMN_KINDS[column]](trimmed_sql)
        if column in COLUMN_KINDS
        else trimmed_sql
    )


def is_unparsable_sql(raw_sql: str, typed_sql: str) -> str:
    """Return a SQL predicate that is true when a non-blank raw value parses to null."""
    return f"({typed_sql} IS NULL AND NOT {is_blank(raw_sql)})"


def derive_columns(
    typed_df: DataFrame, cutoff: datetime.date | Column = DEFAULT_CUTOFF
) -> DataFrame:
    """Add the cut-off date, closed flag, ages, terms and ratios to typed rows."""
    derived_exprs = {
        "credito_cerrado": "coalesce(fecha_de_cancelacion <= fecha_corte, false)",
        "edad_cliente": f"floor({full_months_between('fecha_corte', 'fecha_de_nacimiento')} / 12)",
        "antiguedad_credito_meses": full_months_between(
            "fecha_corte", "fecha_de_otorgamiento"
        ),
        "meses_hasta_vencimiento": full_months_between(
            "fecha_de_vencimiento", "fecha_corte"
        ),
        **{
            name: f"IF({denominator} > 0, {numerator} / {denominator}, NULL)"
            for name, (numerator, denominator) in RATIOS.items()
        },
    }
    with_cutoff_df = typed_df.withColumn("fecha_corte", F.lit(cutoff))
    return with_cutoff_df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in derived_exprs.items()]
    )


def clean_delivery(
    raw_df: DataFrame,
    cutoff: datetime.date | Column = DEFAULT_CUTOFF,
    keep: Sequence[str] = (),
    blank_as_null: bool = False,
) -> DataFrame:
    """Return one trusted row per raw row. Malformed values never drop a row or fail the job.

    ``cutoff`` may be an expression over the typed columns. The columns in ``keep`` are passed through.
    Blank strings become empty strings, which form their own category, unless ``blank_as_null`` is set.
    """
    require_columns(raw_df, RAW_COLUMNS)
    typed_df = raw_df.selectExpr(
        *[f"{typed_value_sql(name)} AS {name}" for name in RAW_COLUMNS], *keep
    )
    if blank_as_null:
        typed_df = typed_df.replace("", None, list(RAW_COLUMNS))
    return derive_columns(typed_df, cutoff).selectExpr(*TRUSTED_COLUMNS, *keep)
