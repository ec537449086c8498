"""Data quality checks for issues cleaning would hide: unparsable values, mixed date formats, unknown codes and duplicate keys."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.session import LISTED_CODES
from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.functions.parsing import date_form, is_blank
from duebook.functions.risk import has_implausible_age, is_non_empty
from duebook.functions.sql_text import sql_in
from duebook.operators.cleaning import (
    COLUMN_KINDS,
    clean_delivery,
    is_unparsable_sql,
    typed_value_sql,
)
from duebook.schema import (
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    DATE_COLUMNS,
    OBLIGATION_KEY,
    RAW_COLUMNS,
    TRUSTED_COLUMNS,
)
from duebook.settings import DEFAULT_CUTOFF

REASON_OK = "ok"


def unparsable_values(raw_df: DataFrame) -> DataFrame:
    """Count missing, parsed and unparsable values per typed column. Cleaning silently nulls the unparsable ones."""
    column_stats_sql = ", ".join(
        f"struct('{name}', '{kind}', count_if({is_blank(name)}), count({typed_value_sql(name)}))"
        for name, kind in COLUMN_KINDS.items()
    )
    counts_df = raw_df.selectExpr(
        f"array({column_stats_sql}) AS per_column", "count(*) AS total_rows"
    ).select(
        F.inline("per_column").alias(
            "column_name", "kind", "missing_rows", "parsed_rows"
        ),
        "total_rows",
    )
    unparsable_count = (
        F.col("total_rows") - F.col("missing_rows") - F.col("parsed_rows")
    )
    return counts_df.withColumn("unparsable_rows", unparsable_count).drop("total_rows")


def date_format_audit(raw_df: DataFrame) -> DataFrame:
    """Count the values in each date column by format.

    Dates repeat heavily, so values are counted first and each distinct string is classified once.
    """
    value_counts_df = (
        raw_df.unpivot([], list(DATE_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    return value_counts_df.groupBy(
        "column_name", F.expr(date_form("trim(text)")).alias("date_form")
    ).agg(F.sum("count").alias("registros"))


def unknown_codes(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the delivered codes that the catalog does not list for their column, with their row counts."""
    code_counts_df = (
        raw_df.unpivot([], list(CODE_COLUMNS), "column_name", "text")
        .groupBy("column_name", F.trim("text").alias("code"))
        .agg(F.count("*").alias("registros"))
    )
    return code_counts_df.filter(is_non_empty("code")).join(
        catalog_df, ["column_name", "code"], "left_anti"
    )


def validate_rows(
    raw_df: DataFrame, catalog_df: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean and validate every row, keeping its original values in ``raw``.

    ``reasons`` is a comma-separated list of failed checks, or ``ok`` if all pass.
    """
    with_raw_df = _flag_duplicate_keys(raw_df).withColumn("raw", F.struct(*RAW_COLUMNS))
    flagged_df = _flag_unknown_codes(
        clean_delivery(with_raw_df, cutoff, keep=["raw", "repeated_key"]), catalog_df
    )
    origination_date = F.col("fecha_de_otorgamiento")
    failure_conditions = {
        "unparsable": _any_of(
            is_unparsable_sql(f"raw.{name}", name) for name in COLUMN_KINDS
        ),
        "unknown_code": F.col("unknown_code"),
        "negative_amount": F.least(*AMOUNT_COLUMNS) < 0,
        "date_order": origination_date
        > F.least("fecha_de_vencimiento", "fecha_de_cancelacion"),
        "age": has_implausible_age(),
        "repeated_key": F.col("repeated_key"),
    }
    failed_checks = F.concat_ws(
        ",",
        *[F.when(condition, name) for name, condition in failure_conditions.items()],
    )
    reasons = F.when(F.col("found") == "", REASON_OK).otherwise(F.col("found"))
    return flagged_df.withColumn("found", failed_checks).select(
        *TRUSTED_COLUMNS, "raw", reasons.alias("reasons")
    )


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions))


def _flag_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Add ``repeated_key``. Runs before cleaning to avoid shuffling both raw and cleaned copies of each value."""
    keyed_df = raw_df.selectExpr(
        "*", *[f"{typed_value_sql(name)} AS key_{name}" for name in OBLIGATION_KEY]
    )
    join_keys = [f"key_{name}" for name in OBLIGATION_KEY]
    duplicates_df = (
        keyed_df.groupBy(*join_keys)
        .count()
        .filter((F.col("count") > 1) & is_non_empty("key_numero_de_obligacion"))
    )
    lookup_df = materialise(
        duplicates_df.select(*join_keys, F.lit(True).alias("repeated_key")),
        "repeated-keys",
    )
    return join_lookup(keyed_df, lookup_df, join_keys, "left")


def _flag_unknown_codes(cleaned_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add ``unknown_code``. Small catalogs are inlined as ``IN`` predicates to avoid a shuffle."""
    known_codes_df = (
        catalog_df.filter(sql_in("column_name", CODE_COLUMNS))
        .select("column_name", "code")
        .dropna()
    )
    max_inline_codes = LISTED_CODES.of(cleaned_df.sparkSession)
    entries = known_codes_df.take(max_inline_codes + 1)
    if len(entries) > max_inline_codes:
        return _join_unknown_codes(cleaned_df, known_codes_df)
    in_predicates = {
        name: sql_in(name, [code for column, code in entries if column == name])
        for name in CODE_COLUMNS
    }
    return cleaned_df.withColumn(
        "unknown_code",
        _any_of(
            f"({name} != '' AND NOT ({in_predicates[name]}))" for name in in_predicates
        ),
    )


def _join_unknown_codes(cleaned_df: DataFrame, known_codes_df: DataFrame) -> DataFrame:
    """Check each distinct code combination against a large catalog, so the rows need one join instead of thirteen."""
    keyed_df = cleaned_df.withColumn("codes", F.struct(*CODE_COLUMNS))
    combinations_df = materialise(
        keyed_df.select("codes").distinct(), "combinations"
    ).select("codes", "codes.*")
    codes_df = combinations_df.unpivot(
        "codes", list(CODE_COLUMNS), "column_name", "code"
    ).filter(is_non_empty("code"))
    unmatched_df = (
        join_lookup(
            codes_df, known_codes_df.distinct(), ["column_name", "code"], "left_anti"
        )
        .select("codes")
        .distinct()
    )
    return join_lookup(
        keyed_df,
        materialise(unmatched_df.withColumn("unknown_code", F.lit(True)), "faulty"),
        ["codes"],
        "left",
    )
