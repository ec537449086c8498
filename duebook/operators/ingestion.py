"""Parse landed files into raw rows: validate headers, split fields and identify malformed lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.functions.sql_text import sql_text
from duebook.functions.tsv import (
    parse_header,
    split_fields,
    unquote_field,
    strip_carriage_return,
)
from duebook.schema import LINEAGE_COLUMNS, RAW_COLUMNS


def _expected_names() -> Column:
    return F.expr(f"array({', '.join(map(sql_text, RAW_COLUMNS))})")


def compare_header(header_names: Column) -> dict[str, Column]:
    """Return metrics comparing an array of column names with the expected header, without exposing any name."""
    expected_names = _expected_names()
    matches = F.zip_with(
        header_names,
        expected_names,
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    return {
        "header_columns": F.size(header_names),
        "expected_columns_match": header_names == expected_names,
        "first_mismatch": F.when(
            header_names != expected_names, F.array_position(matches, False)
        ).cast("int"),
        "missing_columns": F.size(F.array_except(expected_names, header_names)),
    }


def check_headers(
    df: DataFrame,
    source_col: str,
    is_header: Column,
    header_names: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per ``source_col`` value with the :func:`compare_header` metrics, followed by ``extra_aggs``.

    A missing header is treated as empty. Metrics are computed before the aggregation,
    so a first line that contains personal data instead of a header is never shuffled.
    """
    empty_header_metrics = compare_header(F.array().cast("array<string>"))
    header_aggs = [
        F.when(F.bool_or(is_header), F.max(F.when(is_header, metric)))
        .otherwise(empty_header_metrics[name])
        .alias(name)
        for name, metric in compare_header(header_names).items()
    ]
    return df.groupBy(source_col).agg(*header_aggs, *extra_aggs)


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_data_line() -> Column:
    return ~_is_header() & ~F.col("line").isin("", "\r")


def _parse_header_names() -> Column:
    return F.expr(parse_header(strip_carriage_return("line")))


def header_check(lines_df: DataFrame) -> DataFrame:
    """Compare each landed file's header with the expected header and count its data lines."""
    return check_headers(
        lines_df,
        "file_id",
        _is_header(),
        _parse_header_names(),
        F.count_if(_is_data_line()).alias("data_lines"),
    )


def accepted_files(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file whose first line is in ``lines_df`` and exactly matches the expected header."""
    return lines_df.filter(
        _is_header() & (_parse_header_names() == _expected_names())
    ).select("file_id")


def split_data_lines(lines_df: DataFrame, accepted_files_df: DataFrame) -> DataFrame:
    """Split the data lines of accepted files into ``fields``, adding a ``reason`` for malformed lines."""
    data_lines_df = join_lookup(
        lines_df.filter(_is_data_line()),
        accepted_files_df.select("file_id"),
        ["file_id"],
        "left_semi",
    )
    field_count = F.array_size("fields")
    reason = (
        F.when(field_count.isNull(), "broken_quoting")
        .when(field_count < len(RAW_COLUMNS), "too_few_fields")
        .when(field_count > len(RAW_COLUMNS), "too_many_fields")
    )
    # The generator blocks predicate pushdown, so each line is split once rather than once per filter.
    fields_expr = (
        f"explode(array({split_fields(strip_carriage_return('line'))})) AS fields"
    )
    return data_lines_df.selectExpr("*", fields_expr).withColumn("reason", reason)


def _is_well_formed() -> Column:
    return F.array_size("fields").eqNullSafe(len(RAW_COLUMNS))


def loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert well-formed lines from :func:`split_data_lines` to raw rows, with :data:`LINEAGE_COLUMNS` first."""
    column_exprs = [
        f"{unquote_field(f'get(fields, {index})')} AS {name}"
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return parsed_df.filter(_is_well_formed()).selectExpr(
        *LINEAGE_COLUMNS, *column_exprs
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines from :func:`split_data_lines` with their original text and rejection reason."""
    return parsed_df.filter(~_is_well_formed()).select(
        *LINEAGE_COLUMNS, "reason", "line"
    )


class IngestionResult(NamedTuple):
    """The result of ingesting landed files. Each data line is loaded or malformed, unless its whole file is rejected."""

    loaded: DataFrame
    malformed: DataFrame
    refused_files: DataFrame


def classify_lines(lines_df: DataFrame) -> IngestionResult:
    """Validate each file's header, then classify the data lines of accepted files as loaded or malformed."""
    header_checks_df = materialise(header_check(lines_df), "headers")
    rejected_files_df = header_checks_df.filter("NOT expected_columns_match")
    if "file_path" in lines_df.columns:
        rejected_files_df = rejected_files_df.join(
            lines_df.filter(_is_header()).select("file_id", "file_path"), "file_id"
        )
    parsed_df = split_data_lines(
        lines_df, header_checks_df.filter("expected_columns_match")
    )
    return IngestionResult(
        loaded_rows(parsed_df), malformed_lines(parsed_df), rejected_files_df
    )
