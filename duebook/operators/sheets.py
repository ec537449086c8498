"""Convert source workbook rows to tab-separated records."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.functions.parsing import normalise_sheet_date
from duebook.functions.tsv import join_fields
from duebook.operators.ingestion import check_headers
from duebook.schema import DATE_COLUMNS, RAW_COLUMNS


def is_header_row() -> Column:
    return F.col("row_no") == 1


def inspect_workbooks(sheet_df: DataFrame) -> DataFrame:
    """Report each workbook's header mismatches, data row count and maximum row width."""
    return check_headers(
        sheet_df,
        "workbook_id",
        is_header_row(),
        F.col("cells"),
        F.count_if(~is_header_row()).alias("data_rows"),
        F.max(F.size("cells")).alias("widest_row"),
    )


def _normalize_column_name(name: Column) -> Column:
    """Lowercase the ASCII letters in a column name and remove its underscores."""
    return F.translate(name, f"{string.ascii_uppercase}_", string.ascii_lowercase)


def with_standard_headers(sheet_df: DataFrame) -> DataFrame:
    """Replace header variants such as ``NumeroDiasMora`` with their canonical column names."""
    names = F.lit(list(RAW_COLUMNS))
    name_map = F.map_from_arrays(F.transform(names, _normalize_column_name), names)
    header = F.transform(
        "cells",
        lambda name: F.coalesce(
            F.try_element_at(name_map, _normalize_column_name(name)), name
        ),
    )
    return sheet_df.withColumn(
        "cells", F.when(is_header_row(), header).otherwise(F.col("cells"))
    )


def raw_rows(sheet_df: DataFrame) -> DataFrame:
    """Convert workbook data rows to raw rows with ISO dates. Assumes the expected header and drops extra cells."""
    cell_exprs = [
        f"nullif(get(cells, {i}), '') AS {name}" for i, name in enumerate(RAW_COLUMNS)
    ]
    date_exprs = {name: F.expr(normalise_sheet_date(name)) for name in DATE_COLUMNS}
    return (
        sheet_df.filter(~is_header_row())
        .selectExpr(*cell_exprs)
        .withColumns(date_exprs)
    )


def sheet_rows_to_lines(sheet_df: DataFrame) -> DataFrame:
    """Serialise each sheet row as a TSV record, formatting date columns as ISO dates.

    Column order varies between workbooks, so date columns are located using each workbook's own header.
    """
    date_masks_df = sheet_df.filter(is_header_row()).select(
        "workbook_id",
        F.transform("cells", lambda name: name.isin(*DATE_COLUMNS)).alias("holds_date"),
    )
    cell_sql = f"IF(get(holds_date, place) AND cell != '', {normalise_sheet_date('cell')}, cell)"
    line_sql = join_fields(f"transform(cells, (cell, place) -> {cell_sql})")
    joined_df = join_lookup(sheet_df, date_masks_df, ["workbook_id"], "left")
    return joined_df.selectExpr("workbook_id", "row_no", f"{line_sql} AS line")
