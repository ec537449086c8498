"""Workbook ingestion job: load source workbooks into the raw zone, then the trusted zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.skew import join_lookup, rebalance_if_skewed
from duebook.cluster.workspace import materialise, temporary_tables
from duebook.operators import sheets
from duebook.plans.clean import store_cleaned
from duebook.plans.monthly import Layout, check_zone
from duebook.schema import SHEET_SCHEMA
from duebook.sources.deliveries import land_delivery
from duebook.sources.reports import Report, write_report
from duebook.sources.tables import read_table


@temporary_tables()
def load_workbooks(spark: SparkSession, source: str, layout: Layout) -> DataFrame:
    """Overwrite the raw and trusted zones of ``layout`` with the workbooks at ``source``, and return the trusted rows.

    A workbook is accepted if its header has exactly the expected columns in order, ignoring case and underscores.
    Rejected workbooks are listed, without any cell values, in the ``refused_workbooks`` report. The job fails unless
    the zone's row count matches the number of data rows in the accepted workbooks.
    """
    sheets_df = sheets.with_standard_headers(
        read_table(spark, source, SHEET_SCHEMA.names)
    )
    header_checks = materialise(sheets.inspect_workbooks(sheets_df), "workbooks")
    accepted_df = header_checks.filter("expected_columns_match")
    rejected_df = header_checks.filter("NOT expected_columns_match")
    write_report(
        Report(rejected_df, ["workbook_id"]), layout.analytics("refused_workbooks")
    )

    raw = sheets.raw_rows(
        join_lookup(
            rebalance_if_skewed(sheets_df),
            accepted_df.select("workbook_id"),
            ["workbook_id"],
            "left_semi",
        )
    )
    trusted = store_cleaned(
        land_delivery(raw, layout.raw), layout.trusted, layout.cutoff
    )
    check_zone(
        trusted, accepted_df.selectExpr("coalesce(sum(data_rows), 0)").first()[0]
    )
    return trusted
