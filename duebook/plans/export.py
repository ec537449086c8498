"""Export job: convert workbook rows to TSV files that the other jobs can read as a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.filesystem import exists
from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.operators.sheets import (
    is_header_row,
    sheet_rows_to_lines,
    with_standard_headers,
)
from duebook.schema import SHEET_SCHEMA
from duebook.sources.tables import read_if_present, read_table

ROWS_PER_FILE = 100_000

_MANIFEST_SCHEMA = "workbook_id bigint, sheet_rows bigint"


def export_workbooks(
    spark: SparkSession,
    source: str,
    output: str,
    rows_per_file: int = ROWS_PER_FILE,
    any_spelling: bool = False,
) -> DataFrame:
    """Export the workbooks at ``source`` with ISO-formatted dates, using :func:`export_lines`.

    Date columns are matched by exact name. With ``any_spelling``, headers are normalised first.
    """
    sheets = read_table(spark, source, SHEET_SCHEMA.names)
    return export_lines(
        sheet_rows_to_lines(with_standard_headers(sheets) if any_spelling else sheets),
        output,
        rows_per_file,
    )


def export_lines(
    lines: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write each workbook's ``lines`` to ``output/tsv/workbook_id=<id>/part=<n>``, header first, rows in order.

    Large workbooks are split into parts that each repeat the header. A workbook is added to ``output/manifest``
    once all its parts are written, and later runs skip it unless its row count has increased.
    Returns each workbook's row count, including the header, and whether this run exported it.
    """
    spark = lines.sparkSession
    manifest_path = f"{output}/manifest"
    manifest_df = read_if_present(
        spark, manifest_path, _MANIFEST_SCHEMA
    ).withColumnRenamed("sheet_rows", "recorded_rows")
    row_counts = (
        lines.select("workbook_id", "row_no")
        .unionByName(manifest_df, allowMissingColumns=True)
        .groupBy("workbook_id")
        .agg(
            F.count("row_no").alias("sheet_rows"),
            F.coalesce(F.max("recorded_rows"), F.lit(0)).alias("recorded"),
        )
        .filter("sheet_rows > 0")
        .selectExpr(
            "workbook_id", "sheet_rows", "sheet_rows > recorded AS exported_now"
        )
    )
    workbooks = materialise(row_counts, "workbooks")

    pending_df = workbooks.filter("exported_now").drop("exported_now")
    if exists(spark, manifest_path):
        lines = join_lookup(lines, pending_df, ["workbook_id"], "left_semi")
    writer = (
        _split_into_parts(lines, rows_per_file)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("workbook_id", "part").text(f"{output}/tsv")
    pending_df.write.mode("append").parquet(manifest_path)
    return workbooks


def _split_into_parts(lines: DataFrame, rows_per_file: int) -> DataFrame:
    """Assign lines to parts, then repartition and sort so each ``workbook_id`` and ``part`` is ordered in one task."""
    part = F.format_string(
        "%05d", F.floor(F.greatest(F.col("row_no") - 2, F.lit(0)) / rows_per_file)
    )
    lines_with_part = lines.withColumn("part", part)
    headers = (
        lines_with_part.select("workbook_id", "part")
        .distinct()
        .join(lines.filter(is_header_row()), "workbook_id")
    )
    return (
        lines_with_part.filter(~is_header_row())
        .unionByName(headers)
        .repartition("workbook_id", "part")
        .sortWithinPartitions("workbook_id", "part", ~is_header_row(), "row_no")
        .drop("row_no")
    )
