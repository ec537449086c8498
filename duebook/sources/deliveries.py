"""Read raw deliveries stored as a Parquet table or as UTF-8 TSV files with header rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.filesystem import is_parquet
from duebook.cluster.skew import TaskSizes, rebalance_if_skewed
from duebook.functions.sql_text import sql_in
from duebook.functions.tsv import split_fields, strip_carriage_return
from duebook.operators.records import parse_raw_records
from duebook.schema import LINEAGE_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, name_pattern
from duebook.sources.landed_files import add_line_numbers
from duebook.sources.reports import LOSSLESS_CSV_OPTIONS
from duebook.sources.tables import read_table

_TSV_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "sep": "\t"}
_HEADER_PATTERN = r"\A" + r"\t".join(map(name_pattern, RAW_COLUMNS)) + r"\r?\z"

# Limit the file size because each landed file is read back by a single task.
_ROWS_PER_FILE = 250_000


class HeaderMismatchError(ValueError):
    """A delivery's columns do not match the raw schema. The message omits the header, which may contain PII."""


@dataclass(frozen=True)
class Delivery:
    """A delivery's rows in the raw schema, along with its header validation results."""

    location: str
    rows: DataFrame
    header_matches: bool
    absent_columns: Sequence[str]
    counted_lines: TaskSizes | None = None
    is_spread: bool = False

    @cached_property
    def sizes(self) -> TaskSizes:
        """Record counts in total and for the largest task. Delivered files are counted without the CSV reader."""
        return self.counted_lines or TaskSizes.of(self.rows)

    def check_header(self) -> None:
        if self.absent_columns:
            raise HeaderMismatchError(
                f"{self.location} lacks these columns: {', '.join(self.absent_columns)}"
            )
        if not self.header_matches:
            raise HeaderMismatchError(
                f"{self.location} has further columns, or has them in another order"
            )

    def checked_rows(self) -> DataFrame:
        """Validate the header and return the rows, rebalanced if skewed.

        Intended for jobs that transform and write the rows, which costs several times more than reading them.
        """
        self.check_header()
        return (
            self.rows if self.is_spread else rebalance_if_skewed(self.rows, self.sizes)
        )


def read_delivery(spark: SparkSession, location: str) -> Delivery:
    """Read the delivery at ``location``. Parquet columns are matched by name and TSV columns by position."""
    return (
        _read_parquet(spark, location)
        if is_parquet(spark, location)
        else _read_tsv(spark, location)
    )


def land_delivery(raw_df: DataFrame, location: str) -> Delivery:
    """Write raw rows as TSV and read them back. Empty strings become null; all other values are preserved.

    The files are known to be small and correctly quoted, so inspection is skipped.
    """
    writer = raw_df.select(*RAW_COLUMNS).write.mode("overwrite")
    writer.options(**_TSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        location
    )
    landed_df = (
        raw_df.sparkSession.read.schema(RAW_SCHEMA)
        .options(**_TSV_OPTIONS, enforceSchema=False)
        .csv(location)
    )
    return Delivery(
        location, landed_df, header_matches=True, absent_columns=(), is_spread=True
    )


def _read_parquet(spark: SparkSession, location: str) -> Delivery:
    """Read a Parquet delivery, dropping lineage columns so that ingestion job output is also accepted."""
    df = read_table(spark, location).drop(*LINEAGE_COLUMNS)
    actual_columns = set(df.columns)
    cast_exprs = [
        f"string({name if name in actual_columns else 'NULL'}) AS {name}"
        for name in RAW_COLUMNS
    ]
    missing_columns = [name for name in RAW_COLUMNS if name not in actual_columns]
    return Delivery(
        location,
        df.selectExpr(*cast_exprs),
        actual_columns == set(RAW_COLUMNS),
        missing_columns,
    )


def _read_tsv(spark: SparkSession, location: str) -> Delivery:
    """Read files with one well-formed record per line using Spark's CSV reader, and the rest using a custom parser."""
    text_df = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.when(
            F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
        ).alias("place"),
    )
    stats = _inspect_files(lines_df)
    is_irregular = F.expr(sql_in("_metadata.file_path", stats.irregular))
    options = _TSV_OPTIONS | {"multiLine": False, "recursiveFileLookup": True}
    del options["lineSep"]
    raw_df = (
        spark.read.schema(RAW_SCHEMA)
        .options(**options)
        .csv(location)
        .filter(~is_irregular)
    )
    record_count = stats.regular_records
    if stats.irregular:
        parsed_df = parse_raw_records(add_line_numbers(text_df.filter(is_irregular)))
        raw_df = raw_df.select(*RAW_COLUMNS).union(parsed_df)
        record_count = record_count + parsed_df.count()
    missing_columns = () if stats.headers_match else _find_missing_columns(lines_df)
    return Delivery(
        location,
        raw_df,
        stats.headers_match,
        missing_columns,
        TaskSizes(record_count, stats.longest_block),
    )


def _inspect_files(lines_df: DataFrame) -> Row:
    """Validate headers, count records and detect irregular files in one parallel pass over the raw lines.

    With an explicit schema, the CSV reader ignores header names. It also misparses unescaped quotes, truncates
    values at line breaks and skips whitespace-only rows, so files with any of these are flagged as ``irregular``.
    """
    line = F.col("line")
    has_malformed_quotes = (
        line.contains('"')
        & F.expr(split_fields(strip_carriage_return("line"))).isNull()
    )
    has_embedded_cr = line.contains("\r") & line.rlike(r"\r(?!\z)")
    is_record = ~line.isin("", "\r")
    file_stats_df = lines_df.groupBy("file").agg(
        F.greatest(F.count_if(is_record) - 1, F.lit(0)).alias("records"),
        F.count("place").alias("first_block"),
        F.min("place")
        .eqNullSafe(F.min(F.when(line.rlike(_HEADER_PATTERN), F.col("place"))))
        .alias("header"),
        F.bool_or(
            has_malformed_quotes
            | has_embedded_cr
            | (is_record & line.rlike(r"\A[\x00-\x20]++\z"))
        ).alias("irregular"),
    )
    return file_stats_df.selectExpr(
        "coalesce(bool_and(header), false) AS headers_match",
        "collect_list(file) FILTER (WHERE irregular) AS irregular",
        "coalesce(sum(records) FILTER (WHERE NOT irregular), 0) AS regular_records",
        "coalesce(max(first_block), 0) AS longest_block",
    ).first()


def _find_missing_columns(lines_df: DataFrame) -> list[str]:
    """Return the expected columns that are missing from at least one file's header."""
    headers_df = lines_df.groupBy("file").agg(F.min_by("line", "place").alias("line"))
    in_all_files = [
        F.bool_and(F.col("line").rlike(rf"(\A|\t){name_pattern(name)}(\t|\r?\z)"))
        for name in RAW_COLUMNS
    ]
    return [
        name
        for name, found in zip(
            RAW_COLUMNS, headers_df.agg(*in_all_files).first(), strict=True
        )
        if not found
    ]
