"""Write aggregate reports as human-readable CSV, each as a single file in its own directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from duebook.cluster.session import run_concurrently

# These options let any string round-trip unchanged, including whitespace, quotes and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader can only
# distinguish them if nullValue is set to a non-empty string.
_NULL_SENTINEL = "\x00null\x00"


@dataclass(frozen=True)
class Report:
    """Aggregated rows and their output sort order."""

    rows: DataFrame
    order: Sequence[Column | str] = ()


def write_report(report: Report, location: str) -> DataFrame:
    """Overwrite the report at ``location`` and return the written rows.

    Only the final rows are shuffled into one partition; ``coalesce`` would also run the aggregation in a single task.
    """
    df = report.rows.repartition(1)
    if report.order:
        df = df.sortWithinPartitions(*report.order)
    df.write.mode("overwrite").options(**LOSSLESS_CSV_OPTIONS).csv(location)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.options(**LOSSLESS_CSV_OPTIONS, nullValue=_NULL_SENTINEL).csv(
        location
    )


def write_reports(reports: Mapping[str, Report], folder: str) -> dict[str, DataFrame]:
    """Write the reports concurrently to subdirectories named after them, and return the written rows by name."""
    spark = next(iter(reports.values())).rows.sparkSession
    writes = [
        partial(write_report, report, f"{folder}/{name}")
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *writes), strict=True))
