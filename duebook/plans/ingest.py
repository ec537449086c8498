"""Ingestion job: split landed files into raw rows, quarantined lines and a list of rejected files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import temporary_tables
from duebook.operators.ingestion import IngestionResult, classify_lines
from duebook.sources.landed_files import read_landed_lines
from duebook.sources.tables import read_if_present, replace_folders


@temporary_tables()
def ingest_files(spark: SparkSession, source: str, output: str) -> IngestionResult:
    """Load the landed files at ``source`` into ``output``, and return its contents, including earlier loads.

    All three outputs are partitioned by ``file_id``. Reloading a file replaces its partition in each of them.
    """
    lines = read_landed_lines(spark, source)

    def write_output(name: str, df: DataFrame) -> DataFrame:
        replace_folders(df, f"{output}/{name}", lines.select("file_id"))
        return read_if_present(spark, f"{output}/{name}", df.schema)

    outputs = classify_lines(lines)._asdict()
    return IngestionResult(
        *run_concurrently(
            spark, *[partial(write_output, name, df) for name, df in outputs.items()]
        )
    )
