"""Input tables, each stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.tables import read_table


@dataclass(frozen=True)
class Table:
    name: str

    def location(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, self.location(data_dir))


SHEETS = Table("sheet_rows")
LINES = Table("extract_lines")
RAW = Table("obligations_raw")
TRUSTED = Table("obligations_trusted")
CATALOG = Table("code_catalog")
SCORES = Table("model_scores")
RUNS = Table("model_runs")

TABLES = (SHEETS, LINES, RAW, TRUSTED, CATALOG, SCORES, RUNS)
