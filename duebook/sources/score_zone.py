"""Read and write anonymised scores, stored as Parquet partitioned by run and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.schema import RUN_MODEL_KEY, SCORE_COLUMNS, SCORE_SCHEMA
from duebook.sources.tables import read_if_present, read_table, replace_partitions


def publish_scores(scores: DataFrame, location: str) -> None:
    """Write ``scores``, overwriting only the run and model partitions they contain.

    Extra columns are dropped because a balance could be used to re-identify its obligation.
    """
    replace_partitions(scores.select(*SCORE_COLUMNS), location, *RUN_MODEL_KEY)


def read_scores(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored scores. The explicit schema prevents a run ID such as ``007`` from being inferred as 7."""
    # Spark writes empty strings to the null partition, so restore them on read.
    return read_if_present(spark, location, SCORE_SCHEMA).fillna(
        "", list(RUN_MODEL_KEY)
    )


def read_score_table(spark: SparkSession, location: str) -> DataFrame:
    """Read scores from ``location``, which is either a score zone or a table that also includes balances."""
    df = read_table(spark, location, SCORE_COLUMNS)
    return df if "valor_saldo_total" in df.columns else read_scores(spark, location)
