"""Read and overwrite Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.cluster.filesystem import exists
from duebook.cluster.workspace import to_struct_type, create_small_dataframe
from duebook.schema import require_columns, normalize_column_name


def read_table(
    spark: SparkSession, location: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table with its stored schema, normalize column names and check for ``required_columns``."""
    df = spark.read.parquet(location)
    normalized_names = [normalize_column_name(name) for name in df.columns]
    if normalized_names != df.columns:
        df = df.toDF(*normalized_names)
    require_columns(df, required_columns)
    return df


def read_if_present(
    spark: SparkSession, location: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if ``location`` does not exist."""
    struct_type = to_struct_type(schema)
    if not exists(spark, location):
        return create_small_dataframe(spark, [], struct_type)
    return spark.read.schema(struct_type).parquet(location).select(*struct_type.names)


def replace_table(rows: DataFrame, location: str, *partition_columns: str) -> None:
    """Write ``rows`` as Parquet, overwriting everything at ``location``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_columns).parquet(location)


def replace_partitions(rows: DataFrame, location: str, *partition_columns: str) -> None:
    """Write ``rows`` as Parquet with dynamic partition overwrite. Affected partitions are replaced only on success."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(location)


def replace_folders(rows: DataFrame, location: str, covered: DataFrame) -> None:
    """Like :func:`replace_partitions`, but also truncate partitions in ``covered`` that have no incoming rows.

    ``covered`` must contain a single integer column: the table's partition column.
    """
    spark, (column,) = rows.sparkSession, covered.columns
    if exists(spark, location):
        existing_df = (
            read_if_present(spark, location, rows.schema).select(column).distinct()
        )
        for (value,) in (
            existing_df.intersect(covered.distinct())
            .subtract(rows.select(column).distinct())
            .collect()
        ):
            replace_table(rows.drop(column).limit(0), f"{location}/{column}={value}")
    replace_partitions(rows, location, column)
