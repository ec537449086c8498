"""Helpers for reading file streams, starting streaming queries and replaying tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duebook.cluster.filesystem import exists
from duebook.cluster.skew import rebalance_if_skewed
from duebook.cluster.workspace import create_working_dir

# Process a backlog in micro-batches of this size so that an interruption loses at most one batch of work.
_FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read Parquet files recursively from ``input_dir`` as a stream with the given ``schema``."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=_FILES_PER_BATCH
    ).parquet(input_dir)


def start_query(
    writer: DataStreamWriter, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if none is given, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def replay_table(
    df: DataFrame,
    schema: StructType,
    start_stream: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
    comes_first: Column | None = None,
) -> None:
    """Backfill a streaming job by replaying a stored table's rows, unchanged, in several batches.

    ``start_stream`` is called once per batch, so the job stops and resumes from its checkpoint.
    Row order is not guaranteed, but rows matching ``comes_first`` are always in the first batch.
    """
    spark = df.sparkSession
    staging_dir = create_working_dir(spark, "waiting")
    input_dir = create_working_dir(spark, "inbox")
    batch_index = F.pmod(F.xxhash64(*schema.names), F.lit(num_batches))
    if comes_first is not None:
        batch_index = F.when(comes_first, 0).otherwise(batch_index)
    batched_df = rebalance_if_skewed(df).select(
        *schema.names, batch_index.alias("arrival")
    )
    batched_df.write.mode("append").partitionBy("arrival").parquet(staging_dir.location)

    for partition in (f"arrival={index}" for index in range(num_batches)):
        if exists(spark, f"{staging_dir.location}/{partition}"):
            staging_dir.hand_over(partition, input_dir)
            start_stream(
                read_file_stream(spark, input_dir.location, schema)
            ).awaitTermination()
    input_dir.remove()
    staging_dir.remove()
