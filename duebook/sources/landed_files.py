"""Read landed text files as a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.filesystem import is_parquet
from duebook.cluster.skew import compute_partition_offsets, join_lookup
from duebook.cluster.workspace import materialise
from duebook.schema import LINE_SCHEMA
from duebook.sources.tables import read_table


def read_landed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from ``location``, which is either a Parquet table or a directory of UTF-8 text files.

    Lines from text files also include ``file_path``. Their ``file_id`` is a hash of that path,
    so it is stable across runs, and ``landed_at`` is the file's modification time.
    """
    if is_parquet(spark, location):
        return read_table(spark, location, LINE_SCHEMA.names)
    return add_line_numbers(
        spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file without shuffling the whole file into one partition.

    Lines are numbered within each file block, and only the block sizes are sorted to compute offsets.
    Block boundaries depend on the available executors, so the blocks are materialised before reuse.
    """
    modified_at = F.col("_metadata.file_modification_time")
    indexed_df = text_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("landed_at"),
        F.col("value").alias("line"),
    )
    blocks_df = materialise(indexed_df, "landed-lines")
    offsets_df = materialise(
        compute_partition_offsets(blocks_df, "file_path", "block", "place"), "shifts"
    )
    return join_lookup(blocks_df, offsets_df, ["file_path", "block"]).select(
        F.xxhash64("file_path").alias("file_id"),
        (F.col("place") + F.col("shift")).alias("line_no"),
        "landed_at",
        "line",
        "file_path",
    )
