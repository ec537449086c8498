"""Streaming upsert of the latest correction for each obligation and period.

The target table, ``latest``, is plain Parquet partitioned by period and by a hash bucket of the key. Each micro-batch
brings it up to date by rewriting only the affected buckets. Nothing else in the output directory grows with the
number of batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.cluster.filesystem import (
    list_child_names,
    exists,
    is_write_committed,
    touch,
)
from duebook.cluster.workspace import materialise, temporary_tables
from duebook.functions.keys import obligation_key
from duebook.functions.sql_text import sql_in
from duebook.operators import ingestion
from duebook.operators.corrections import (
    clean_corrections,
    latest_version,
    usable_corrections,
)
from duebook.schema import LINEAGE_COLUMNS, PERIOD_COLUMNS
from duebook.settings import DEFAULT_SALT
from duebook.sources.tables import read_if_present, replace_partitions, replace_table
from duebook.streaming.arrivals import start_query

DEFAULT_BUCKETS = 16

_PARTITION_COLUMNS = (*PERIOD_COLUMNS, "bucket")
_PARTITION_KEY_EXPR = f"concat_ws('/', {', '.join(_PARTITION_COLUMNS)})"
_LATEST_VERSION_COLUMNS = (*LINEAGE_COLUMNS, "numero_dias_mora", "valor_saldo_total")

_TABLE_SCHEMA = (
    "record_key string, anio int, mes int, bucket int, versions bigint, landed_at timestamp_ntz, "
    "file_id bigint, line_no bigint, numero_dias_mora int, valor_saldo_total double"
)


def start_latest_corrections(
    lines: DataFrame,
    output: str,
    salt: str = DEFAULT_SALT,
    interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Upsert correction lines into ``output``. Lines may arrive in any order, but not before their file's header.

    Choose ``buckets`` so that each bucket is cheap to rewrite; the count is fixed once the table is created.
    Staged rows are tied to a batch ID, so the checkpoint is stored alongside them in ``output``.
    """
    spark = lines.sparkSession
    if conflicting_counts := set(list_child_names(spark, f"{output}/buckets")) - {
        str(buckets)
    }:
        raise ValueError(
            f"{output} has {conflicting_counts.pop()} buckets per period, not {buckets}"
        )
    touch(spark, f"{output}/buckets/{buckets}")
    writer = lines.writeStream.foreachBatch(
        partial(upsert_batch, output=output, salt=salt, buckets=buckets)
    )
    return start_query(writer, f"{output}/progress", interval)


def read_latest_corrections(spark: SparkSession, output: str) -> DataFrame:
    """Return the version count and the latest version's lineage and values for each obligation and period."""
    return read_if_present(spark, f"{output}/latest", _TABLE_SCHEMA).drop(
        "bucket", "landed_at"
    )


@temporary_tables()
def upsert_batch(
    lines: DataFrame,
    batch_id: int,
    output: str,
    salt: str = DEFAULT_SALT,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Upsert a micro-batch of lines. This is idempotent, so it can be retried after a failure at any point.

    The new contents of the affected buckets are staged before the table is modified. A retried batch republishes
    the staged data, so it neither double-counts versions nor reads from a partially overwritten table.
    """
    spark = lines.sparkSession
    table_path = f"{output}/latest"
    staging_path = f"{output}/staged"
    if not (
        is_write_committed(spark, staging_path)
        and exists(spark, f"{staging_path}/batch={batch_id}")
    ):
        updates_df = materialise(
            _build_version_rows(
                lines, _update_accepted_files(lines, batch_id, output), salt, buckets
            ),
            "versions",
        )
        # Collects at most one partition key per month and bucket.
        affected_partitions = [
            key
            for (key,) in updates_df.selectExpr(_PARTITION_KEY_EXPR)
            .distinct()
            .collect()
        ]
        if not affected_partitions:
            return
        existing_df = read_if_present(spark, table_path, _TABLE_SCHEMA).filter(
            sql_in(_PARTITION_KEY_EXPR, affected_partitions)
        )
        replace_table(
            _merge_versions(existing_df.unionByName(updates_df)).withColumn(
                "batch", F.lit(batch_id)
            ),
            staging_path,
            "batch",
        )
    staged_df = read_if_present(
        spark, f"{staging_path}/batch={batch_id}", _TABLE_SCHEMA
    )
    replace_partitions(
        staged_df.repartition(
            spark.sparkContext.defaultParallelism, *_PARTITION_COLUMNS
        ),
        table_path,
        *_PARTITION_COLUMNS,
    )


def _update_accepted_files(lines: DataFrame, batch_id: int, output: str) -> DataFrame:
    """Update and return the IDs of files with a valid header in this or any earlier batch.

    Keyed streaming state would send a whole file to one task, so the IDs are stored in a table instead.
    Batches alternate between two directories so that a retry can still read the previous batch's state.
    """
    previous_path, current_path = (
        f"{output}/accepted_files/{batch % 2}" for batch in (batch_id - 1, batch_id)
    )
    read_file_ids = partial(
        read_if_present, lines.sparkSession, schema="file_id bigint"
    )
    replace_table(
        read_file_ids(previous_path).union(ingestion.accepted_files(lines)).distinct(),
        current_path,
    )
    return read_file_ids(current_path)


def _build_version_rows(
    lines: DataFrame, accepted_files_df: DataFrame, salt: str, buckets: int
) -> DataFrame:
    """Convert each usable correction to a target table row with a version count of 1."""
    loaded_df = ingestion.loaded_rows(
        ingestion.split_data_lines(lines, accepted_files_df)
    )
    keyed_df = usable_corrections(clean_corrections(loaded_df)).select(
        obligation_key(salt), *PERIOD_COLUMNS, *_LATEST_VERSION_COLUMNS
    )
    return keyed_df.selectExpr(
        "*", f"pmod(hash(record_key), {buckets}) AS bucket", "1L AS versions"
    )


def _merge_versions(df: DataFrame) -> DataFrame:
    merged_df = df.groupBy("record_key", *_PARTITION_COLUMNS).agg(
        F.sum("versions").alias("versions"),
        latest_version(*_LATEST_VERSION_COLUMNS).alias("latest"),
    )
    return merged_df.select("record_key", *_PARTITION_COLUMNS, "versions", "latest.*")
