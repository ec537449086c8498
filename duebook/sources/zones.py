"""Read and write Parquet tables partitioned by ``anio`` and ``mes``, primarily the trusted zone.

A zone does not support concurrent writers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duebook.cluster.filesystem import (
    ManagedDirectory,
    list_child_names,
    exists,
    move_data_files,
    touch,
)
from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import create_small_dataframe
from duebook.functions.periods import Period, in_period, in_periods
from duebook.functions.sql_text import sql_name
from duebook.schema import PERIOD_COLUMNS, TRUSTED_SCHEMA
from duebook.sources.tables import read_table, replace_partitions, replace_table

# Zone readers ignore these directories because their names start with an underscore.
_REWRITES = "_rewrites"
_SUPERSEDED = "_superseded"
_NEW_FILES, _OLD_FILES = "new", "old"
# Marker files that record the state of a rewrite.
_STAGED, _PUBLISHED = "staged", "published"

# Column holding each row's source file path.
FILE_COLUMN = "zone_file"

# Metadata log in which Spark's file sink records a stream's output files.
_STREAM_METADATA_DIR = "_spark_metadata"


class ZoneLayoutError(ValueError):
    """The zone's storage layout would cause the write to lose or hide rows."""


class IncompleteRewriteError(RuntimeError):
    """The zone is in an inconsistent state because a rewrite has not finished."""


def read_zone(
    spark: SparkSession,
    location: str,
    periods: Iterable[Period] | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read the zone at ``location`` with its stored columns, whether unpartitioned or partitioned by period.

    If ``periods`` is given, only those periods are read. ``with_file`` adds :data:`FILE_COLUMN`.
    """
    if _list_pending_rewrites(spark, location):
        raise IncompleteRewriteError(
            f"A merge into {location} is under way or was stopped; running it again ends it"
        )
    try:
        stored_df, file_expr = (
            read_table(spark, location, PERIOD_COLUMNS),
            "_metadata.file_path",
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # An empty zone has no files to infer the schema from.
        stored_df, file_expr = create_small_dataframe(spark, [], TRUSTED_SCHEMA), "''"
    data_columns = [
        sql_name(name) for name in stored_df.columns if name not in PERIOD_COLUMNS
    ]
    metadata_columns = [f"{file_expr} AS {FILE_COLUMN}"] if with_file else []
    df = stored_df.selectExpr(
        *[f"int({name}) AS {name}" for name in PERIOD_COLUMNS],
        *data_columns,
        *metadata_columns,
    )
    return df if periods is None else df.filter(in_periods(periods))


def write_zone(rows: DataFrame, location: str) -> None:
    """Overwrite the entire zone.

    Rows are not repartitioned: nearly all rows of a delivery share one period and would end up in a single task.
    """
    replace_table(rows, location, *PERIOD_COLUMNS)


def rebalance_late_rows(rows: DataFrame, main_period: Period) -> DataFrame:
    """Rebalance rows outside ``main_period`` into evenly sized partitions without shuffling the rest.

    Each task of a delivery holds a few rows from many earlier months and would otherwise write a small file for each.
    """
    return rows.filter(in_period(main_period)).unionByName(
        rows.filter(~in_period(main_period)).hint("rebalance", *PERIOD_COLUMNS)
    )


def replace_period(rows: DataFrame, location: str, period: Period) -> None:
    """Overwrite the ``period`` partition with ``rows``, which must all belong to it and not be read from the zone."""
    spark = rows.sparkSession
    prepare_zone_for_update(spark, location)
    partition_path = f"{location}/anio={period.anio}/mes={period.mes}"
    if exists(spark, partition_path) and rows.isEmpty():
        replace_table(rows.drop(*PERIOD_COLUMNS), partition_path)
    else:
        replace_partitions(rows, location, *PERIOD_COLUMNS)


def replace_files(rows: DataFrame, old_files: Sequence[str], location: str) -> None:
    """Replace ``old_files`` with ``rows``, which may be read from the zone itself. Other files are left untouched.

    The file swap is not atomic, so the new files are staged inside the zone first. From then until the swap
    completes, :func:`read_zone` raises an error, and :func:`prepare_zone_for_update` can finish the swap. The old
    files are archived under ``_superseded`` as an audit trail of corrections until the zone's owner deletes them.
    """
    spark = rows.sparkSession
    rewrite = ManagedDirectory(spark, f"{location}/{_REWRITES}", "rewrite")
    manifest_df = create_small_dataframe(
        spark, [(path,) for path in old_files], f"{FILE_COLUMN} string"
    ).coalesce(1)
    run_concurrently(
        spark,
        lambda: rows.write.partitionBy(*PERIOD_COLUMNS).parquet(
            f"{rewrite.location}/{_NEW_FILES}"
        ),
        lambda: manifest_df.write.text(f"{rewrite.location}/{_OLD_FILES}"),
    )
    touch(spark, f"{rewrite.location}/{_STAGED}")
    _publish_rewrite(spark, rewrite.location, location)
    # Delete this marker first so that a partially deleted directory is never mistaken for a pending rewrite.
    rewrite.remove(_STAGED)
    rewrite.remove()


def prepare_zone_for_update(spark: SparkSession, location: str) -> None:
    """Validate the zone layout and publish any rewrites staged by an interrupted :func:`replace_files`.

    Call this before reading a zone in order to update it.
    """
    if exists(spark, f"{location}/{_STREAM_METADATA_DIR}"):
        raise ZoneLayoutError(
            f"A stream writes {location}, and readers would see no change but the stream's"
        )
    if not all(
        name.startswith(f"{PERIOD_COLUMNS[0]}=")
        for name in _list_visible_names(spark, location)
    ):
        raise ZoneLayoutError(
            f"{location} is not stored in folders by {' and '.join(PERIOD_COLUMNS)}"
        )
    for rewrite in _list_pending_rewrites(spark, location):
        _publish_rewrite(spark, rewrite, location)


def prepare_zone_for_streaming(spark: SparkSession, location: str) -> None:
    """Check that streaming into the zone would not hide existing data.

    Call this before a stream appends to a zone, since readers will then see only the stream's files.
    """
    if _list_visible_names(spark, location) and not exists(
        spark, f"{location}/{_STREAM_METADATA_DIR}"
    ):
        raise ZoneLayoutError(
            f"{location} holds rows that a stream would hide; give the stream a zone of its own"
        )


def _list_visible_names(spark: SparkSession, location: str) -> list[str]:
    return [
        name
        for name in list_child_names(spark, location)
        if not name.startswith(("_", "."))
    ]


def _list_pending_rewrites(spark: SparkSession, location: str) -> list[str]:
    rewrites = [
        f"{location}/{_REWRITES}/{name}"
        for name in list_child_names(spark, f"{location}/{_REWRITES}")
    ]
    staged_rewrites = [
        rewrite for rewrite in rewrites if exists(spark, f"{rewrite}/{_STAGED}")
    ]
    return [
        rewrite
        for rewrite in staged_rewrites
        if not exists(spark, f"{rewrite}/{_PUBLISHED}")
    ]


def _publish_rewrite(spark: SparkSession, rewrite: str, location: str) -> None:
    """Complete any remaining steps of a staged rewrite. This operation is idempotent."""
    old_files = [
        row.value for row in spark.read.text(f"{rewrite}/{_OLD_FILES}").collect()
    ]
    move_data_files(spark, location, f"{location}/{_SUPERSEDED}", only=old_files)
    move_data_files(spark, f"{rewrite}/{_NEW_FILES}", location)
    touch(spark, f"{rewrite}/{_PUBLISHED}")
