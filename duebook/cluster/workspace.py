"""Intermediate tables: stored in the shared folder named by ``spark.checkpoint.dir``, or made from a few values."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.cluster.filesystem import ManagedDirectory

_TEMP_DIRS: ContextVar[list[ManagedDirectory]] = ContextVar("temporary tables")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="duebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_working_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Create an empty directory that is deleted when the application exits."""
    directory = ManagedDirectory(spark, get_shared_dir(spark), f"duebook-{purpose}")
    directory.remove_on_exit()
    return directory


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create a directory with :func:`create_working_dir` and return its location."""
    return create_working_dir(spark, purpose).location


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet table and read it back. See :func:`temporary_tables` for the table's lifetime.

    Unlike a cache, the table survives executor loss, and each reader scans only the columns it needs.
    """
    directory = create_working_dir(rows.sparkSession, purpose)
    _TEMP_DIRS.get([]).append(directory)
    return _write_and_reload(rows, directory.location)


def persist_result(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` as Parquet until the application exits, so upstream temporary tables can be deleted."""
    return _write_and_reload(rows, create_workspace(rows.sparkSession, "result"))


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete all tables that :func:`materialise` created within the block or decorated job.

    These tables often contain personal data. Tables created outside any block last until the application exits.
    """
    temp_dirs: list[ManagedDirectory] = []
    token = _TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _TEMP_DIRS.reset(token)
        for directory in temp_dirs:
            directory.remove()


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the table when the block exits. No result may read it afterwards."""
    with temporary_tables():
        yield materialise(rows, purpose)


def _write_and_reload(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or model parameters via Arrow, so reading it needs no Python workers."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
