"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_PARQUET_MAGIC = b"PAR1"
_PARALLEL_MOVES = 16


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_write_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to ``directory`` has been committed."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly in ``directory``, or an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files at or under ``location``, which may be a glob."""
    filesystem, path = resolve_path(spark, location)
    return sum(
        filesystem.getContentSummary(entry.getPath()).getLength()
        for entry in filesystem.globStatus(path) or ()
    )


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the first data file at or under ``location``, which may be a glob, is Parquet rather than text."""
    filesystem, path = resolve_path(spark, location)
    first_file = next(
        _iter_data_files(filesystem, filesystem.globStatus(path) or ()), None
    )
    if first_file is None:
        return False
    with closing(filesystem.open(first_file)) as stream:
        return stream.readNBytes(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC


def _iter_data_files(filesystem, entries: Iterable) -> Iterator:
    """Recursively yield the file paths in ``entries``, skipping the hidden paths that Spark's readers ignore."""
    for entry in entries:
        path = entry.getPath()
        if path.getName().startswith(("_", ".")):
            continue
        if entry.isDirectory():
            yield from _iter_data_files(filesystem, filesystem.listStatus(path))
        else:
            yield path


def move_data_files(
    spark: SparkSession, source: str, target: str, only: Iterable[str] | None = None
) -> None:
    """Move all data files, or ``only`` the given URIs, from ``source`` to ``target``, preserving relative paths.

    The move is idempotent, so it is safe to retry after an interruption.
    """
    filesystem, source_root = resolve_path(spark, source)
    root_length = len(filesystem.makeQualified(source_root).toUri().getPath())

    def move_file(file) -> None:
        _, new_path = resolve_path(spark, target + file.toUri().getPath()[root_length:])
        if not filesystem.exists(new_path) or filesystem.exists(file):
            filesystem.mkdirs(new_path.getParent())
            _rename(filesystem, file, new_path)

    if only is None:
        files = _iter_data_files(filesystem, filesystem.listStatus(source_root))
    else:
        files = (
            spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
            for uri in only
        )
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(move_file, files))


def _rename(filesystem, old_path, new_path) -> None:
    if not filesystem.rename(old_path, new_path):
        raise OSError(f"Could not move {old_path} to {new_path}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    filesystem, path = resolve_path(spark, location)
    filesystem.create(path, True).close()


class ManagedDirectory:
    """A new, uniquely named directory under ``parent``. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark
        self._filesystem, self._path = resolve_path(spark, self.location)
        self._filesystem.mkdirs(self._path)

    def _inside(self, child: str):
        return resolve_path(self._spark, f"{self.location}/{child}")[1]

    def hand_over(self, child: str, target_dir: ManagedDirectory) -> None:
        """Move ``child`` into ``target_dir`` with a single rename."""
        _rename(self._filesystem, self._inside(child), target_dir._inside(child))

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only ``child`` if given."""
        self._filesystem.delete(self._inside(child) if child else self._path, True)

    def remove_on_exit(self) -> None:
        self._filesystem.deleteOnExit(self._path)
