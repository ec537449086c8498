"""Running NumPy and Arrow code on the executors, a bounded amount of data at a time."""

from __future__ import annotations

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import duebook
from duebook.cluster.filesystem import resolve_path
from duebook.cluster.workspace import create_workspace

BATCH_BYTES = 8 * 2**20

_ARCHIVE = "duebook-modules.zip"
_SHIP_LOCK = threading.Lock()


def qualify_uri(spark: SparkSession, location: str) -> str:
    """``location`` with the scheme and host that Spark would assume for it."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers. Only the first call does any work."""
    context = spark.sparkContext
    package = Path(duebook.__file__).parent
    with _SHIP_LOCK:
        # A library that was imported from an archive has been handed out by spark-submit already.
        if package.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            filesystem, path = resolve_path(
                spark, f"{create_workspace(spark, 'modules')}/{_ARCHIVE}"
            )
            with closing(filesystem.create(path)) as file:
                file.write(_zip_package(package))
            context.addPyFile(filesystem.makeQualified(path).toUri().toString())


def _zip_package(package: Path) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    return content.getvalue()


def steps(values: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive slices of strings or lists that hold about ``size`` bytes or items each. No value is cut."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    ends = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + 1)
    if not len(ends):
        return
    count = -(-ends[-1] // size)
    cuts = np.unique(
        np.searchsorted(ends, np.arange(count + 1) * ends[-1] // count, side="right")
    ).tolist()
    yield from map(slice, cuts[:-1], cuts[1:])


def releasing_memory[**Arguments, Result](
    function: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """``function``, handing the memory that it has freed back to the system.

    Python workers outlive their tasks, and their allocators would hold on to it while the JVM needs the room.
    """

    @functools.wraps(function)
    def run(*arguments: Arguments.args, **options: Arguments.kwargs) -> Result:
        result = function(*arguments, **options)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    return run


def batched_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    size: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that hands ``function`` its values in :func:`steps`."""

    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [releasing_memory(function)(values[step]) for step in steps(values, size)]
        )

    ship_library(spark)
    run.__name__ = function.__name__
    return F.arrow_udf(run, result_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and their offsets. Null has no bytes."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`. It does not copy ``content``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The items of all lists in a row, and their offsets. Null has no items."""
    return pc.list_flatten(lists), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def unflatten_lists(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_items`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def map_distinct(
    values: pa.Array, function: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Like ``function(values)``, but ``function`` sees each different value only once."""
    coded = values.dictionary_encode()
    return function(coded.dictionary).take(coded.indices)
