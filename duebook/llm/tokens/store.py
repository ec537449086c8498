"""Store a corpus as one sequence of token ids, with random access to any token without decoding its neighbours.

A store is a directory containing ``shards/*.dac`` and a Parquet ``manifest``. A shard is a series of segments, each
made of little-endian 64-bit words::

    magic number "TOKDAC01", number of documents, number of leading documents with a null id
    each document's id
    each document's end offset, in tokens from the start of the segment
    the tokens, as a directly addressable code

The manifest records each segment's offset in its shard and in the global sequence. Every task attempt writes a
uniquely named shard and the manifest is committed last, so readers never see partial output from a lost executor.
Executors open shards with PyArrow, which must have access to the store's file system.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import temporary_table
from duebook.llm.common.batches import (
    unflatten_bytes,
    unflatten_lists,
    qualify_uri,
    ship_library,
    steps,
)
from duebook.llm.common.frames import text_or_empty
from duebook.llm.tokens import addressable_codes
from duebook.llm.tokens.addressable_codes import WORD_DTYPE
from duebook.llm.tokens.text_encoder import TOKEN_ID_DTYPE, TextEncoder, text_encoder
from duebook.sources.tables import replace_table

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_HEADER_WORDS = 3
_PAGE_WORDS = 512
_READ_BYTES_PER_TASK = 32 * 2**20
# Bucket size, in tokens, for the range join between positions and segments.
_CHUNK_SIZE = 2**20
_SEGMENT_SCHEMA = "part bigint, shard string, first_word bigint, code_word bigint, n_words bigint, start bigint, n_tokens bigint"


def write_token_store(
    documents: DataFrame, store_path: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    Null text is treated as empty and stored as just ``eos_id``. Null document ids sort first. Rows with duplicate
    ids are all kept, with the text hash as the tiebreaker. Overwriting a store replaces only its manifest.
    """
    spark = documents.sparkSession
    ship_library(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    shard_dir = _resolve_shard_dir(spark, store_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice] for batch in batches for row_slice in steps(batch["text"])
        )
        if first_batch := next(sub_batches, None):
            yield _write_shard(
                shard_dir,
                itertools.chain([first_batch], sub_batches),
                text_encoder(broadcast_tokenizer.value),
                eos_id,
            )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    keyed_df = texts_df.withColumn("tie", F.xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    with temporary_table(
        sorted_df.mapInArrow(write_partition, _SEGMENT_SCHEMA), "segments"
    ) as segments:
        replace_table(_with_global_offsets(segments), f"{store_path}/manifest")


def read_token_store(
    spark: SparkSession, store_path: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is true, a binary column of little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    shard_dir = _resolve_shard_dir(spark, store_path)
    manifest = spark.read.parquet(f"{store_path}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (segment for batch in batches for segment in batch.to_pylist()):
            with _open_shard(shard_dir, segment["shard"]) as file:
                words = _read_words(file, segment["first_word"], segment["n_words"])
            if len(words) != segment["n_words"] or words[0] != _MAGIC:
                raise OSError(f"The shard {segment['shard']} is damaged")
            yield _decode_segment(words, segment["start"], packed)

    stored_bytes = (
        manifest.agg(F.sum("n_words")).first()[0] or 0
    ) * WORD_DTYPE.itemsize
    n_partitions = max(
        stored_bytes // _READ_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(n_partitions).mapInArrow(read_partition, schema)


def lookup_tokens(positions: DataFrame, store_path: str) -> DataFrame:
    """Return the ``token_id`` at each zero-based ``position``. Null and out-of-range positions are dropped.

    Reads only the shard pages that contain the requested tokens' chunks, flags and ranks.
    """
    spark = positions.sparkSession
    ship_library(spark)
    shard_dir = _resolve_shard_dir(spark, store_path)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions_by_segment = (
                pa.table(batch)
                .group_by(["shard", "code_word", "start"])
                .aggregate([("position", "list")])
            )
            for segment in positions_by_segment.to_pylist():
                token_positions = np.array(segment["position_list"])
                with _open_shard(shard_dir, segment["shard"]) as file:
                    ids = addressable_codes.decode_at(
                        _PagedWordArray(file, segment["code_word"]),
                        token_positions - segment["start"],
                    )
                yield pa.record_batch(
                    {"position": token_positions, "token_id": ids.view(np.int32)}
                )

    bucket_ids = F.expr(
        f"explode(sequence(start DIV {_CHUNK_SIZE}, (start + n_tokens - 1) DIV {_CHUNK_SIZE}))"
    )
    segments = spark.read.parquet(f"{store_path}/manifest").withColumn(
        "stretch", bucket_ids
    )
    bucketed_df = positions.selectExpr(
        "bigint(position) AS position", f"position DIV {_CHUNK_SIZE} AS stretch"
    )
    matched_df = join_lookup(bucketed_df, segments, ["stretch"]).filter(
        "position >= start AND position < start + n_tokens"
    )
    return matched_df.sortWithinPartitions("position").mapInArrow(
        fetch_tokens, "position bigint, token_id int"
    )


def _resolve_shard_dir(spark: SparkSession, store_path: str) -> str:
    """Return the shard directory as a PyArrow-compatible URI."""
    return qualify_uri(spark, f"{store_path}/shards").replace("s3a://", "s3://", 1)


def _open_shard(shard_dir: str, shard_name: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(shard_dir)
    return filesystem.open_input_file(f"{path}/{shard_name}")


def _read_words(file: pa.NativeFile, word_offset: int, count: int) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * WORD_DTYPE.itemsize, word_offset * WORD_DTYPE.itemsize),
        WORD_DTYPE,
    )


def _write_shard(
    shard_dir: str, batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> pa.RecordBatch:
    """Write a new shard with one segment per batch and return segment metadata. ``start`` is relative to the shard."""
    partition_id = TaskContext.get().partitionId()
    shard_name = f"{partition_id:06}-{uuid.uuid4().hex}.dac"
    filesystem, path = FileSystem.from_uri(shard_dir)
    filesystem.create_dir(path)
    segments, start = [], 0
    with filesystem.open_output_stream(f"{path}/{shard_name}") as file:
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            tokens, end_offsets = np.insert(ids, offsets[1:], eos_id), offsets[
                1:
            ] + np.arange(1, len(offsets))
            doc_ids = batch["doc_id"]
            index = np.concatenate(
                [
                    [_MAGIC, len(batch), doc_ids.null_count],
                    doc_ids.fill_null(0).to_numpy(),
                    end_offsets,
                ]
            )
            payload, first_word = (
                addressable_codes.encode(tokens),
                file.tell() // WORD_DTYPE.itemsize,
            )
            file.write(index.astype(WORD_DTYPE))
            file.write(payload)
            location = {
                "first_word": first_word,
                "code_word": first_word + len(index),
                "n_words": len(index) + len(payload),
            }
            segments.append(
                {
                    "part": partition_id,
                    "shard": shard_name,
                    **location,
                    "start": start,
                    "n_tokens": len(tokens),
                }
            )
            start += len(tokens)
    return pa.RecordBatch.from_pylist(segments)


def _with_global_offsets(segments: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative to a global offset. The unpartitioned window has one row per shard."""
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shard_totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "part",
        F.coalesce(F.sum("total").over(preceding_window), F.lit(0)).alias("shift"),
    )
    return (
        segments.join(shard_offsets, "part")
        .withColumn("start", F.expr("start + shift"))
        .drop("part", "shift")
    )


def _decode_segment(segment: np.ndarray, start: int, packed: bool) -> pa.RecordBatch:
    _, n_docs, n_null_ids = segment[:_HEADER_WORDS].tolist()
    doc_ids, end_offsets = (
        segment[_HEADER_WORDS : _HEADER_WORDS + 2 * n_docs]
        .astype(np.int64)
        .reshape(2, -1)
    )
    tokens = addressable_codes.decode(segment[_HEADER_WORDS + 2 * n_docs :])
    offsets = np.append(0, end_offsets)
    if packed:
        id_bytes = tokens.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8)
        ids = unflatten_bytes(id_bytes, offsets * TOKEN_ID_DTYPE.itemsize).cast(
            pa.binary()
        )
    else:
        ids = unflatten_lists(tokens.view(np.int32), offsets)
    nullable_doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
    return pa.record_batch(
        {
            "doc_id": nullable_doc_ids,
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
    )


class _PagedWordArray:
    """Array view of a file's 64-bit words starting at ``word_offset``. Pages are read on demand."""

    def __init__(self, file: pa.NativeFile, word_offset: int) -> None:
        self._file, self._origin = file, word_offset

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        pages, offsets_in_page = np.divmod(indices + self._origin, _PAGE_WORDS)
        unique_pages, slots = np.unique(pages, return_inverse=True)
        page_buffer = np.zeros((len(unique_pages), _PAGE_WORDS), WORD_DTYPE)
        for slot, page in enumerate(unique_pages.tolist()):
            words = _read_words(self._file, page * _PAGE_WORDS, _PAGE_WORDS)
            page_buffer[slot, : len(words)] = words
        return page_buffer[slots.reshape(indices.shape), offsets_in_page]
