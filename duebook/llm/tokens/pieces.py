"""SentencePiece encoding and decoding of DataFrames. Neither operation triggers a shuffle."""

from __future__ import annotations

import functools
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.common.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    map_distinct,
    batched_udf,
)
from duebook.llm.common.frames import text_or_empty, with_struct_fields
from duebook.llm.tokens.piece_search import PieceSegmenter, piece_search

# Bytes of text per encoding batch. All words in a batch share one trie.
_TRIE_BYTES = 8 * 2**20
_IDS_PER_BATCH = 2**21


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full ``text``, matching the ``sentencepiece`` library.

    Null or empty text produces an empty array. Duplicate rows are encoded identically.
    """
    encode_udf = _make_model_udf(
        documents, model_path, encode_texts, "array<int>", _TRIE_BYTES
    )
    return with_struct_fields(
        documents, F.struct(encode_udf(text_or_empty("text")).alias("ids"))
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    For a model with byte fallback and no normalisation, this restores the original text, except that the whitespace
    marker (U+2581) decodes to a space. A null or empty array produces an empty string. Control ids are skipped,
    out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
    """
    return encoded_df.withColumn(
        "decoded",
        _make_model_udf(encoded_df, model_path, decode_ids, "string", _IDS_PER_BATCH)(
            "ids"
        ),
    )


def encode_and_verify(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode like :func:`encode_pieces` and add ``round_trip``, which is true if the ids decode to the original text.

    Both steps run in one Python worker, whereas chaining the two operators would need two workers per task.
    """
    result_type = "struct<ids: array<int>, round_trip: boolean>"
    verify_udf = _make_model_udf(
        documents, model_path, _there_and_back, result_type, _TRIE_BYTES
    )
    return with_struct_fields(documents, verify_udf(text_or_empty("text")))


def _there_and_back(search: PieceSegmenter, texts: pa.Array) -> pa.Array:
    ids = encode_texts(search, texts)
    return pa.StructArray.from_arrays(
        [ids, pc.equal(decode_ids(search, ids), texts)], ["ids", "round_trip"]
    )


def _make_model_udf(
    df: DataFrame,
    model_path: str,
    batch_fn: Callable[[PieceSegmenter, pa.Array], pa.Array],
    result_type: str,
    batch_size: int,
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` in a UDF. The driver validates and broadcasts the model, so executors do not need the file."""
    spark = df.sparkSession
    model_bytes = Path(model_path).read_bytes()
    piece_search(model_bytes)
    broadcast_model = spark.sparkContext.broadcast(model_bytes)

    @functools.wraps(batch_fn)
    def process_batch(values: pa.Array) -> pa.Array:
        return batch_fn(piece_search(broadcast_model.value), values)

    return batched_udf(spark, process_batch, result_type, batch_size)


def encode_texts(search: PieceSegmenter, texts: pa.Array) -> pa.Array:
    """Encode each text as piece ids, first splitting it into words at boundaries that no piece can span."""
    model = search.model
    marked_bytes, text_offsets = flatten_bytes(
        pa.array(model.mark(text.as_py()) for text in texts.cast(pa.binary()))
    )
    is_boundary = np.zeros(len(marked_bytes) + 1, bool)
    is_boundary[1:-1] = model.word_starts(marked_bytes)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    id_bytes, id_offsets = flatten_bytes(
        map_distinct(unflatten_bytes(marked_bytes, word_offsets), search.encode_words)
    )
    ids = id_bytes.view("<i4")
    offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize
    return unflatten_lists(*_collapse_unknown_runs(ids, offsets, model.unknown_id))


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into a single id."""
    unknown_indices = np.flatnonzero(ids == unknown_id)
    duplicate_indices = np.setdiff1d(
        unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
    )
    return np.delete(ids, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def decode_ids(search: PieceSegmenter, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to a string."""
    model = search.model
    flat_ids, id_offsets = flatten_lists(id_lists)
    ids = flat_ids.fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    text_bytes, offsets = flatten_bytes(model.surfaces.take(ids))
    dummy_prefix = b" " if model.marks_start else b""
    texts = unflatten_bytes(text_bytes, offsets[id_offsets]).to_pylist()
    return pa.array(
        [text.removeprefix(dummy_prefix).decode(errors="replace") for text in texts],
        pa.string(),
    )
