"""TF-IDF vectors over word shingles, with document frequencies computed over the whole corpus.

Texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its shingle counts, which are
packed and shuffled to hash buckets, so even a shingle found in every text costs one entry per block. Each bucket
sums the counts and returns only shingles that occur in more than one text. Most texts share too little with the
rest of the corpus to have a near-duplicate, so they are pruned without building a vector.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    map_distinct,
    lengths_to_offsets,
    releasing_memory,
    ship_library,
)
from duebook.llm.duplicates.weighted_sampling import hash_bands, draw_samples, mix64

# For counting, a shingle is keyed by its bucket plus 40 hash bits. A bucket has under a million shingles, so about
# one in a million collides. A collision only shifts the weight slightly; comparisons use all 64 bits.
_KEY_BYTES = 5
_KEY_BITS = 8 * _KEY_BYTES
_COUNT_DTYPE = np.dtype("<u4")
_ROLLING_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_COUNT_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"
_VECTOR_SCHEMA = "id bigint, shingles array<bigint>, weights array<double>, shared double, total double, bands array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    # With 25 bands of 5 samples, the false negative rate is 1 in 20,000 at a similarity of 0.8, and lower above it.
    bands: int = 25
    band_samples: int = 5
    # Bytes of text that a task holds in memory at once.
    block_bytes: int = 4 * 2**20

    def is_met(
        self, intersection: np.ndarray | float, union: np.ndarray | float
    ) -> np.ndarray | bool:
        """Return whether ``intersection / union`` meets the threshold, within floating-point tolerance."""
        return intersection >= (self.threshold - 1e-9) * union


def damped_idf(doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the damped inverse document frequency, ``1 + ln(1 + ln(n_texts / doc_freqs))``.

    The second logarithm damps the usual IDF. A cluster of thousands of near-duplicates makes its own shingles
    frequent. Without damping, each member's few edits would outweigh them and hide the clusters that matter most.
    """
    return 1 + np.log1p(np.log(np.maximum(n_texts / doc_freqs, 1)))


def build_shingle_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Build TF-IDF vectors for the ``texts`` (``id``, ``text``) that could have a near-duplicate.

    ``shingles`` holds the sorted hashes of shingles that also occur in other texts, ``weights`` their weights, and
    ``shared`` the sum of those weights. ``total`` sums all of the text's weights. ``shared / total`` is an upper
    bound on similarity, so texts where it is below the threshold are safely pruned. ``bands`` holds the LSH band
    hashes of the full vector.
    """
    spark = texts.sparkSession
    ship_library(spark)
    n_blocks = max(
        math.ceil(n_bytes / config.block_bytes),
        2 * spark.sparkContext.defaultParallelism,
    )
    buckets = min(n_blocks, 2 ** (64 - _KEY_BITS) - 1)

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_in_block(block, config.shingle_words, buckets)

    def build_vectors(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _vectors_of_block(block, answers, n_texts, buckets, config)

    # Both passes reuse this shuffle.
    blocks = texts.select(
        "id", "text", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    ).repartition("block")
    partial_counts = blocks.groupBy("block").applyInArrow(count_shingles, _COUNT_SCHEMA)
    doc_freqs = partial_counts.groupBy("bucket").applyInArrow(
        _merge_doc_frequencies, _COUNT_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(doc_freqs.groupBy("block"))
        .applyInArrow(build_vectors, _VECTOR_SCHEMA)
    )


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle of ``size`` lowercased words. A shorter text is one shingle."""
    tokens = pc.utf8_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    word_hashes = map_distinct(tokens.flatten().filter(is_word), _hash_words).to_numpy()
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    # Zero-pad each text so that shingles do not cross text boundaries.
    positions = np.arange(len(word_hashes)) + text_idx * (size - 1)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * (size - 1), np.uint64)
    padded[positions] = word_hashes
    rolling_hashes = functools.reduce(
        lambda acc, word: acc * _ROLLING_HASH_MULTIPLIER + word,
        np.lib.stride_tricks.sliding_window_view(padded, size).T,
    )
    is_shingle_start = (padded[positions + size - 1] != 0) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    return (
        mix64(rolling_hashes[positions[is_shingle_start]]),
        text_idx[is_shingle_start],
    )


def _hash_words(words: pa.Array) -> pa.Array:
    word_bytes = pc.utf8_lower(words).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows in ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def _term_frequencies(
    block: pa.Table, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, text indices and term frequencies of each text's distinct shingles, in signed hash order."""
    hashes, text_idx = hash_shingles(block["text"].combine_chunks(), size)
    for text_hashes in np.split(hashes.view(np.int64), _run_starts(text_idx)[1:]):
        text_hashes.sort()
    starts = _run_starts(hashes, text_idx)
    return hashes[starts], text_idx[starts], np.diff(starts, append=len(hashes))


def _counting_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (
        hashes >> _KEY_BITS
    ) * buckets >> 64 - _KEY_BITS << _KEY_BITS | hashes & 2**_KEY_BITS - 1


def _pack_counts(
    blocks: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack ``keys`` and ``counts`` into binary columns, with one row per non-empty (block, bucket) segment."""
    key_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    count_bytes = (
        np.minimum(counts, np.iinfo(_COUNT_DTYPE).max)
        .astype(_COUNT_DTYPE)
        .view(np.uint8)
    )
    columns = {
        "block": blocks,
        "bucket": buckets,
        "keys": unflatten_bytes(key_bytes, offsets * _KEY_BYTES).cast(pa.binary()),
        "counts": unflatten_bytes(count_bytes, offsets * _COUNT_DTYPE.itemsize).cast(
            pa.binary()
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the offsets, keys and counts written by :func:`_pack_counts`."""
    count_bytes, byte_offsets = flatten_bytes(rows["counts"].combine_chunks())
    offsets = byte_offsets // _COUNT_DTYPE.itemsize
    keys = np.repeat(
        rows["bucket"].to_numpy().astype("<u8") << _KEY_BITS, np.diff(offsets)
    )
    key_bytes, _ = flatten_bytes(rows["keys"].combine_chunks())
    keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES] = key_bytes.reshape(
        -1, _KEY_BYTES
    )
    return offsets, keys, count_bytes.view(_COUNT_DTYPE)


@releasing_memory
def _count_in_block(block: pa.Table, size: int, buckets: int) -> pa.Table:
    hashes, _, _ = _term_frequencies(block, size)
    keys, doc_freqs = np.unique(_counting_keys(hashes, buckets), return_counts=True)
    bucket_ids = (keys >> _KEY_BITS).astype(np.int64)
    starts = _run_starts(bucket_ids)
    block_ids = np.full(len(starts), block["block"][0].as_py())
    return _pack_counts(
        block_ids, bucket_ids[starts], np.append(starts, len(keys)), keys, doc_freqs
    )


def _merge_doc_frequencies(bucket: pa.Table) -> pa.Table:
    """Return the global document frequencies of each block's shingles, omitting those that occur in only one text."""
    offsets, keys, counts = _unpack_counts(bucket)
    _, key_idx = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(key_idx, counts)[key_idx]
    shared_idx = np.flatnonzero(doc_freqs > 1)
    partition_ids = bucket["block"].to_numpy(), bucket["bucket"].to_numpy()
    return _pack_counts(
        *partition_ids,
        np.searchsorted(shared_idx, offsets),
        keys[shared_idx],
        doc_freqs[shared_idx],
    )


@releasing_memory
def _vectors_of_block(
    block: pa.Table,
    answers: pa.Table,
    n_texts: int,
    buckets: int,
    rule: SimilarityConfig,
) -> pa.Table:
    hashes, text_idx, term_freqs = _term_frequencies(block, rule.shingle_words)
    _, keys, counts = _unpack_counts(answers)
    key_idx = pc.index_in(_counting_keys(hashes, buckets), pa.array(keys))
    doc_freqs = pa.array(counts).take(key_idx).fill_null(1).to_numpy()
    weights = term_freqs * damped_idf(doc_freqs, n_texts)
    total, shared = (
        np.bincount(text_idx, w, len(block)).astype(float)
        for w in (weights, weights * (doc_freqs > 1))
    )

    is_candidate = (total > 0) & rule.is_met(shared, total)
    candidate_idx = np.flatnonzero(is_candidate[text_idx])
    shared_idx = candidate_idx[doc_freqs[candidate_idx] > 1]
    candidate_offsets, shared_offsets = (
        lengths_to_offsets(
            np.bincount(text_idx[idx], minlength=len(block))[is_candidate]
        )
        for idx in (candidate_idx, shared_idx)
    )
    samples = draw_samples(
        hashes[candidate_idx],
        weights[candidate_idx],
        candidate_offsets,
        rule.bands * rule.band_samples,
    )
    columns = {
        "id": block["id"].filter(is_candidate),
        "shingles": unflatten_lists(hashes[shared_idx].view(np.int64), shared_offsets),
        "weights": unflatten_lists(weights[shared_idx], shared_offsets),
        "shared": shared[is_candidate],
        "total": total[is_candidate],
        "bands": unflatten_lists(
            hash_bands(samples, rule.bands).ravel(),
            rule.bands * np.arange(len(samples) + 1),
        ),
    }
    return pa.table(columns)
