"""Near-duplicate detection for embeddings using a pivot-permutation index (Chavez, Figueroa and Navarro, 2008).

Similar vectors rank a set of reference points (pivots) in nearly the same order of distance. A vector's signature is
its nearest pivots in order, and it is added to the inverted lists of the first few. Two vectors in the same list are
candidates if their signatures share enough pivots, and match if their cosine similarity reaches the threshold.

The lists store int8-quantised sketches. A full vector is shuffled only to the lists where its sketch has a candidate
that could reach the threshold after allowing for quantisation error, so sketching does not reduce recall.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.llm.common.batches import unflatten_lists, flatten_lists, batched_udf
from duebook.llm.common.components import connected_components, find_local_roots
from duebook.llm.common.frames import fingerprint
from duebook.llm.common.tiles import Tile, map_tiles

_SIMILARITIES_PER_BATCH = 2**22
_INVERTED_LIST_KEYS = ("label", "length", "pivot")
_IS_VALID_EMBEDDING = """
    vec_id IS NOT NULL AND label IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND greatest(array_max(embedding), -array_min(embedding)) NOT IN (0, double('Infinity'), double('NaN'))
"""


@dataclass(frozen=True)
class PivotIndex:
    """Similarity threshold and index parameters for the near-duplicate search."""

    threshold: float = 0.93
    # Maximum pivot sample size. Below this cap, the sample grows with the square root of the row count.
    max_pivots: int = 16_384
    # Number of nearest pivots in a vector's signature, and how many of the leading ones it is indexed under.
    described_by: int = 16
    listed_by: int = 6
    # Minimum number of pivots that two signatures must share to form a candidate pair.
    min_shared: int = 4
    # Vectors per slice of an inverted list. A task compares two slices at a time.
    slice_vectors: int = 512


def find_near_duplicate_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Match ``embedding`` vectors with the same ``label`` whose double-precision cosine reaches the threshold.

    Returns, per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its component) and ``kept`` (whether that is its own id). There are no false positives. A few
    pairs just above the threshold may be missed, but never exact duplicates, and inverted lists are not truncated.

    A row has no matches if its id or label is null, or if its vector is null, empty or zero, or contains a null or
    non-finite value. Vectors of different dimensions never match. Rows that share an id have their matches combined.
    """
    spark = embeddings.sparkSession
    valid_df = embeddings.filter(_IS_VALID_EMBEDDING).select(
        "vec_id", "label", "embedding"
    )
    pivots = spark.sparkContext.broadcast(_choose_pivots(valid_df, index))
    pivots_udf = batched_udf(
        spark,
        lambda batch: _nearest_pivots(batch, pivots.value, index.described_by),
        "array<int>",
    )
    sketch_udf = batched_udf(spark, sketches, "array<tinyint>")
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").cast("bigint").alias("id"), F.count("*").alias("copies")
    )
    encoded_df = distinct_df.withColumns(
        {"pivots": pivots_udf("embedding"), "sketch": sketch_udf("embedding")}
    )
    vectors = materialise(
        encoded_df.select("*", *fingerprint("label", "embedding")), "pivots"
    )
    edges = materialise(_search_inverted_lists(vectors, index), "links")

    match_counts = vectors.join(
        edges.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left"
    )
    duplicates = match_counts.filter("copies > 1 OR linked > 0").join(
        connected_components(edges), "id", "left"
    )
    components = materialise(
        duplicates.select("high", "low", "id", "copies", "linked", "root"), "components"
    )
    keyed_df = embeddings.select(
        "vec_id",
        F.expr(_IS_VALID_EMBEDDING).alias("usable"),
        *fingerprint("label", "embedding"),
    )
    results = join_lookup(
        keyed_df,
        components.withColumn("usable", F.lit(True)),
        ["high", "low", "usable"],
        "left",
    )
    return results.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
        "coalesce(root, id, vec_id) AS component_id",
        "vec_id <=> coalesce(root, id, vec_id) AS kept",
    )


def _search_inverted_lists(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Prefilter the lists using sketches, then verify with full vectors. Returns the rows of :func:`_verify_tile`."""
    indexed_df = vectors.withColumns(
        {"length": F.size("sketch"), "lists": F.slice("pivots", 1, index.listed_by)}
    )
    entry_cols = ("label", "length", "id", "pivots")
    row_weight = F.lit(1 / index.slice_vectors)

    postings = indexed_df.select(
        *entry_cols, "sketch", F.explode("lists").alias("pivot")
    )
    hits = map_tiles(
        postings,
        _INVERTED_LIST_KEYS,
        functools.partial(_prefilter_tile, index),
        "id bigint, pivot int",
        row_weight,
    )
    candidates = materialise(
        hits.groupBy("id").agg(F.collect_set("pivot").alias("promising")), "shortlist"
    )

    hit_pivot = F.explode(F.array_intersect("lists", "promising")).alias("pivot")
    full_vectors = join_lookup(indexed_df, candidates, ["id"]).select(
        *entry_cols, "copies", "embedding", hit_pivot
    )
    verify = functools.partial(_verify_tile, index)
    return map_tiles(
        full_vectors,
        _INVERTED_LIST_KEYS,
        verify,
        "id bigint, root bigint, linked bigint",
        row_weight,
    )


def sketches(embeddings: pa.Array) -> pa.Array:
    """Quantise each vector to int8, scaling by its maximum absolute value. Vectors must be finite and non-zero."""
    items, offsets = flatten_lists(embeddings)
    values = items.to_numpy().astype(np.float64)
    max_abs = np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), np.diff(offsets)
    )
    return unflatten_lists(
        np.rint(values / max_abs * np.iinfo(np.int8).max).astype(np.int8), offsets
    )


def angle_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the angle between the original vectors for each (left, right) pair of sketches.

    Quantisation error is at most 0.5 per element, which bounds the angle between a vector and its sketch.
    """
    left, right = left.astype(np.float64), right.astype(np.float64)
    norms = [np.linalg.norm(side, axis=1) for side in (left, right)]
    max_errors = [
        np.arcsin(np.minimum(math.sqrt(left.shape[1]) / 2 / norm, 1)) for norm in norms
    ]
    return np.arccos(np.clip(left @ right.T / np.outer(*norms), -1, 1)) - np.add.outer(
        *max_errors
    )


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Return the vectors as L2-normalised matrix rows, first truncating or zero-padding them to ``dim`` elements."""
    items, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    values = items.to_numpy().astype(np.float64)
    columns = np.arange(lengths.max(initial=1) if dim is None else dim)
    if (lengths == len(columns)).all():
        matrix = values.reshape(-1, len(columns))
    else:
        matrix = np.where(
            columns < lengths[:, None],
            values.take(offsets[:-1, None] + columns, mode="clip"),
            0,
        )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _choose_pivots(valid_df: DataFrame, index: PivotIndex) -> np.ndarray:
    """Select pivots from a bounded sample of the vectors, skipping near-duplicates of those already selected.

    A large cluster of near-duplicates would otherwise supply many pivots, which its members would rank inconsistently.
    """
    num_rows = valid_df.count()
    sample_size = min(
        index.max_pivots, max(4 * math.isqrt(num_rows), 8 * index.described_by)
    )
    ranked_df = valid_df.select(
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(max(num_rows, 1))).alias("place"),
        "vec_id",
    )
    sample_df = (
        ranked_df.filter(F.col("place") < sample_size)
        .orderBy("place", "vec_id")
        .limit(sample_size)
    )
    candidates = _to_unit_vectors(
        sample_df.select("embedding").toArrow()["embedding"]
    ).astype(np.float32)
    num_pivots = 0
    for candidate in candidates:
        if (candidates[:num_pivots] @ candidate).max(
            initial=-np.inf
        ) < 2 * index.threshold - 1:
            candidates[num_pivots] = candidate
            num_pivots += 1
    return candidates[:num_pivots] if num_pivots else np.ones((1, 1), np.float32)


def _nearest_pivots(embeddings: pa.Array, pivots: np.ndarray, k: int) -> pa.Array:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    k = min(k, len(pivots))
    vectors = _to_unit_vectors(embeddings, pivots.shape[1]).astype(np.float32)
    signatures = []
    for batch in np.array_split(
        vectors, math.ceil(len(vectors) * len(pivots) / _SIMILARITIES_PER_BATCH)
    ):
        distances = -batch @ pivots.T
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        signatures.append(np.take_along_axis(nearest, order, axis=1))
    return unflatten_lists(
        np.concatenate(signatures).astype(np.int32).ravel(),
        k * np.arange(len(vectors) + 1),
    )


def _intersection_sizes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the values shared by each pair of ``left`` and ``right`` rows."""
    values, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(values), len(right)), np.uint16)
    membership[indices[len(left) :], np.arange(len(right))[:, None]] = 1
    return membership[indices[: len(left)]].sum(axis=1, dtype=np.uint16)


def _tile_to_matrices(tile: Tile, column: str) -> list[np.ndarray]:
    """Convert the equal-length lists in ``column`` to one matrix for each side of ``tile``."""
    return [
        flatten_lists(side[column])[0].to_numpy().reshape(len(side), -1)
        for side in tile
    ]


def _find_candidate_pairs(tile: Tile, index: PivotIndex) -> np.ndarray:
    """Return a mask of the pairs that share enough pivots. A pair counts only in its lowest-numbered shared list."""
    left, right = _tile_to_matrices(tile, "pivots")
    has_min_overlap = _intersection_sizes(left, right) >= min(
        index.min_shared, left.shape[1]
    )
    left_lists = left[:, : index.listed_by]
    right_lists = right[:, : index.listed_by]
    lower_lists = np.where(left_lists < tile.left["pivot"][0].as_py(), left_lists, -1)
    return (
        tile.own_pairs()
        & has_min_overlap
        & (_intersection_sizes(lower_lists, right_lists) == 0)
    )


def _prefilter_tile(index: PivotIndex, tile: Tile) -> pa.Table:
    """Return the ``id`` and ``pivot`` of entries with at least one candidate that the sketches cannot rule out."""
    may_match = _find_candidate_pairs(tile, index) & (
        angle_lower_bounds(*_tile_to_matrices(tile, "sketch"))
        <= math.acos(index.threshold)
    )
    hits = [
        tile.left.filter(may_match.any(axis=1)),
        tile.right.filter(may_match.any(axis=0)),
    ]
    return pa.concat_tables(hits).select(["id", "pivot"])


def _verify_tile(index: PivotIndex, tile: Tile) -> pa.Table:
    """Return the tile-local match count (``linked``) and component ``root`` per matched vector, not per pair."""
    similarities = (
        _to_unit_vectors(tile.left["embedding"])
        @ _to_unit_vectors(tile.right["embedding"]).T
    )
    src, dst = np.nonzero(
        _find_candidate_pairs(tile, index) & (similarities >= index.threshold)
    )
    dst = dst + len(tile.left)
    ids, copies = (
        np.concatenate([side[name].to_numpy() for side in tile])
        for name in ("id", "copies")
    )
    degrees = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    roots = ids[find_local_roots(len(ids), src, dst)]
    return pa.table(
        {
            "id": ids[degrees > 0],
            "root": roots[degrees > 0],
            "linked": degrees[degrees > 0],
        }
    )
