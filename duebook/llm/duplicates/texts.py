"""Near-duplicate text clustering with weighted MinHash LSH and exact weighted Jaccard similarity.

1. Deduplicate identical texts, keeping one representative per group regardless of its size.
2. Convert the remaining texts to TF-IDF vectors and split their weighted MinHash signatures into LSH bands.
3. Form candidate groups from texts that are transitively connected by shared bands.
4. Compare every member with its group's centre, which resolves most clusters in linear time.
5. Split groups with many unmatched members, such as long chains or multiple clusters, into one group per band,
   each with its own centre.
6. Compare each remaining unmatched member with all texts that share a band with it, in tiles of bounded size.
7. Compute the clusters as the connected components of the exact-duplicate edges and all verified edges.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.llm.common.batches import flatten_lists
from duebook.llm.common.components import (
    EDGE_SCHEMA,
    to_star_edges,
    connected_components,
)
from duebook.llm.common.frames import fingerprint, text_or_empty
from duebook.llm.common.tiles import Tile, map_tiles
from duebook.llm.duplicates.shingle_vectors import (
    SimilarityConfig,
    build_shingle_vectors,
)

_SLICE_TEXTS = 256
_SHINGLES_PER_SLICE = 1_000_000


def cluster_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``kept`` (whether the two are equal).

    Two documents match if their texts are equal, or if the weighted Jaccard similarity of their shingles meets the
    threshold. Shingling ignores case and spacing. Exact duplicates count as one text when computing weights.
    A row with a null id or null text matches nothing, and a text without words matches only its exact duplicates.
    Rows that share an id are treated as one document with the matches of all its texts.
    """
    ids = documents.select("doc_id", F.col("doc_id").cast("bigint").alias("id"))
    clustered = ids.join(_superseded(documents, resemblance), "id", "left")
    return clustered.selectExpr(
        "doc_id", "coalesce(root, id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Filter ``documents`` to those kept by :func:`cluster_near_duplicates`, deduplicated by id and text."""
    duplicate_ids = _superseded(documents, resemblance).selectExpr("id AS doc_id")
    deduped = join_lookup(documents, duplicate_ids, ["doc_id"], "left_anti")
    has_repeated_ids = (
        not documents.groupBy("doc_id")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )
    return (
        deduped.dropDuplicates(["doc_id", "text"]) if has_repeated_ids else deduped
    ).to(documents.schema.toNullable())


def _superseded(documents: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Map each duplicate's ``id`` to ``root``, the smallest id in its cluster. Roots themselves are omitted."""
    non_null = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = non_null.select(
        F.col("doc_id").cast("bigint").alias("id"), text_or_empty("text").alias("text")
    )
    hashed = texts.select("*", *fingerprint("text"))
    fingerprints = materialise(
        hashed.select("id", "high", "low", F.octet_length("text").alias("size")),
        "fingerprints",
    )

    groups = fingerprints.groupBy("high", "low", "size").agg(
        F.min("id").alias("root"), F.max("id").alias("last")
    )
    n_texts, n_bytes = groups.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    originals = materialise(
        groups.filter("root != last").select("high", "low", "root"), "originals"
    )
    exact_duplicates = materialise(
        join_lookup(fingerprints, originals, ["high", "low"]).filter("id != root"),
        "copies",
    )
    distinct_texts = join_lookup(
        hashed, exact_duplicates.select("id", "high"), ["id", "high"], "left_anti"
    )

    vectors = materialise(
        build_shingle_vectors(distinct_texts, n_texts, n_bytes, resemblance), "vectors"
    )
    return connected_components(
        exact_duplicates.select("id", "root").union(
            _find_verified_edges(vectors, resemblance)
        )
    )


def _find_verified_edges(
    vectors: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return edges that give the same connected components as verifying every pair that shares a band."""
    bands = vectors.select("id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("id").alias("root"), F.max("id").alias("last")
    )
    shared_bands = join_lookup(
        bands,
        materialise(buckets.filter("root != last").drop("last"), "bands"),
        ["band"],
    )
    members = _match_group_centres(
        vectors, _build_candidate_groups(shared_bands), resemblance
    )
    edges = members.select("id", "root")

    # Tiling replicates a member once per slice of unmatched members; splitting replicates it at most once per band.
    unmatched_load = (
        members.filter("root IS NULL")
        .groupBy("group")
        .agg(F.sum(_slice_load()).alias("slices"))
    )
    oversized_groups = materialise(
        unmatched_load.filter(F.col("slices") > resemblance.bands).select("group"),
        "sprawling",
    )
    if not oversized_groups.isEmpty():
        ids_to_split = join_lookup(members, oversized_groups, ["group"]).select("id")
        band_groups = shared_bands.join(ids_to_split, "id", "left_semi").select(
            "id", F.col("band").alias("group")
        )
        unsplit_members = join_lookup(members, oversized_groups, ["group"], "left_anti")
        split_members = _match_group_centres(vectors, band_groups, resemblance)
        members = unsplit_members.unionByName(split_members)
        edges = edges.union(split_members.select("id", "root"))

    verify = functools.partial(_verify_tile, resemblance)
    is_matched = F.col("root").isNotNull()
    return edges.union(
        map_tiles(members, ["group"], verify, EDGE_SCHEMA, _slice_load(), is_matched)
    )


def _slice_load() -> Column:
    """Return the fraction of a tile slice's capacity that a vector uses."""
    return F.greatest(F.lit(1 / _SLICE_TEXTS), F.size("shingles") / _SHINGLES_PER_SLICE)


def _build_candidate_groups(shared_bands: DataFrame) -> DataFrame:
    """Return the ``id`` of every vector that shares a band with another, with its connected component as ``group``."""
    components = connected_components(shared_bands.select("id", "root").distinct())
    return components.union(
        components.select("root").distinct().select("root", "root")
    ).toDF("id", "group")


def _match_group_centres(
    vectors: DataFrame, groups: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return one row per vector and group, with ``root`` set to the group centre's id if they match, else null."""
    members = join_lookup(vectors, materialise(groups, "groups"), ["id"])
    # The centre is the member with the smallest share of unique content, which is most likely the original.
    centrality = F.struct(F.col("shared") / F.col("total"), "id")
    centre_ids = members.groupBy("group").agg(F.max(centrality)["id"].alias("id"))
    centres = join_lookup(vectors, materialise(centre_ids, "centres"), ["id"])
    centre_structs = centres.select("group", F.struct(*_Vector._fields).alias("centre"))
    pairs = join_lookup(members, centre_structs, ["group"]).select(
        *members.columns, "centre"
    )
    schema = f"{members.schema.toDDL()}, root bigint"
    return materialise(
        pairs.mapInArrow(functools.partial(_compare_with_centre, resemblance), schema),
        "members",
    )


class _Vector(NamedTuple):
    id: int
    shingles: np.ndarray
    weights: np.ndarray
    total: float

    @classmethod
    def each_in(cls, rows: pa.Table | pa.RecordBatch) -> list[_Vector]:
        (shingles, offsets), (weights, _) = flatten_lists(
            rows["shingles"]
        ), flatten_lists(rows["weights"])
        list_columns = [
            np.split(values.to_numpy(), offsets[1:-1]) for values in (shingles, weights)
        ]
        return list(
            map(cls, rows["id"].to_pylist(), *list_columns, rows["total"].to_pylist())
        )

    def resembles(self, other: _Vector, resemblance: SimilarityConfig) -> bool:
        positions = other.shingles[:-1].searchsorted(self.shingles)
        intersection = np.minimum(self.weights, other.weights[positions]) @ (
            other.shingles[positions] == self.shingles
        )
        return resemblance.is_met(intersection, self.total + other.total - intersection)


def _compare_with_centre(
    resemblance: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``centre`` column with ``root``: the centre's id if the member matches it, else null."""
    for batch in batches:
        centres = _Vector.each_in(pa.RecordBatch.from_struct_array(batch["centre"]))
        pairs = zip(_Vector.each_in(batch), centres, strict=True)
        roots = [
            centre.id if member.resembles(centre, resemblance) else None
            for member, centre in pairs
        ]
        yield batch.drop_columns("centre").append_column(
            "root", pa.array(roots, pa.int64())
        )


def _verify_tile(resemblance: SimilarityConfig, tile: Tile) -> pa.Table:
    """Verify the tile's candidate pairs, skipping pairs that are already connected within the tile."""
    vectors = _Vector.each_in(tile.left) + _Vector.each_in(tile.right)
    ids = np.array([vector.id for vector in vectors], np.int64)
    cluster_ids, n_left = ids.copy(), len(tile.left)
    for left, candidates in enumerate(_find_candidate_pairs(tile, resemblance)):
        for right in n_left + np.flatnonzero(
            candidates & (cluster_ids[n_left:] != cluster_ids[left])
        ):
            if cluster_ids[left] != cluster_ids[right] and vectors[left].resembles(
                vectors[right], resemblance
            ):
                cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
    return to_star_edges(ids, cluster_ids)


def _find_candidate_pairs(tile: Tile, resemblance: SimilarityConfig) -> np.ndarray:
    """Return a mask of the pairs that share a band and whose similarity upper bound meets the threshold."""
    left_bands, right_bands = (
        flatten_lists(side["bands"])[0].to_numpy().reshape(-1, resemblance.bands)
        for side in tile
    )
    shares_band = (left_bands[:, None] == right_bands).any(axis=2)
    max_intersection = np.minimum.outer(
        tile.left["shared"].to_numpy(), tile.right["shared"].to_numpy()
    )
    combined_weight = np.add.outer(
        tile.left["total"].to_numpy(), tile.right["total"].to_numpy()
    )
    return (
        tile.own_pairs()
        & shares_band
        & resemblance.is_met(max_intersection, combined_weight - max_intersection)
    )
