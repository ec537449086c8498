from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm.common.tiles import map_tiles
from duebook.llm.duplicates import texts as duplicates
from duebook.llm.duplicates.shingle_vectors import SimilarityConfig
from duebook.llm.duplicates.texts import drop_near_duplicates, cluster_near_duplicates
from duebook.llm.duplicates.weighted_sampling import draw_samples
from duebook.llm.queries import read_corpus_table, text_duplicate_classes
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    make_documents,
    replace_random_words,
    generate_text,
)


def cluster_by_brute_force(texts: list[str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    shingle_counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(itertools.chain.from_iterable(shingle_counts.values()))
    idf = {
        count: 1 + math.log(1 + math.log(len(shingle_counts) / count))
        for count in set(doc_freq.values())
    }
    vectors = [
        {
            shingle: n * idf[doc_freq[shingle]]
            for shingle, n in shingle_counts[text].items()
        }
        for text in texts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    shingle_sets = list(map(set, vectors))

    def are_similar(left: int, right: int) -> bool:
        overlap = sum(
            min(vectors[left][shingle], vectors[right][shingle])
            for shingle in shingle_sets[left] & shingle_sets[right]
        )
        return overlap / (totals[left] + totals[right] - overlap) >= 0.8

    doc_ids = range(len(texts))
    return find_connected_components(
        doc_ids,
        [pair for pair in itertools.combinations(doc_ids, 2) if are_similar(*pair)],
    )


@pytest.mark.parametrize("factor", [1.0, 1.25, 3.0])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(factor):
    shingle_ids = np.arange(60, dtype=np.uint64)
    left = np.random.default_rng(0).uniform(1, 9, 60)
    right = np.concatenate([left[:30] * factor, left[30:]])
    ids_and_weights = np.concatenate(
        [shingle_ids[:55], shingle_ids[5:]]
    ), np.concatenate([left[:55], right[5:]])
    samples = draw_samples(*ids_and_weights, np.array([0, 55, 110]), 3000)
    similarity = left[5:55].sum() / (left[:5].sum() + right[5:].sum())
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.03)


def test_clusters_match_brute_force_around_similarity_threshold(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(duplicates, "_SLICE_TEXTS", 8)
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    words = generate_text(3, 600).split()
    variants = [
        replace_random_words(original, 1 + seed % 7, seed) for seed in range(50)
    ]
    sliding_windows = [
        " ".join(words[start : start + 150])
        for start in [*range(0, 200, 10), *range(230, 450, 10)]
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 2 + seed % 30)}" for seed in range(100, 130)
    ]
    repetitive_texts = [
        f"{generate_text(4, 30)} " * repeats for repeats in (1, 2, 9, 10)
    ]
    texts = [
        *variants,
        *[original] * 60,
        *sliding_windows,
        *shared_prefix_texts,
        *repetitive_texts,
    ]

    rows = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_bytes=5000)
    ).collect()
    expected = cluster_by_brute_force(texts)
    assert 20 < len(set(expected.values())) < 100
    assert sorted(map(tuple, rows)) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


def test_large_candidate_group_is_split_by_band_without_losing_edges(
    spark, monkeypatch
):
    def map_tiles_spy(df, group_cols, *args):
        max_unresolved_counts.append(
            df.filter("root IS NULL")
            .groupBy(*group_cols)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return map_tiles(df, group_cols, *args)

    max_unresolved_counts = []
    monkeypatch.setattr(duplicates, "_SLICE_TEXTS", 8)
    monkeypatch.setattr(duplicates, "map_tiles", map_tiles_spy)
    # Build a chain of overlapping texts with a cluster of near-duplicates at each end.
    # Every 50th step falls below the similarity threshold and breaks the chain.
    words = generate_text(6, 2000).split()
    starts = itertools.accumulate(13 if step % 50 == 0 else 5 for step in range(300))
    chain = [" ".join(words[start : start + 100]) for start in starts]
    texts = [
        *chain,
        *[
            replace_random_words(original, 1, seed)
            for original in (chain[0], chain[-1])
            for seed in range(80)
        ],
    ]

    rows = cluster_near_duplicates(make_documents(spark, texts)).collect()
    expected = cluster_by_brute_force(texts)
    assert len(set(expected.values())) == 6
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert max(max_unresolved_counts) < len(texts) / 4


def test_text_duplicate_classes_matches_brute_force(spark, small_dir):
    texts = [
        row.text
        for row in read_corpus_table(spark, small_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    actual = {
        row.doc_id: row.class_id
        for row in text_duplicate_classes(spark, small_dir).collect()
    }
    assert actual == cluster_by_brute_force(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(5, 40_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, " \n"),
        (6, "Two words"),
        (7, " two  WORDS\n"),
        (8, "two words more"),
        (10, long_text),
        (9, replace_random_words(long_text, 100, 1)),
        (11, long_text[: len(long_text) // 2]),
        (12, "a repeated row"),
        (12, "a repeated row"),
        (None, "Two words"),
    ]
    ids, texts = zip(*rows, strict=True)
    documents_df = make_documents(spark, texts, ids).select(
        F.lit("own").alias("id"), "*", F.lit(0).alias("root")
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == dict.fromkeys(
        [1, 2, 3, 5, 6, 8, 9, 11, 12, None], 1
    )
    assert collect_by_id(deduplicated_df)[6].id == "own"
