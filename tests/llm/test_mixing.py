from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duebook.llm.mixing import MixTarget, SourceSizes, mix_sources
from tests.llm.corpus import make_documents

SOURCES = [*["hot"] * 1500, *["medium"] * 400, *[None] * 150, *["small"] * 100]
TEXTS = ["word " * (1 + 7 * i % 20) for i in range(len(SOURCES))]
TARGET = MixTarget(budget=1.0, entropy=0.95, max_passes=5.0, block_documents=16)


def entropy(weights) -> float:
    return -sum(weight * math.log(weight) for weight in weights)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_documents(spark, TEXTS, sources=SOURCES), TARGET).collect()


def test_exponent_meets_target_entropy_unless_capped_by_max_passes():
    token_counts = [9000, 500, 500, 10]
    sizes = SourceSizes(Counter(token_counts))

    def compute_weights(target: MixTarget) -> list[float]:
        powers = [size ** sizes.exponent_for(target) for size in token_counts]
        return [power / sum(powers) for power in powers]

    assert entropy(
        compute_weights(MixTarget(1.0, 0.9, max_passes=1000))
    ) == pytest.approx(0.9 * math.log(4))
    assert compute_weights(MixTarget(1.0, 0.9, max_passes=3))[-1] * sum(
        token_counts
    ) / 10 == pytest.approx(3)
    assert compute_weights(MixTarget(1.0, 0.1)) == pytest.approx(
        [size / sum(token_counts) for size in token_counts]
    )
    assert compute_weights(MixTarget(1.0, 1.0, max_passes=1000)) == pytest.approx(
        [0.25] * 4, abs=1e-6
    )


def test_rejects_budget_exceeding_max_passes():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=3, max_passes=2)


def test_each_source_meets_token_quota_within_half_a_document(mix):
    weights = {row.source: row.source_weight for row in mix}
    budget = sum(len(text.split()) for text in TEXTS)
    assert entropy(weights.values()) == pytest.approx(0.95 * math.log(4))
    for source, weight in weights.items():
        assert sum(
            row.n_tokens for row in mix if row.source == source
        ) == pytest.approx(weight * budget, abs=10)


def test_samples_without_replacement_until_source_is_exhausted(mix):
    sample_counts = Counter(row.doc_id for row in mix)
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
    assert {
        sample_counts[i] for i, source in enumerate(SOURCES) if source == "hot"
    } == {0, 1}
    assert {
        sample_counts[i] for i, source in enumerate(SOURCES) if source == "small"
    } == {3, 4}


def test_sources_are_interleaved_by_weight_and_reshuffled_each_epoch(mix):
    ordered = sorted(mix, key=lambda row: row.position)
    window = ordered[300:700]
    for source, weight in {row.source: row.source_weight for row in mix}.items():
        source_tokens = sum(row.n_tokens for row in window if row.source == source)
        assert source_tokens / sum(row.n_tokens for row in window) == pytest.approx(
            weight, abs=0.01
        )
    first, second = (
        [row.doc_id for row in ordered if (row.source, row.epoch) == ("small", epoch)]
        for epoch in (0, 1)
    )
    assert first != second
    assert sorted(first) == sorted(second)


def test_sampling_is_independent_of_partitioning_and_query_plan(spark, mix, as_if_huge):
    resampled = mix_sources(
        make_documents(spark, TEXTS, sources=SOURCES).repartition(3), TARGET
    ).collect()
    assert set(resampled) == set(mix)


def test_handles_edge_case_rows_and_column_collisions(spark):
    texts = [None, "", "a b", "a b", "c " * 50_000, "d"]
    df = make_documents(spark, texts, ids=[1, 2, 3, 3, 4, None], sources=list("abcccc"))
    colliding_df = df.withColumns(
        {name: F.lit("own") for name in ("row", "block", "draw", "epoch", "quota")}
    )
    rows = mix_sources(colliding_df, MixTarget(budget=1.0)).collect()
    assert Counter(row.doc_id for row in rows) == {3: 2, 4: 1, None: 1}
    assert {(row.row, row.block, row.epoch, row.source_weight) for row in rows} == {
        ("own", "own", 0, 1)
    }
