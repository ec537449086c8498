from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from duebook.cluster.workspace import create_small_dataframe
from duebook.llm.common.batches import steps
from duebook.llm.common.components import EDGE_SCHEMA, connected_components
from duebook.llm.common.frames import balanced_sample
from duebook.llm.common.tiles import map_tiles
from tests.llm.corpus import find_connected_components


def test_batch_slices_cover_every_value_once():
    values = pa.array([None, "a" * 50, "", *["b" * 4] * 20, "c" * 200, None])
    batches = [values[batch_slice].to_pylist() for batch_slice in steps(values, 30)]
    assert list(itertools.chain(*batches)) == values.to_pylist()
    assert all(0 < len(batch) <= 7 for batch in batches)
    assert not list(steps(values[:0]))


def test_connected_components_when_edges_exceed_task_limit(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100, 200), 30)
    edges = [
        *itertools.pairwise(chain),
        *[(999, leaf) for leaf in range(300, 340)],
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    result_df = connected_components(
        create_small_dataframe(spark, [*edges, (7, None)], EDGE_SCHEMA),
        links_per_task=40,
    )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiles_are_bounded_and_cover_each_pair_with_a_pending_row_once(spark):
    rows = [(i, "crowd" if i < 60 else f"pair {i // 2}", i % 3 > 0) for i in range(71)]

    def list_pairs(tile):
        left, right = np.nonzero(tile.own_pairs())
        sizes = np.full(len(left), max(len(tile.left), len(tile.right)))
        return pa.table(
            {
                "a": tile.left["id"].take(left),
                "b": tile.right["id"].take(right),
                "size": sizes,
            }
        )

    df = create_small_dataframe(spark, rows, "id bigint, team string, done boolean")
    actual = map_tiles(
        df,
        ["team"],
        list_pairs,
        "a long, b long, size long",
        F.lit(1 / 8),
        F.col("done"),
    ).collect()
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and not (a[2] and b[2])
    ]
    assert sorted((min(row.a, row.b), max(row.a, row.b)) for row in actual) == expected
    assert max(row.size for row in actual) <= 16


def test_balanced_sample_is_bounded_and_keeps_rare_stratum(spark):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id < 10, 'rare', IF(id < 3000, 'some', 'most')) AS kind"
    )
    stratum_counts = Counter(
        row.kind for row in balanced_sample(df, "kind", 400).collect()
    )
    assert stratum_counts.total() == 400
    assert stratum_counts["rare"] == 10
    assert 150 < stratum_counts["some"] < 240
