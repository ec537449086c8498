"""Test the reads and writes performed when storing feature vectors. All test data is synthetic."""

from __future__ import annotations

import math
import random
import statistics
from pathlib import Path

import numpy as np
import pytest

from duebook.cluster.workspace import get_shared_dir, create_small_dataframe
from duebook.operators import features, medians
from duebook.plans import feature_tables
from duebook.queries.inputs import TRUSTED
from duebook.schema import RANDOM_FOREST, MODELS
from duebook.sources.tables import replace_table
from tests.helpers import get_executed_plan, write_table, trusted_row, trusted_table


def test_rows_are_encoded_once_and_report_scans_one_vector_table(
    spark, small_dir, tmp_path, monkeypatch
):
    plans = []

    def replace_table_spy(df, location):
        plans.append(get_executed_plan(df))
        replace_table(df, location)

    monkeypatch.setattr(feature_tables, "replace_table", replace_table_spy)
    report_df = feature_tables.store_feature_vectors(
        spark, TRUSTED.location(small_dir), str(tmp_path)
    )
    assert ["sexo" in plan for plan in plans] == [True, False]
    assert get_executed_plan(report_df).count("FileScan") == 1
    assert {file.split("/")[-2] for file in report_df.inputFiles()} == {
        f"model={RANDOM_FOREST}"
    }


def test_report_matches_stored_vectors_with_nulls_and_duplicates(spark, tmp_path):
    balances = [None, None, 0.0, 5e-324, -40.0, 900.0, 900.0, float("inf")] * 3
    rows = [
        trusted_row(numero_de_obligacion=None, valor_saldo_total=balance)
        for balance in balances
    ]
    zone_path = write_table(trusted_table(spark, *rows), tmp_path / "zone")
    report = (
        feature_tables.store_feature_vectors(spark, zone_path, str(tmp_path))
        .orderBy("feature_index")
        .collect()
    )
    for name in MODELS:
        stored_df = spark.read.parquet(f"{tmp_path}/vectors/model={name}")
        assert stored_df.columns == ["record_key", "label", "side", "features"]
        vectors = np.array([row.features.toArray() for row in stored_df.collect()])
        assert len(vectors) == len(rows)
        assert [row.nonzero_rows for row in report if row.model == name] == list(
            np.count_nonzero(vectors, axis=0)
        )
        assert [row.total for row in report if row.model == name] == pytest.approx(
            list(vectors.sum(axis=0))
        )


def test_empty_zone_produces_empty_vector_tables(spark, empty_dir, tmp_path):
    report_df = feature_tables.store_feature_vectors(
        spark, TRUSTED.location(empty_dir), str(tmp_path)
    )
    assert {(row.nonzero_rows, row.total) for row in report_df.collect()} == {(0, 0.0)}
    assert all(
        spark.read.parquet(f"{tmp_path}/vectors/model={name}").isEmpty()
        for name in MODELS
    )


def test_stddev_is_computed_in_first_median_pass(spark, monkeypatch):
    columns = {
        "gaps": [None, math.nan, math.inf, -3.0, 0.0, 8.0, 8.0],
        "offset": [1e9, 1e9, 1e9 + 0.25, None, None, None, 1e9 + 0.5],
        "constant": [0.1] * 6 + [None],
        "nothing": [None] * 7,
        "overflowing": [1e300, -1e300, 5.0, None, None, None, None],
    }
    input_df = create_small_dataframe(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    plans = []
    original_collect = type(input_df).collect
    monkeypatch.setattr(
        type(input_df),
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or original_collect(df),
    )
    rules = features.learn_numerics(input_df, list(columns), exact_medians=True)
    assert medians.compute_lower_medians(input_df, []) == {}
    assert len(plans) == 2
    assert {name: (rule.median, rule.deviation) for name, rule in rules.items()} == {
        "gaps": (
            0.0,
            pytest.approx(statistics.stdev([0, 0, 0, -3, 0, 8, 8]), rel=1e-12),
        ),
        "offset": (1e9, pytest.approx(statistics.stdev([0, 0, 0, 0, 0, 0.25, 0.5]))),
        "constant": (0.1, 0.0),
        "nothing": (None, 0.0),
        "overflowing": (5.0, 0.0),
    }


def test_later_exact_median_passes_scan_only_rows_near_median(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (rng.uniform(0, 1000), rng.choice([None, rng.gauss(-100, 20)]))
        for _ in range(100_000)
    ] * 2
    rows_per_pass = []
    original_histograms = medians._histograms
    monkeypatch.setattr(
        medians,
        "_histograms",
        lambda *args: rows_per_pass.append(args[0].count())
        or original_histograms(*args),
    )
    rules = features.learn_numerics(
        create_small_dataframe(spark, rows, "a double, b double"),
        ["a", "b"],
        exact_medians=True,
    )

    assert rows_per_pass[0] == len(rows) and max(rows_per_pass[1:]) < len(rows) / 4
    assert not list(Path(get_shared_dir(spark)).glob("duebook-middles*"))
    for rule, values in zip(rules.values(), zip(*rows, strict=True), strict=True):
        assert rule.median == statistics.median_low(
            value for value in values if value is not None
        )
        imputed_values = [rule.median if value is None else value for value in values]
        assert rule.deviation == pytest.approx(
            np.std(imputed_values, ddof=1), rel=1e-12
        )
