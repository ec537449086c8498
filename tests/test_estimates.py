"""Compare sketch-based estimates and median search results with brute-force calculations."""

from __future__ import annotations

import bisect
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from duebook.cluster.workspace import create_small_dataframe
from duebook.operators.cleaning import clean_delivery
from duebook.operators.drift import numeric_drift
from duebook.operators.medians import compute_lower_medians
from duebook.operators.modelling import build_split_frame
from duebook.operators.target import labelled_rows
from duebook.plans.feature_tables import store_imputed_rows
from duebook.queries import features, labels, portfolio
from duebook.queries.inputs import RAW, TRUSTED
from duebook.schema import MISSING_CATEGORY, NUMERIC_PREDICTORS


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sorted_non_null_values(rows, column_name) -> list:
    return sorted(row[column_name] for row in rows if row[column_name] is not None)


def assert_near_quantile(value, sorted_values, quantile) -> None:
    """Assert that ``value`` is in ``sorted_values`` at ``quantile``, within a rank error of 0.1% plus one row."""
    if not sorted_values:
        assert value is None
        return
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def test_medians_of_edge_case_distributions(spark):
    rng = random.Random(3)
    samplers = {
        "long_tail": lambda: rng.lognormvariate(0, 5),
        "both_signs": lambda: rng.uniform(-1e300, 9e299),
        "dense": lambda: 1e9 + rng.random() * rng.choice([1e-5, 1e-5, 1e-5, 1e3]),
        "tiny": lambda: rng.randrange(-3, 40) * 5e-324,
        "ties": lambda: rng.choice([-0.0, 0.0, 1.0, None]),
        "nothing": lambda: None,
    }
    rows = [
        {name: sampler() for name, sampler in samplers.items()} for _ in range(20_000)
    ]
    df = create_small_dataframe(
        spark,
        [row.values() for row in rows],
        ", ".join(f"{name} double" for name in samplers),
    )
    expected = {
        name: (
            statistics.median_low(sorted_non_null_values(rows, name))
            if name != "nothing"
            else None
        )
        for name in samplers
    }
    assert compute_lower_medians(df, list(samplers)) == expected

    approx_medians = compute_lower_medians(df, list(samplers), tolerance=0.0005)
    assert approx_medians == compute_lower_medians(
        df.repartition(3), list(samplers), tolerance=0.0005
    )
    for name, median in approx_medians.items():
        assert_near_quantile(median, sorted_non_null_values(rows, name), 0.5)


def test_predictor_quantiles(spark, data_dir):
    rows = labelled_rows(TRUSTED.read(spark, data_dir)).collect()
    result = labels.predictor_quantiles(spark, data_dir).collect()
    assert len(result) == len({row.label for row in rows}) * len(NUMERIC_PREDICTORS)
    for actual in result:
        values = sorted_non_null_values(
            [row for row in rows if row.label == actual.label], actual.column_name
        )
        assert actual.n == len(values)
        if values:
            assert (actual.min_value, actual.max_value) == (values[0], values[-1])
            assert actual.mean_value == pytest.approx(statistics.fmean(values))
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_near_quantile(actual[name], values, quantile)


def test_distinct_debtors(spark, data_dir):
    groups = defaultdict(list)
    for row in TRUSTED.read(spark, data_dir).filter("NOT credito_cerrado").collect():
        product = (
            MISSING_CATEGORY
            if row.tipo_de_obligacion is None
            else row.tipo_de_obligacion
        )
        for group_key in (
            (row.fecha_corte, product),
            (row.fecha_corte, None),
            (None, product),
            (None, None),
        ):
            groups[group_key].append(row)
    result = {
        tuple(row[:2]): row
        for row in portfolio.distinct_debtors(spark, data_dir).collect()
    }
    assert result.keys() == groups.keys()
    for group_key, rows in groups.items():
        assert result[group_key].registros == len(rows)
        for estimate_col, id_col in [
            ("approx_debtors", "identificacion6"),
            ("approx_obligations", "numero_de_obligacion"),
        ]:
            assert result[group_key][estimate_col] == pytest.approx(
                len(set(sorted_non_null_values(rows, id_col)) - {""}), rel=0.03, abs=1
            )


def test_medians_are_computed_from_train_split(spark, data_dir):
    rows = build_split_frame(TRUSTED.read(spark, data_dir)).collect()
    train, test = (
        [row for row in rows if row.side == split] for split in ("train", "test")
    )
    report = {
        row.column_name: row
        for row in features.impute_medians(spark, data_dir).collect()
    }
    assert tuple(report) == NUMERIC_PREDICTORS
    for name, actual in report.items():
        values = sorted_non_null_values(train, name)
        assert_near_quantile(actual.median_value, values, 0.5)
        assert actual[2:] == (
            len(values),
            len(train) - len(values),
            len(test) - len(sorted_non_null_values(test, name)),
        )


def test_imputation_only_replaces_nulls(spark, awkward_dir, tmp_path):
    report_df = store_imputed_rows(spark, TRUSTED.location(awkward_dir), str(tmp_path))
    medians = dict(report_df.select("column_name", "median_value").collect())
    imputed_rows = {
        row.record_key: row.asDict()
        for row in spark.read.parquet(str(tmp_path)).collect()
    }
    assert imputed_rows == {
        row.record_key: {
            name: medians[name] if value is None else value
            for name, value in row.asDict().items()
        }
        for row in build_split_frame(TRUSTED.read(spark, awkward_dir)).collect()
    }


def test_numeric_drift(spark, awkward_dir):
    zone_rows = labelled_rows(TRUSTED.read(spark, awkward_dir)).collect()
    delivery_rows = labelled_rows(
        clean_delivery(RAW.read(spark, awkward_dir))
    ).collect()
    result = {
        row.column_name: row
        for row in labels.numeric_drift(spark, awkward_dir).collect()
    }
    for name in NUMERIC_PREDICTORS:
        values = sorted_non_null_values(zone_rows, name)
        bin_edges = (
            sorted(
                {
                    values[math.ceil(decile * len(values) / 10) - 1]
                    for decile in range(1, 10)
                }
            )
            if values
            else [0]
        )
        baseline_counts, current_counts = (
            Counter(
                None if row[name] is None else bisect.bisect_left(bin_edges, row[name])
                for row in rows
            )
            for rows in (zone_rows, delivery_rows)
        )
        bins = baseline_counts.keys() | current_counts.keys()
        proportions = [
            [
                (counts[key] + 0.5) / (counts.total() + len(bins) / 2)
                for counts in (baseline_counts, current_counts)
            ]
            for key in bins
        ]
        psi = sum(
            (current - baseline) * math.log(current / baseline)
            for baseline, current in proportions
        )
        assert result[name][1:] == pytest.approx(
            (
                len(bins),
                baseline_counts[None] / len(zone_rows),
                current_counts[None] / len(delivery_rows),
                psi,
            )
        )


def test_stability_index_is_zero_for_identical_inputs_and_null_for_empty_input(
    spark, awkward_dir
):
    zone_df = TRUSTED.read(spark, awkward_dir)
    assert {
        row.stability_index for row in numeric_drift(zone_df, zone_df).collect()
    } == {0.0}
    assert {
        row.stability_index
        for row in numeric_drift(zone_df.limit(0), zone_df).collect()
    } == {None}
