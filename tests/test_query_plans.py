"""Tests for the physical plan properties that determine query cost on large tables."""

from __future__ import annotations

import re

import pytest

from duebook.cluster.session import SKEW_THRESHOLD_ROWS, clone_session
from duebook.cluster.workspace import materialise
from duebook.functions.periods import Period, in_periods
from duebook.operators import drift, profiling, ranking
from duebook.operators.cleaning import clean_delivery
from duebook.queries.index import discover_queries
from duebook.queries.inputs import RAW, SCORES, TRUSTED
from duebook.sources.zones import read_zone, write_zone
from tests.helpers import get_executed_plan

# Queries that must scan their table only once, mapped to the number of columns they require.
SINGLE_SCAN_QUERIES = {
    "delinquency_buckets": 4,
    "active_status": 3,
    "active_distributions": 5,
    "rating_delinquency": 4,
    "quality_checks": 9,
    "special_code_profile": 7,
    "profile_nulls": 32,
    "profile_duplicates": 28,
    "profile_cardinality": 13,
    "profile_distributions": 3,
    "unparsable_values": 15,
    "header_check": 3,
    "target_rule_comparison": 4,
    "model_frame": 24,
    "classification_metrics": 4,
    "threshold_sweep": 5,
    "model_agreement": 6,
    "portfolio_segments": 8,
    "bucket_migration": 6,
    "forward_risk_rates": 8,
    "distinct_debtors": 5,
}


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_uses_single_pruned_scan_without_joins_or_python_udfs(
    verbose, small_dir, name, monkeypatch
):
    # Materialising the value counts would hide the upstream scan from the plan.
    monkeypatch.setattr(profiling, "materialise", lambda df, purpose: df)
    plan = get_executed_plan(discover_queries()[name](verbose, small_dir))
    assert [
        len(read_schema.split(","))
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [SINGLE_SCAN_QUERIES[name]]
    assert not re.search("Join|Cartesian|Python|Pandas", plan)


def test_active_row_filter_is_pushed_down(verbose, small_dir):
    plan = get_executed_plan(
        discover_queries()["delinquency_buckets"](verbose, small_dir)
    )
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(credito_cerrado", plan)


def test_cleaning_has_no_shuffle_and_model_frame_shuffles_once(verbose, small_dir):
    assert "Exchange" not in get_executed_plan(
        clean_delivery(RAW.read(verbose, small_dir))
    )
    assert (
        get_executed_plan(discover_queries()["model_frame"](verbose, small_dir)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["train_test_split", "debtor_concentration"])
def test_plan_branches_reuse_scan_and_exchange(verbose, small_dir, name):
    result_df = discover_queries()[name](verbose, small_dir)
    result_df.collect()
    assert (
        get_executed_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_period_filter_prunes_zone_partitions(verbose, small_dir, tmp_path):
    write_zone(TRUSTED.read(verbose, small_dir), str(tmp_path))
    filtered_df = read_zone(verbose, str(tmp_path)).where(in_periods([Period(2026, 3)]))
    assert re.search(
        r"PartitionFilters: \[[^\]]*anio#\d+ = 2026[^\]]*mes#\d+ = 3",
        get_executed_plan(filtered_df),
    )


def test_period_filter_is_pushed_down_on_unpartitioned_table(verbose, small_dir):
    plan = get_executed_plan(
        discover_queries()["collections_worklist"](verbose, small_dir)
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(anio,2026\).*In\(mes", plan)


def test_metrics_scan_twice_and_band_count_is_independent_of_shuffle_partitions(
    verbose, small_dir
):
    large_cluster_session = clone_session(
        verbose,
        {"spark.sql.shuffle.partitions": "20000", SKEW_THRESHOLD_ROWS.key: "100"},
    )
    scores_df = SCORES.read(large_cluster_session, small_dir)
    assert get_executed_plan(ranking.metrics_table(scores_df)).count("FileScan") == 2
    assert (
        2
        < len({row.band for row in ranking._assign_score_bands(scores_df).collect()})
        < 2 * scores_df.count() / 100
    )


def test_score_curve_shuffles_scores_by_band_only(verbose, small_dir):
    plan = get_executed_plan(ranking.score_curve(SCORES.read(verbose, small_dir)))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert sum("REPARTITION_BY_COL" in shuffle for shuffle in shuffles) == 1
    assert not any("risk_probability" in shuffle for shuffle in shuffles)


def test_category_drift_scans_each_input_once_without_window_functions(
    verbose, small_dir, monkeypatch
):
    plans = []

    def materialise_spy(df, purpose):
        plans.append(get_executed_plan(df))
        return materialise(df, purpose)

    monkeypatch.setattr(drift, "materialise", materialise_spy)
    plans.append(
        get_executed_plan(discover_queries()["category_drift"](verbose, small_dir))
    )
    assert [plan.count(small_dir) for plan in plans] == [2, 0]
    assert not any("Window" in plan for plan in plans)


@pytest.mark.parametrize("name", ["profile_nulls", "profile_cardinality"])
def test_column_profiles_avoid_hash_partitioning(verbose, small_dir, name):
    assert "hashpartitioning" not in get_executed_plan(
        discover_queries()[name](verbose, small_dir)
    )
