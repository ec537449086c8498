"""Tests that skew-aware operations match standard Spark results and distribute rows across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.cluster import skew
from duebook.cluster.session import (
    BROADCAST_BYTES,
    SKEW_THRESHOLD_ROWS,
    session_setting,
)
from duebook.cluster.workspace import materialise
from duebook.operators import debtors, profiling, ranking
from duebook.operators.modelling import number_occurrences
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    trusted_row,
    trusted_table,
)

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have the key ``hot`` and a third are exact duplicates with a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 2000) END AS key"
    with session_setting(spark, SKEW_THRESHOLD_ROWS.key, 200):
        yield spark.range(0, NUM_ROWS, 1, 8).selectExpr(
            key_expr, "IF(id % 3 = 2, NULL, pmod(hash(id), 500)) AS value"
        )


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_detects_only_skewed_keys(spark, skewed):
    expected = (
        spark.range(1).selectExpr("xxhash64('hot')", "xxhash64(string(NULL))").first()
    )
    assert set(skew.find_skewed_keys(skewed, ["key"])) == set(expected)


@pytest.mark.parametrize("descending", [False, True])
def test_row_number_matches_standard_window(skewed, descending):
    order = F.desc("value") if descending else "value"
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(order))
    )
    assert_same_rows(
        skew.with_row_number(skewed, ["key"], [order], "place").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("crowd", ["key = 'hot'", "key IS NULL"])
def test_row_number_splits_skewed_key_across_partitions(skewed, crowd):
    numbered_df = skew.with_row_number(skewed, ["key"], ["value"], "place")
    assert (
        max_partition_size(numbered_df.filter(f"{crowd} AND place > 0")) < NUM_ROWS / 6
    )


@pytest.mark.parametrize("limit", [1000, 3000])
def test_top_n_matches_standard_window_without_sorting_skewed_key_in_one_task(
    skewed, limit
):
    top_n_df = skew.top_n_per_group(skewed, ["key"], [F.desc("value")], "place", limit)
    baseline_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert top_n_df.dtypes == baseline_df.dtypes
    assert_same_rows(
        top_n_df.collect(), baseline_df.filter(F.col("place") <= limit).collect()
    )
    assert (
        "WindowGroupLimit" in get_executed_plan(top_n_df)
        or max_partition_size(top_n_df.filter("key = 'hot'")) < NUM_ROWS / 6
    )


def test_large_top_n_does_not_materialise_debtor_ids(spark, monkeypatch):
    materialised_columns = []

    def materialise_spy(df, purpose):
        materialised_columns.extend(df.columns)
        return materialise(df, purpose)

    monkeypatch.setattr(skew, "materialise", materialise_spy)
    loans_df = trusted_table(
        spark,
        *[
            trusted_row(identificacion6=str(n), valor_saldo_total=n + 0.0)
            for n in (1, 2, 5)
        ],
    )
    shares = debtors.debtor_concentration(loans_df, tops=(1, 2, 5000)).first()
    assert (shares.share_top_1, shares.share_top_2, shares.share_top_5000) == (
        5 / 8,
        7 / 8,
        1.0,
    )
    assert materialised_columns and debtors.DEBTOR_COLUMN not in materialised_columns


def test_high_cardinality_code_column_is_ranked_across_partitions(spark, skewed):
    high_cardinality_df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "id % 9000 AS numero_dias_mora"
    )
    ranked_df = profiling.rank_values(
        profiling.count_values(high_cardinality_df, high_cardinality_df.columns)
    )
    assert sorted((row.sort_order, row.value) for row in ranked_df.collect()) == [
        (n + 1, str(n)) for n in range(9000)
    ]
    assert max_partition_size(ranked_df.filter("sort_order > 0")) < 9000 / 3


def test_frequent_scores_skip_shuffle_and_preserve_curve_order(spark, skewed):
    score_expr = "CASE id % 6 WHEN 0 THEN 0D WHEN 1 THEN 1D WHEN 2 THEN 0.5D ELSE pmod(hash(id), 1001) / 1000 END"
    base_exprs = [
        "'run' AS run_id",
        "string(id % 5 = 0) AS model",
        "int(id % 7 = 0) AS actual_label",
    ]
    scores_df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        *base_exprs, f"{score_expr} AS risk_probability"
    )
    assert (
        ranking._assign_score_bands(scores_df)
        .filter("NOT level AND risk_probability IN (0, 0.5, 1)")
        .isEmpty()
    )

    points_df = scores_df.groupBy("model", "risk_probability").agg(
        F.sum("actual_label").alias("positives")
    )
    descending_window = Window.partitionBy("model").orderBy(F.desc("risk_probability"))
    expected_df = points_df.withColumn(
        "flagged_positives", F.sum("positives").over(descending_window)
    )
    assert_same_rows(
        ranking.score_curve(scores_df).select(*expected_df.columns).collect(),
        expected_df.collect(),
    )


def test_occurrence_numbering_splits_skewed_obligation_across_partitions(skewed):
    labelled_df = skewed.selectExpr(
        "key AS numero_de_obligacion", "2026 AS anio", "3 AS mes", "0 AS label"
    )
    numbered_df = number_occurrences(labelled_df, predictors=()).filter(
        "stem = 'hot|2026|3'"
    )
    assert sorted(row.occurrence for row in numbered_df.collect()) == list(
        range(1, NUM_ROWS // 3 + 1)
    )
    assert max_partition_size(numbered_df) < NUM_ROWS / 6


def test_group_aggregates_match_standard_window_and_keep_skewed_key_distributed(skewed):
    non_null_key_df = skewed.filter("key IS NOT NULL")
    result_df = skew.with_group_aggregates(
        non_null_key_df, ["key"], total=F.sum("value")
    )
    expected_df = non_null_key_df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert (
        max_partition_size(result_df.filter("key = 'hot' AND total > 0")) < NUM_ROWS / 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(900).selectExpr(
        "CASE WHEN id < 2 THEN 'hot' WHEN id > 2 THEN string(id) END AS key", "id"
    )
    with session_setting(spark, BROADCAST_BYTES.key, 0):
        joined_df = skew.join_lookup(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_rebalances_only_when_partitions_are_skewed(skewed):
    assert skew.rebalance_if_skewed(skewed) is skewed
    rebalanced_df = skew.rebalance_if_skewed(skewed.coalesce(1))
    assert (
        rebalanced_df.count() == NUM_ROWS
        and max_partition_size(rebalanced_df) < NUM_ROWS / 6
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    df = spark.range(50)
    lookup_df = spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS texts")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for threshold_bytes, is_broadcast in ((20_000, True), (5_000, False)):
            with session_setting(spark, BROADCAST_BYTES.key, threshold_bytes):
                assert (
                    "BroadcastHashJoin"
                    in get_executed_plan(skew.join_lookup(df, lookup_df, ["id"]))
                ) is is_broadcast
