"""Tests for joining scores back to their zone records. All loan numbers, salts and keys are synthetic."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from duebook.cluster.session import clone_session
from duebook.cluster.workspace import create_small_dataframe
from duebook.operators.target import labelled_rows
from duebook.operators.tracing import join_scores_to_records
from duebook.queries.scores import segment_model_quality
from duebook.schema import MISSING_CATEGORY, SCORE_SCHEMA
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    trusted_row,
    trusted_table,
)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_score_join_shuffles_zone_rows_once_without_sha2_digest(spark, small_dir):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_nodes = (
        get_executed_plan(segment_model_quality(session, small_dir))
        .partition("SortMergeJoin")[2]
        .splitlines()
    )
    shuffle_inputs = [
        child
        for node, child in itertools.pairwise(plan_nodes)
        if "Exchange hashpartitioning" in node
    ]
    scores_input, records_input, row_number_input = shuffle_inputs
    assert "packed_key" in scores_input and "occurrence" in records_input
    assert "sha2" not in records_input + row_number_input


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_score_join_handles_null_duplicate_and_near_match_keys(spark, settings):
    session = clone_session(spark, settings)
    duplicate_rows = [trusted_row(sexo="M")] * 5
    zone_df = trusted_table(
        session,
        trusted_row(sexo="F"),
        *duplicate_rows,
        trusted_row(numero_de_obligacion=None),
    )
    runs = [
        ("run", 2026, 3, "s"),
        ("same salt", 2026, 3, "s"),
        ("no salt", 2026, 3, None),
        ("earlier", 2026, 2, "s"),
    ]
    first_key = sha256_hex("1|2026|3|1|s")
    expected = [
        *[("run", first_key, "F")] * 2,
        ("run", sha256_hex("1|2026|3|6|s"), "M"),
        ("run", sha256_hex("|2026|3|1|s"), MISSING_CATEGORY),
        ("same salt", first_key, "F"),
        ("no salt", sha256_hex("1|2026|3|2"), "M"),
        *[(run_id, first_key, None) for run_id in ("earlier", "unknown", None)],
        *[
            ("run", key, None)
            for key in (
                sha256_hex("1|2026|3|7|s"),
                first_key[:-4] + "0000",
                first_key.upper(),
                "",
                None,
            )
        ],
    ]
    scores_df = create_small_dataframe(
        session,
        [(run_id, "model", key, 0, 0.0, 0.1) for run_id, key, _ in expected],
        SCORE_SCHEMA,
    )
    runs_df = create_small_dataframe(
        session, runs, "run_id string, anio int, mes int, key_salt string"
    )
    joined_df = join_scores_to_records(
        scores_df, runs_df, labelled_rows(zone_df), ["sexo"], "left"
    )
    assert_same_rows(
        joined_df.select("run_id", "record_key", "sexo").collect(), expected
    )
