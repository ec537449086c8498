"""Tests for intermediate storage, session configuration and concurrent actions."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from duebook.cluster.filesystem import is_parquet
from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import (
    materialise,
    get_shared_dir,
    temporary_table,
    temporary_tables,
)
from duebook.queries.inputs import RAW
from duebook.streaming.monitors import monitor_session
from tests.helpers import write_table


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_table_cleans_up_only_its_own_files(spark):
    materialised_df = materialise(spark.range(3), "lasting")
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with temporary_table(spark.range(5), "passing") as temp_df:
        assert temp_df.count() == 5
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before
    assert materialised_df.count() == 3


def test_temporary_tables_cleans_up_worker_thread_output_on_error(spark):
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    with pytest.raises(ZeroDivisionError), temporary_tables():
        run_concurrently(
            spark, partial(materialise, spark.range(3), "numbers"), lambda: 1 / 0
        )
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before


def test_read_preserves_session_conf_and_monitor_uses_isolated_session(
    spark, small_dir
):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    session.conf.set("spark.duebook.crowdedRows", "7")
    conf_before = session.conf.getAll
    RAW.read(session, small_dir)
    monitor_conf = monitor_session(session).conf
    assert session.conf.getAll == conf_before
    assert (
        monitor_conf.get("spark.duebook.crowdedRows"),
        monitor_conf.get("spark.sql.shuffle.partitions"),
    ) == ("7", "2")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_counts.append(spark.range(4).count()),
        )
    assert completed_counts == [4]


def test_is_parquet_detects_format_from_files_visible_to_spark(spark, tmp_path):
    table_path = write_table(spark.range(1), tmp_path / "table")
    (tmp_path / "table/_notes").mkdir()
    (tmp_path / "table/_notes/0").write_text("not data")
    (tmp_path / "text.parquet").write_text("only called Parquet")
    assert is_parquet(spark, table_path) and is_parquet(
        spark, f"{table_path}/*.parquet"
    )
    assert not is_parquet(spark, str(tmp_path / "text.parquet"))
