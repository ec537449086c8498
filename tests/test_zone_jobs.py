"""Tests for the on-disk output of trusted zone jobs, including interrupted runs and reruns."""

from __future__ import annotations

import dataclasses
from pathlib import Path

import pytest

from duebook.cluster.workspace import get_shared_dir, create_small_dataframe
from duebook.plans import clean, maintain, monthly
from duebook.plans.validate import validate_zone
from duebook.queries.inputs import RAW
from duebook.schema import PERSONAL_COLUMNS, TRUSTED_COLUMNS
from duebook.settings import Experiment, ModelSettings
from duebook.sources import zones
from duebook.sources.deliveries import HeaderMismatchError, read_delivery
from duebook.sources.score_zone import publish_scores, read_score_table
from tests.helpers import (
    HEADER,
    SimulatedCrashError,
    assert_same_rows,
    read_data_files,
    line_table,
    raw_line,
    raw_row,
    raw_table,
    read_report,
    score_table,
    stop,
    write_table,
    trusted_row,
    trusted_table,
)


@pytest.fixture
def zone(spark, tmp_path):
    rows = [
        trusted_row(mes=2, estado="B"),
        trusted_row(),
        trusted_row(),
        trusted_row(numero_de_obligacion="2"),
    ]
    trusted_df = trusted_table(
        spark, *[row | {"valor_saldo_total": 10.0} for row in rows]
    )
    zones.write_zone(trusted_df.coalesce(1), str(tmp_path / "zone"))
    return tmp_path / "zone"


def read_balances(spark, zone) -> list:
    return (
        zones.read_zone(spark, str(zone))
        .select("mes", "numero_de_obligacion", "valor_saldo_total")
        .collect()
    )


def test_build_overwrites_zone_and_keeps_rows_with_null_period(spark, zone, tmp_path):
    delivery_path = write_table(
        raw_table(spark, raw_row(), raw_row(anio="soon")), tmp_path / "delivery"
    )
    trusted_df = clean.build_trusted_zone(spark, delivery_path, str(zone))
    assert tuple(trusted_df.columns) == TRUSTED_COLUMNS
    assert_same_rows(trusted_df.select("anio", "mes").collect(), [(2026, 4), (None, 4)])
    assert [directory.name for directory in (zone / "anio=2026").iterdir()] == ["mes=4"]


@pytest.mark.usefixtures("as_if_huge")
def test_large_delivery_compacts_only_late_arriving_rows(spark, tmp_path):
    delivery_path = str(tmp_path / "delivery")
    raw_df = raw_table(spark, *[raw_row(mes=month) for month in "34" * 10])
    for _ in range(6):
        raw_df.coalesce(1).write.mode("append").parquet(delivery_path)
    clean.build_trusted_zone(spark, delivery_path, str(tmp_path / "zone"))
    assert [
        len(read_data_files(tmp_path / f"zone/anio=2026/mes={month}"))
        for month in (3, 4)
    ] == [1, 6]


def test_each_row_passes_or_is_quarantined_with_raw_values(spark, tmp_path):
    rows = [
        raw_row(sexo="F"),
        raw_row(numero_de_obligacion="2", sexo="f", valor_cuota=" N/D "),
    ]
    delivery_path = write_table(raw_table(spark, *rows), tmp_path / "delivery")
    catalog_path = write_table(
        create_small_dataframe(
            spark, [("sexo", "F")], "column_name string, code string"
        ),
        tmp_path / "catalog",
    )
    for _ in range(2):
        clean.quarantine_delivery(
            spark, delivery_path, catalog_path, str(tmp_path / "out")
        )

    (passed,) = spark.read.parquet(str(tmp_path / "out/verdict=passed")).collect()
    (quarantined,) = spark.read.parquet(
        str(tmp_path / "out/verdict=quarantined")
    ).collect()
    assert (passed.sexo, passed.raw) == ("F", None)
    assert (quarantined.reasons, quarantined.raw.valor_cuota) == (
        "unparsable,unknown_code",
        " N/D ",
    )


def test_reloading_month_overwrites_only_its_partition(spark, zone, tmp_path):
    files_before = read_data_files(zone)
    for attempt, balance in enumerate(["1", "5"]):
        raw_df = raw_table(
            spark,
            raw_row(valor_saldo_total=balance),
            raw_row(mes="3"),
            raw_row(mes=None),
        )
        maintain.load_period(
            spark,
            write_table(raw_df, tmp_path / f"delivery{attempt}"),
            str(zone),
            str(tmp_path / "late"),
        )

    assert read_data_files(zone).items() > files_before.items()
    assert [
        tuple(row) for row in read_balances(spark, zone) if row.mes not in (2, 3)
    ] == [(4, "1", 5.0)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "late")).select("mes").collect(),
        [(3,), (None,)],
    )

    late_only_path = write_table(
        raw_table(spark, raw_row(mes="3")), tmp_path / "only-late"
    )
    maintain.load_period(spark, late_only_path, str(zone), str(tmp_path / "late"))
    assert len(read_balances(spark, zone)) == 4


@pytest.fixture
def correction_files(spark, tmp_path):
    lines_by_file = {
        1: [
            HEADER,
            raw_line(mes="3", valor_saldo_total="1"),
            raw_line(mes="3"),
            raw_line(mes="13"),
            "cut",
        ],
        2: [
            HEADER,
            raw_line(mes="3", valor_saldo_total="2"),
            raw_line(mes="1", valor_saldo_total="3"),
        ],
        3: [raw_line(mes="2", valor_saldo_total="4")],
    }
    return write_table(
        line_table(spark, lines_by_file, landed_on={1: 20, 2: 10}), tmp_path / "lines"
    )


CORRECTED_BALANCES = [(1, "1", 3.0), (2, "1", 10.0), (3, "1", None), (3, "2", 10.0)]


def test_upsert_applies_latest_correction_and_is_idempotent(
    spark, zone, correction_files, tmp_path
):
    february_files = read_data_files(zone / "anio=2026/mes=2")
    quarantine_dir = tmp_path / "quarantine"
    for _ in range(2):
        maintain.upsert_corrections(
            spark, correction_files, str(zone), str(quarantine_dir)
        )
        assert_same_rows(read_balances(spark, zone), CORRECTED_BALANCES)

    assert tuple(zones.read_zone(spark, str(zone)).columns) == TRUSTED_COLUMNS
    assert read_data_files(zone / "anio=2026/mes=2") == february_files
    assert not read_data_files(zone / "_rewrites")
    quarantined = {
        directory.name: spark.read.parquet(str(directory)).collect()
        for directory in quarantine_dir.iterdir()
    }
    assert [row.reason for row in quarantined["rejected"]] == ["invalid_period"]
    assert [row.reason for row in quarantined["malformed"]] == ["too_few_fields"]
    assert [row.file_id for row in quarantined["refused_files"]] == [3]


@pytest.mark.parametrize(
    ("step", "call"),
    [("touch", 0), ("move_data_files", 0), ("move_data_files", 1), ("touch", 1)],
)
def test_interrupted_upsert_recovers_without_loss_or_duplicates(
    spark, zone, correction_files, tmp_path, step, call
):
    side_effects = iter([*[getattr(zones, step)] * call, stop])
    balances_before = read_balances(spark, zone)
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(SimulatedCrashError):
        patcher.setattr(
            zones, step, lambda *args, **kwargs: next(side_effects)(*args, **kwargs)
        )
        maintain.upsert_corrections(
            spark, correction_files, str(zone), str(tmp_path / "quarantine")
        )

    if (step, call) == ("touch", 0):
        assert_same_rows(read_balances(spark, zone), balances_before)
    else:
        with pytest.raises(zones.IncompleteRewriteError):
            read_balances(spark, zone)
    maintain.upsert_corrections(
        spark, correction_files, str(zone), str(tmp_path / "quarantine")
    )
    assert_same_rows(read_balances(spark, zone), CORRECTED_BALANCES)


def test_upsert_skips_files_without_matching_keys_and_leaves_no_personal_data(
    spark, correction_files, tmp_path
):
    zone = tmp_path / "a zone"
    zones.write_zone(
        trusted_table(spark, trusted_row(numero_de_obligacion="9")), str(zone)
    )
    unaffected_files = read_data_files(zone)
    work_dirs_before = set(Path(get_shared_dir(spark)).iterdir())
    trusted_table(spark, trusted_row()).write.mode("append").partitionBy(
        "anio", "mes"
    ).parquet(str(zone))
    maintain.upsert_corrections(
        spark, correction_files, str(zone), str(tmp_path / "quarantine")
    )

    assert read_data_files(zone).items() > unaffected_files.items()
    assert_same_rows(
        read_balances(spark, zone), [(1, "1", 3.0), (3, "1", None), (3, "9", None)]
    )
    for directory in set(Path(get_shared_dir(spark)).iterdir()) - work_dirs_before:
        assert set(spark.read.parquet(f"{directory}/rows").columns).isdisjoint(
            PERSONAL_COLUMNS
        )


def test_preview_report_is_not_truncated(spark, zone, tmp_path):
    lines_df = line_table(
        spark, {1: [HEADER, *[raw_line(anio=str(year)) for year in range(1900, 2050)]]}
    )
    maintain.preview_corrections(
        spark,
        write_table(lines_df, tmp_path / "lines"),
        str(zone),
        str(tmp_path / "preview"),
    )
    assert [int(row["anio"]) for row in read_report(tmp_path / "preview")] == list(
        range(1900, 2050)
    )


def test_upsert_rejects_unpartitioned_table_without_modifying_it(
    spark, correction_files, tmp_path
):
    unpartitioned_path = write_table(
        trusted_table(spark, trusted_row()), tmp_path / "flat"
    )
    files_before = read_data_files(unpartitioned_path)
    with pytest.raises(zones.ZoneLayoutError, match="not stored in folders"):
        maintain.upsert_corrections(
            spark, correction_files, unpartitioned_path, str(tmp_path / "quarantine")
        )
    assert read_data_files(unpartitioned_path) == files_before


def test_validation_writes_nine_ordered_reports(spark, zone, tmp_path):
    for _ in range(2):
        validate_zone(spark, str(zone), str(tmp_path / "reports"))
    assert len(read_data_files(tmp_path / "reports")) == 9
    assert [
        row["registros"]
        for row in read_report(tmp_path / "reports/active_estado_subestado")
    ] == ["3", "1"]


def test_republishing_run_leaves_other_runs_unchanged(spark, tmp_path):
    for run_id in ("007", "008"):
        publish_scores(score_table(spark, [(1, 0.9), (0, 0.2)], run_id), str(tmp_path))
    other_run_files = read_data_files(tmp_path / "run_id=007")
    publish_scores(score_table(spark, [(1, 0.7)], "008"), str(tmp_path))

    scores_df = read_score_table(spark, str(tmp_path))
    assert read_data_files(tmp_path / "run_id=007") == other_run_files
    assert dict(scores_df.groupBy("run_id").count().collect()) == {"007": 2, "008": 1}
    assert "valor_saldo_total" not in spark.read.parquet(str(tmp_path)).columns


def test_zone_check_reports_all_errors(spark):
    invalid_df = trusted_table(spark, trusted_row()).withColumnRenamed(
        "edad_cliente", "label"
    )
    with pytest.raises(
        monthly.ZoneCheckError,
        match="has 1 rows .* 2 and lacks .* edad_cliente and holds a label",
    ):
        monthly.check_zone(invalid_df, delivered_rows=2)


def test_snapshot_fails_when_reader_drops_a_row(spark, tmp_path, monkeypatch):
    (tmp_path / "delivery.tsv").write_text("\n".join([HEADER, *[raw_line()] * 3]))
    delivery = read_delivery(spark, str(tmp_path / "delivery.tsv"))
    monkeypatch.setattr(
        monthly,
        "read_delivery",
        lambda *_: dataclasses.replace(delivery, rows=delivery.rows.limit(2)),
    )
    with pytest.raises(
        monthly.ZoneCheckError, match="has 2 rows where the delivery has 3"
    ):
        monthly.prepare_snapshot(
            spark, delivery.location, monthly.Layout(str(tmp_path / "base"))
        )


def test_header_mismatch_fails_snapshot_before_any_write(spark, tmp_path):
    (tmp_path / "delivery.tsv").write_text(raw_line())
    with pytest.raises(HeaderMismatchError):
        monthly.prepare_snapshot(
            spark,
            str(tmp_path / "delivery.tsv"),
            monthly.Layout(str(tmp_path / "base")),
        )
    assert not (tmp_path / "base").exists()


def test_month_is_marked_complete_only_if_latest_attempt_succeeded(
    spark, awkward_dir, tmp_path, monkeypatch
):
    layout = monthly.Layout(str(tmp_path))
    experiment = Experiment("may", models=ModelSettings(2, 2, 2))

    def run_with_crash_at(stage: str) -> None:
        with monkeypatch.context() as patcher, pytest.raises(SimulatedCrashError):
            patcher.setattr(monthly, stage, stop)
            monthly.run_month(spark, RAW.location(awkward_dir), layout, experiment)

    run_with_crash_at("store_cleaned")
    assert {directory.name for directory in tmp_path.iterdir()} == {"raw", "analytics"}
    raw_files = read_data_files(layout.raw)

    completion_rows = monthly.run_month(
        spark, RAW.location(awkward_dir), layout, experiment
    ).collect()
    assert read_data_files(layout.raw) == raw_files
    assert (
        len(completion_rows) == len(read_report(layout.completion_record("may"))) == 2
    )
    for row in completion_rows:
        assert row.raw_rows == row.trusted_rows == RAW.read(spark, awkward_dir).count()
        assert row.score_rows == row.test_rows == row.model_rows - row.train_rows

    run_with_crash_at("write_profile")
    assert read_report(layout.completion_record("may")) == []
