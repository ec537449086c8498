"""Tests that streaming queries recover from checkpoints and replay micro-batches idempotently."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from duebook.functions.periods import Period
from duebook.operators.classifiers import with_risk_predictions
from duebook.operators.cleaning import clean_delivery
from duebook.plans.train import fit_run
from duebook.queries.inputs import RAW, TRUSTED
from duebook.schema import RANDOM_FOREST, PERSONAL_COLUMNS, TRUSTED_COLUMNS
from duebook.settings import Experiment, ModelSettings
from duebook.sources.zones import ZoneLayoutError, read_zone, replace_period, write_zone
from duebook.streaming import corrections, loads, monitors
from duebook.streaming.arrivals import read_file_stream
from tests.helpers import (
    HEADER,
    assert_same_rows,
    read_data_files,
    line_table,
    raw_line,
    raw_row,
    raw_table,
    score_table,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that streams rows, simulates a crash between the batch write and its commit, and restarts the query."""

    def ingest_and_replay(df, start_query) -> None:
        input_dir = str(tmp_path / "inbox")
        df.coalesce(1).write.mode("append").parquet(input_dir)
        start_query(read_file_stream(spark, input_dir, df.schema)).awaitTermination()
        last_commit = max(tmp_path.glob("progress/commits/[0-9]*"))
        for commit_file in (
            last_commit,
            last_commit.with_name(f".{last_commit.name}.crc"),
        ):
            commit_file.unlink(missing_ok=True)
        restarted_query = start_query(read_file_stream(spark, input_dir, df.schema))
        restarted_query.awaitTermination()
        assert restarted_query.lastProgress.batchId == int(last_commit.name)

    return ingest_and_replay


def test_trusted_load_writes_each_row_exactly_once(spark, arrive, output, progress):
    start_query = partial(loads.start_trusted_load, zone=output, progress=progress)
    arrive(raw_table(spark, raw_row(), raw_row()), start_query)
    arrive(raw_table(spark, raw_row(), raw_row(mes="1")), start_query)
    zone_df = read_zone(spark, output)
    assert tuple(zone_df.columns) == TRUSTED_COLUMNS
    assert sorted(row.mes for row in zone_df.collect()) == [1, 4, 4, 4]


def test_rejects_mixing_streaming_and_batch_writes_in_one_zone(
    spark, arrive, output, progress, tmp_path
):
    raw_df = raw_table(spark, raw_row())
    batch_zone_dir = str(tmp_path / "built")
    arrive(raw_df, partial(loads.start_trusted_load, zone=output, progress=progress))
    with pytest.raises(ZoneLayoutError, match="A stream writes"):
        replace_period(clean_delivery(raw_df), output, Period(2026, 4))

    write_zone(clean_delivery(raw_df), batch_zone_dir)
    with pytest.raises(ZoneLayoutError, match="a stream would hide"):
        arrive(
            raw_df,
            partial(loads.start_trusted_load, zone=batch_zone_dir, progress=progress),
        )


def test_bucket_monitor_publishes_after_each_batch(spark, arrive, output, progress):
    start_query = partial(
        monitors.start_bucket_monitor, output=output, progress=progress
    )
    for days_past_due, expected in (
        (["0"], {"000": 1}),
        (["0", "45"], {"000": 2, "031_060": 1}),
    ):
        arrive(
            raw_table(
                spark, *[raw_row(numero_dias_mora=value) for value in days_past_due]
            ),
            start_query,
        )
        assert (
            dict(
                spark.read.parquet(output)
                .select("bucket_dias_mora", "registros")
                .collect()
            )
            == expected
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_score_monitor_publishes_metrics_after_each_batch(
    spark, arrive, output, progress
):
    start_query = partial(
        monitors.start_score_monitor, output=output, progress=progress
    )
    for score, expected in ((0.9, (1, 0, 1.0, 0.0)), (0.1, (1, 1, 0.5, 10.0))):
        arrive(score_table(spark, [(1, score)]), start_query)
        (row,) = spark.read.parquet(output).collect()
        assert (row.tp, row.fn, row.recall_positive, row.fn_saldo_expuesto) == expected


def test_late_arriving_correction_is_counted_without_overwriting_newer_version(
    spark, arrive, tmp_path
):
    files = {
        1: [
            HEADER,
            raw_line(numero_dias_mora="10"),
            raw_line(numero_de_obligacion="2", numero_dias_mora="5"),
        ],
        2: [
            HEADER,
            raw_line(numero_dias_mora="20"),
            raw_line(numero_de_obligacion="3"),
        ],
        3: [HEADER.upper(), raw_line(numero_dias_mora="30")],
    }
    lines_df = line_table(spark, files, landed_on={1: 1, 2: 2, 3: 3})
    start_query = partial(corrections.start_latest_corrections, output=str(tmp_path))
    arrive(lines_df.filter("line_no = 1 OR file_id = 2"), start_query)
    arrive(lines_df.filter("line_no > 1 AND file_id != 2"), start_query)

    latest_df = corrections.read_latest_corrections(spark, str(tmp_path)).select(
        "versions", "file_id", "numero_dias_mora"
    )
    assert_same_rows(latest_df.collect(), [(2, 2, 20), (1, 1, 5), (1, 2, None)])


def test_single_row_upsert_rewrites_only_its_bucket_and_recovers_from_crash(
    spark, output, tmp_path
):
    initial_lines = [
        raw_line(numero_de_obligacion=str(number), valor_saldo_total="1")
        for number in range(300)
    ]
    corrections.upsert_batch(
        line_table(spark, {1: [HEADER, *initial_lines]}), 0, output
    )
    files_before = read_data_files(f"{output}/latest")

    update_df = line_table(spark, {2: [HEADER, raw_line(valor_saldo_total="500")]})
    corrections.upsert_batch(update_df, 1, output)
    (rewritten_file,) = files_before.keys() - read_data_files(f"{output}/latest").keys()
    # Simulate a crash during the directory swap, which leaves the bucket missing.
    Path(output, "latest", rewritten_file).parent.rename(tmp_path / "lost")
    corrections.upsert_batch(update_df, 1, output)

    counts_df = (
        spark.read.parquet(f"{output}/latest")
        .groupBy("versions", "valor_saldo_total")
        .count()
    )
    assert_same_rows(counts_df.collect(), [(1, 1.0, 299), (2, 500.0, 1)])
    assert len(files_before) == corrections.DEFAULT_BUCKETS


def test_streaming_scores_match_batch_scores(
    spark, awkward_dir, arrive, output, progress
):
    experiment = Experiment(models=ModelSettings(rf_trees=5, rf_max_depth=3))
    models = fit_run(
        TRUSTED.read(spark, awkward_dir), experiment, [RANDOM_FOREST]
    ).models
    raw_df = RAW.read(spark, awkward_dir)
    for predicate in ("sexo IS NULL", "sexo IS NOT NULL"):
        arrive(
            raw_df.filter(predicate),
            partial(
                loads.start_scoring, models=models, output=output, progress=progress
            ),
        )

    streamed_df = spark.read.parquet(output)
    batch_df = with_risk_predictions(
        clean_delivery(raw_df).filter("NOT credito_cerrado"), models
    )
    assert not set(streamed_df.columns) & set(PERSONAL_COLUMNS)
    assert_same_rows(
        streamed_df.select("mes", "risk_probability").collect(),
        batch_df["mes", "risk_probability"].collect(),
    )
