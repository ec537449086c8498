"""Test that each subcommand dispatches to its job with the given paths and options."""

from __future__ import annotations

import shlex
from functools import partial

import pytest

from duebook import cli
from duebook.cluster.session import run_concurrently
from duebook.queries.index import discover_queries
from duebook.queries.inputs import CATALOG, LINES, RAW, SCORES, SHEETS, TRUSTED
from tests.helpers import read_data_files, read_report

FAST_TRAINING_ARGS = "--run-id r1 --lr-max-iter 2 --rf-trees 2 --rf-max-depth 2 --predictors sexo valor_cuota"

# Commands within a workflow depend on the outputs of earlier commands.
WORKFLOWS = {
    "intake": [
        "export-sheets --source {sheets} --output {out}/export --any-spelling",
        "load-workbooks --source {sheets} --base {out}/workbooks",
        "ingest-files --source {lines} --output {out}/ingested",
        "profile-delivery --source {raw} --reports {out}/profile --cutoff 2026-05-31",
        "quarantine-rows --source {raw} --catalog {catalog} --output {out}/judged",
        "prepare-snapshot --source {raw} --base {out}/snapshot",
    ],
    "zone": [
        "build-zone --source {raw} --zone {out}/zone",
        "load-period --source {raw} --zone {out}/zone --set-aside {out}/late",
        "preview-corrections --source {lines} --zone {out}/zone --reports {out}/preview",
        "apply-corrections --source {lines} --zone {out}/zone --quarantine {out}/unusable",
        "validate-zone --zone {out}/zone --reports {out}/validation --periods 2026-03 2026-04",
    ],
    "studies": [
        f"impute-medians --zone {{trusted}} --output {{out}}/imputed {FAST_TRAINING_ARGS}",
        f"store-features --zone {{trusted}} --output {{out}}/features {FAST_TRAINING_ARGS}",
        f"compare-settings --zone {{trusted}} --scores {{out}}/settings {FAST_TRAINING_ARGS}",
        f"backtest --zone {{trusted}} --scores {{out}}/backtest {FAST_TRAINING_ARGS}",
        f"explain-logistic --zone {{trusted}} --reports {{out}}/explained {FAST_TRAINING_ARGS}",
    ],
    "scoring": [
        f"train-models --zone {{trusted}} --reports {{out}}/training --models {{out}}/models --scores {{out}}/s {FAST_TRAINING_ARGS}"
        " --target days_30 --test-size 0.25",
        "worklist --zone {trusted} --scores {out}/s --output {out}/calls --run-id r1 --target days_30",
        "score-delivery --source {raw} --models {out}/models --scores {out}/delivered --run-id r1",
        "stream-scores --inbox {raw} --models {out}/models --output {out}/live --progress {out}/p1 --run-id r1",
        "report-metrics --source {out}/delivered --reports {out}/metrics",
    ],
    "streams": [
        "stream-load --inbox {raw} --zone {out}/streamed --progress {out}/p2",
        "stream-buckets --inbox {raw} --output {out}/buckets --progress {out}/p3",
        "stream-metrics --inbox {scores} --output {out}/monitor --progress {out}/p4",
        "stream-corrections --inbox {lines} --output {out}/latest",
        "publish --source {scores} --scores {out}/published",
    ],
    "month": [f"run-month --source {{raw}} --base {{out}}/month {FAST_TRAINING_ARGS}"],
    "outlook": [
        f"explain-scores --zone {{trusted}} --output {{out}}/reasons {FAST_TRAINING_ARGS}",
        f"forecast-risk --zone {{history}} --output {{out}}/forecast --current 2026-03 {FAST_TRAINING_ARGS}",
    ],
}


def test_workflows_cover_every_command():
    covered_commands = {
        command.split()[0] for commands in WORKFLOWS.values() for command in commands
    }
    assert covered_commands | {"run-query"} == {
        job.__name__.replace("_", "-") for job, _ in cli.COMMANDS
    }


def test_workflows_write_to_given_paths_and_omit_pii_from_summaries(
    spark, awkward_dir, sample_dir, tmp_path
):
    tables = {
        "sheets": SHEETS,
        "lines": LINES,
        "raw": RAW,
        "trusted": TRUSTED,
        "catalog": CATALOG,
        "scores": SCORES,
    }
    locations = {name: table.location(awkward_dir) for name, table in tables.items()}
    locations["history"] = TRUSTED.location(sample_dir)

    def run_workflow(commands) -> None:
        session = spark.newSession()
        for command in commands:
            argv = shlex.split(command.format(out=tmp_path, **locations))
            args = cli.build_parser().parse_args(argv)
            summary_df = args.job(session, args)
            assert summary_df is None or "PERSONA UNO" not in str(
                summary_df.collect()
            ), command
            assert all(
                read_data_files(arg) for arg in argv if arg.startswith(str(tmp_path))
            ), command

    run_concurrently(
        spark, *[partial(run_workflow, commands) for commands in WORKFLOWS.values()]
    )

    assert {"metric": "cut_off_date", "value": "2026-05-31"} in read_report(
        tmp_path / "profile/summary"
    )
    assert not spark.read.parquet(str(tmp_path / "calls")).isEmpty()
    split_summary = {
        row["metric"]: row["value"]
        for row in read_report(tmp_path / "training/r1/split_summary")
    }
    assert (split_summary["rf_trees"], split_summary["test_size"]) == ("2", "0.25")
    assert split_summary["target_rule"].startswith("numero_dias_mora >= 30;")


def test_run_query_writes_result_and_prints_row_count(
    spark, small_dir, tmp_path, capsys
):
    cli.main(
        ["run-query", "active_status", "--tables", small_dir, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert "stored_rows" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["model_frame", "preventive_watchlist"])
def test_run_query_uses_secret_salt_for_record_keys(
    spark, small_dir, tmp_path, monkeypatch, name
):
    # Dummy salt for testing only.
    monkeypatch.setenv(cli.SALT_VARIABLE, "pepper")
    cli.main(["run-query", name, "--tables", small_dir, "--output", str(tmp_path)])
    secret_salt_keys, default_keys = (
        {row.record_key for row in df.collect()}
        for df in (
            spark.read.parquet(str(tmp_path)),
            discover_queries()[name](spark, small_dir),
        )
    )
    assert len(secret_salt_keys) == len(
        default_keys
    ) > 0 and secret_salt_keys.isdisjoint(default_keys)


def test_salt_is_read_from_environment(monkeypatch, caplog):
    monkeypatch.delenv(cli.SALT_VARIABLE, raising=False)
    cli.key_salt()
    assert cli.SALT_VARIABLE in caplog.text
    # Dummy salt for testing only.
    monkeypatch.setenv(cli.SALT_VARIABLE, "pepper")
    assert cli.key_salt() == "pepper"


@pytest.mark.parametrize(
    "words", [["--help"], ["run-query", "--help"], ["run-month", "--help"]]
)
def test_help_does_not_require_spark_session(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(words)
    assert "usage: duebook" in capsys.readouterr().out
