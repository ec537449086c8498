"""Helpers for building small DataFrames and comparing results. All people, IDs and amounts are synthetic."""

from __future__ import annotations

import csv
import datetime
import math
from pathlib import Path

import duckdb

from duebook.cluster.session import (
    BROADCAST_BYTES,
    SKEW_THRESHOLD_ROWS,
    GATHER_BYTES,
    LISTED_CODES,
)
from duebook.cluster.workspace import create_small_dataframe
from duebook.queries.inputs import TABLES
from duebook.schema import (
    LINE_SCHEMA,
    SCORE_WITH_BALANCE_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    TRUSTED_COLUMNS,
    TRUSTED_SCHEMA,
)

HEADER = "\t".join(RAW_COLUMNS)

# Force large-data query plans on small tables: disable broadcasts and split repeated keys across tasks.
LARGE_DATA_CONF = {
    BROADCAST_BYTES.key: 0,
    SKEW_THRESHOLD_ROWS.key: 3,
    GATHER_BYTES.key: 0,
    LISTED_CODES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def raw_row(**overrides) -> dict:
    """Build a raw row for April 2026, with unspecified columns set to null."""
    return (
        dict.fromkeys(RAW_COLUMNS)
        | {"anio": "2026", "mes": "4", "numero_de_obligacion": "1"}
        | overrides
    )


def trusted_row(**overrides) -> dict:
    """Build a March 2026 row for an active, non-delinquent loan, with unspecified columns set to null."""
    defaults = {
        "anio": 2026,
        "mes": 3,
        "numero_de_obligacion": "1",
        "numero_dias_mora": 0,
        "fecha_corte": datetime.date(2026, 3, 31),
        "credito_cerrado": False,
    }
    return dict.fromkeys(TRUSTED_COLUMNS) | defaults | overrides


def raw_line(**overrides) -> str:
    return "\t".join(value or "" for value in raw_row(**overrides).values())


def raw_table(spark, *rows):
    return create_small_dataframe(
        spark, [list(row.values()) for row in rows], RAW_SCHEMA
    )


def trusted_table(spark, *rows):
    return create_small_dataframe(
        spark, [list(row.values()) for row in rows], TRUSTED_SCHEMA
    )


def line_table(
    spark, files: dict[int, list[str]], landed_on: dict[int, int] | None = None
):
    """Build a DataFrame of the lines in ``files``; ``landed_on`` maps file IDs to their arrival day in May 2026."""
    rows = [
        (
            file_id,
            line_no,
            datetime.datetime(2026, 5, (landed_on or {}).get(file_id, 1)),
            line,
        )
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(spark, rows, LINE_SCHEMA)


def score_table(spark, labelled_scores, run_id="run", model="model"):
    """Build a scores DataFrame from (label, probability) pairs, each with a balance of 10."""
    rows = [
        (run_id, model, f"key-{i:06}", label, float(score > 0.5), float(score), 10.0)
        for i, (label, score) in enumerate(labelled_scores)
    ]
    return create_small_dataframe(spark, rows, SCORE_WITH_BALANCE_SCHEMA)


def write_table(df, path) -> str:
    df.write.parquet(str(path))
    return str(path)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            location = table.location(data_dir)
            files = f"{location}/*.parquet" if Path(location).is_dir() else location
            conn.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def _sort_key(row) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert (
            not differences
        ), f"{differences} differ between {actual_row} and {expected_row}"


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} are not {columns}"
    assert_same_rows(result_df.collect(), rows)


def read_report(report_dir) -> list[dict]:
    """Read a report's rows in file order. The report must be a single CSV file."""
    (csv_path,) = Path(report_dir).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def read_data_files(directory) -> dict[str, bytes]:
    """Return the contents of every non-hidden file under ``directory``, keyed by relative path."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrashError(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrashError
