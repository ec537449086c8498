"""Generate small test tables in which nearly every row is an edge case. All data is synthetic and deliberately dirty.

A third of the rows share one obligation number or one debtor, and each table is split across several files.
"""

from __future__ import annotations

import datetime
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook import schema
from tests.helpers import HEADER

INTEGERS = ["0", "29", "30", " 31 ", "+60", "-3", "29.9", "999", "999.0", "181"]
INTEGERS += ["0007", "1,020", "2147483648", "\u0663", "5\n"]
AMOUNTS = ["0", "-0.0", "250", " 1,250.75 ", "1.250,75", ".5", "5.", "1.2E+03", "-45"]
AMOUNTS += ["1e999", "NaN", "1d", "0x10", "\t7"]
DATES = [
    *[
        "2026-04-30",
        "2026-05-01",
        "2024-02-29",
        "2027-02-28",
        "1990-05-31",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
    *[
        "04/03/2026",
        "30/04/2026",
        "04/30/2026",
        "03/03/2020",
        "31/04/2026",
        "13/13/2026",
        "00/01/2026",
        "1/2/2026",
    ],
    *[
        "2026-02-30",
        "0000-01-01",
        "01/01/0000",
        "2026-4-3",
        "2026-04-30 00:00:00",
        " 2025-01-31 ",
        "46142",
        "123456",
    ],
]
CODES = [
    "A",
    "A",
    "A",
    "B",
    "a",
    " B ",
    "01",
    "1",
    "\u00e9",
    "e\u0301",
    "A\u00a0",
    "\uff5e",
    "\U0001f600",
]
CODES += ["it's", "\\N"]
CODES += ["__MISSING__", "__unknown", "__THIS__", "${x}"]
CODES += ['say "so"', "two\nlines", "a\rb", "x\r\ny", "ATRASO", "r8", "a,b"]
NAMES = [
    "PERSONA UNO",
    'EL "ALIAS"',
    "TAB\tINSIDE",
    "LINE\nBREAK",
    "BACK\\SLASH\\",
    '\\"',
    '"',
    "#1",
]
NAMES += ["X" * 20_000, '"a' * 9_000]
NUMBERS = ["7"] * 20 + [f"{number:04}" for number in range(40)] + [" 7", "07", "7|2026"]
DEBTORS = ["FUND"] * 8 + [f"D{number}" for number in range(16)]
TRUSTED_PERIODS = [(2026, 3)] * 6 + [(2026, 2), (2026, 1), (2025, 12)] * 3
TRUSTED_PERIODS += [(2026, 4), (2025, 10), (2026, 13), (None, 3), (2026, None)]
RAW_PERIODS = [("2026", "4")] * 9 + [
    ("2026.0", " 04"),
    ("2026", "3"),
    ("2026", "3"),
    ("2025", "12"),
    ("2024", "2"),
]
RAW_PERIODS += [
    ("2026", "13"),
    (None, "4"),
    ("anio", "mes"),
    ("1899", "1"),
    ("-5", "0"),
]
BLANKS = [None, None, "", "  "]
RUNS = [
    ("007", 2026, 3, "pepper"),
    ("run/b=\u00f1%", 2026, 3, "20260430"),
    ("", 2026, 2, "a|b"),
]
RUNS += [("no_scores", 2026, 1, "x")]


def _generate_raw_row(rng: random.Random) -> dict:
    value_pools = {
        **dict.fromkeys(schema.RAW_COLUMNS, CODES),
        **dict.fromkeys(schema.INTEGER_COLUMNS, INTEGERS),
        **dict.fromkeys(schema.AMOUNT_COLUMNS, AMOUNTS),
        **dict.fromkeys(schema.DATE_COLUMNS, DATES),
        "nombre_completo": NAMES,
        "identificacion6": DEBTORS,
    }
    fill_rate = rng.choice([0.05, 0.3, 0.9])
    row = {
        name: rng.choice(pool if rng.random() < fill_rate else BLANKS)
        for name, pool in value_pools.items()
    }
    row["anio"], row["mes"] = rng.choice(RAW_PERIODS)
    return row | {"numero_de_obligacion": rng.choice(NUMBERS + BLANKS)}


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    rows = [_generate_raw_row(rng) for _ in range(240)]
    return (
        rows
        + [rows[0]] * 40
        + rng.sample(rows, 20)
        + [dict.fromkeys(schema.RAW_COLUMNS, blank) for blank in BLANKS]
    )


def _generate_trusted_rows(rng: random.Random) -> list[dict]:
    dates = [
        datetime.date(2020, 1, 31),
        datetime.date(2026, 3, 31),
        datetime.date(2026, 4, 1),
        datetime.date.min,
        None,
    ]
    values_by_type = {
        "string": [*CODES, "", None],
        "date": dates,
        "int": [
            0,
            0,
            0,
            0,
            0,
            -1,
            1,
            29,
            30,
            31,
            60,
            61,
            90,
            91,
            180,
            181,
            999,
            999,
            1000,
            2**31 - 1,
            None,
        ],
        "bigint": [-4, 0, 17, 18, 100, 101, None],
        "double": [0.0, -0.0, -12.5, 0.01, 100.0, 100.0, 2500.75, 1e9, None],
    }
    rows = []
    for _ in range(400):
        row = {
            field.name: rng.choice(values_by_type[field.dataType.simpleString()])
            for field in schema.TRUSTED_SCHEMA[:32]
        }
        row["anio"], row["mes"] = rng.choice(TRUSTED_PERIODS)
        row |= {
            "numero_de_obligacion": rng.choice([*NUMBERS, "", None, None]),
            "identificacion6": rng.choice([*DEBTORS, "", None]),
            "moneda": "USD",
            "destino": f"D{rng.randrange(150)}",
            "valor_mora_total": rng.choice([0.0, 0.0, 0.0, 0.0, -1.0, 0.01, None]),
            "fecha_corte": rng.choice(dates[:2]),
            "credito_cerrado": rng.random() < 0.2,
            "edad_cliente": rng.choice(values_by_type["bigint"]),
            "antiguedad_credito_meses": None,
            "meses_hasta_vencimiento": rng.choice(values_by_type["bigint"]),
            "ratio_utilizacion": rng.choice([rng.random(), None]),
            "ratio_cuota_saldo": rng.choice([0.1, None]),
        }
        rows.append(row)
    return rows + [rows[1]] * 60 + rng.sample(rows, 30)


def _format_tsv_field(rng: random.Random, value: str | None) -> str:
    text = (value or "").replace("\n", " ")
    needs_quotes = '"' in text or "\t" in text
    return (
        '"' + text.replace('"', '""') + '"'
        if rng.random() < (0.9 if needs_quotes else 0.05)
        else text
    )


def _generate_line_rows(rng: random.Random) -> list[dict]:
    columns = list(schema.RAW_COLUMNS)
    headers = [
        HEADER,
        HEADER,
        f"\ufeff{HEADER}\r",
        HEADER,
        HEADER.upper(),
        f"{HEADER}\textra",
        f"{HEADER}\r\r",
    ]
    headers += [
        "",
        None,
        "\t".join(columns[:-1]),
        "\t".join([columns[1], columns[0], *columns[2:]]),
    ]
    rows = []
    for file_id, header in enumerate(headers):
        num_lines = 70 if file_id < 3 else 3
        lines = [
            "\t".join(
                _format_tsv_field(rng, value)
                for value in _generate_raw_row(rng).values()
            )
            for _ in range(num_lines)
        ]
        lines += [
            lines[0],
            f"{lines[1]}\r",
            f"{lines[2]}\t",
            lines[0][:40],
            f'"x"{lines[1]}',
        ]
        lines += ["", "\r", " ", HEADER, "\t" * 31]
        for line_no, line in enumerate([header, *(lines if file_id != 3 else [])], 1):
            if line is not None:
                landed_at = datetime.datetime(2026, 5, 9 if file_id < 2 else 2)
                rows.append(
                    {
                        "file_id": 10**10 + file_id,
                        "line_no": line_no,
                        "landed_at": landed_at,
                        "line": line,
                    }
                )
    return rows


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    cells = [
        "46142.75",
        " 46142 ",
        "4.6142E+04",
        "-1.5",
        "-693593",
        "-693593.5",
        "2958465.9",
        "2958466",
    ]
    cells += ["1e400", "0", "nan"]
    cells += [
        "2026-04-30T08:00:00",
        "2026-02-30T00:00",
        " 2026-04-30",
        "1,000",
        "",
        None,
        *DATES,
        *NAMES[:8],
        "a\rb",
    ]
    malformed_header = [
        "fecha_de_nacimiento",
        "Fecha_De_Vencimiento",
        None,
        "fecha_de_nacimiento",
    ]
    headers = [list(schema.RAW_COLUMNS), malformed_header, None, []]
    rows = []
    for workbook_id, header in enumerate(headers):
        data_rows = [
            rng.choices(cells, k=rng.choice([0, 1, 4, 32, 33]))
            for _ in range(60 if workbook_id == 0 else 15)
        ]
        numbered_rows = enumerate([header, *data_rows], 1)
        rows += [
            {"workbook_id": workbook_id, "row_no": i, "cells": row}
            for i, row in numbered_rows
            if row is not None
        ]
    return rows


def _generate_score_rows(rng: random.Random) -> list[dict]:
    rows = []
    for run_id, anio, mes, salt in [*RUNS[:3], ("unknown_run", 2026, 3, "pepper")]:
        raw_keys = [
            f"{number}|{anio}|{mes}|{n}|{salt}"
            for number in [*dict.fromkeys(NUMBERS), ""]
            for n in (1, 2, 3)
        ]
        labels_by_model = {
            schema.LOGISTIC_REGRESSION: [0, 1],
            schema.RANDOM_FOREST: [0, 0, 1],
            "all_risky": [1],
            "all_healthy": [0],
        }
        for model, labels in labels_by_model.items():
            for raw_key in rng.sample(raw_keys, 100 if model in schema.MODELS else 7):
                tied_score = rng.choice(
                    [0.0, 0.07, 0.29, 0.5, 0.5, 0.5, 0.5, 0.57, 0.58, 0.99, 1.0]
                )
                rows.append(
                    {
                        "run_id": run_id,
                        "model": model,
                        "record_key": hashlib.sha256(raw_key.encode()).hexdigest(),
                        "actual_label": rng.choice(labels),
                        "prediction": rng.choice([0.0, 1.0]),
                        "risk_probability": (
                            rng.choice([tied_score, rng.random()])
                            if model == schema.LOGISTIC_REGRESSION
                            else tied_score
                        ),
                        "valor_saldo_total": rng.choice(
                            [None, 0.0, -5.0, 120.5, 3000.0]
                        ),
                    }
                )
    return rows


def write_all_tables(output_dir: Path, empty: bool = False, seed: int = 1) -> None:
    """Write all test tables to ``output_dir``. If ``empty`` is set, write only their schemas, with no rows."""
    rng = random.Random(seed)
    catalog = [
        {"column_name": name, "code": code}
        for name in schema.CODE_COLUMNS[1:]
        for code in CODES[:-3]
    ]
    tables = {
        "obligations_raw": pa.Table.from_pylist(
            _generate_raw_rows(rng), to_arrow_schema(schema.RAW_SCHEMA)
        ),
        "obligations_trusted": pa.Table.from_pylist(
            _generate_trusted_rows(rng), to_arrow_schema(schema.TRUSTED_SCHEMA)
        ),
        "extract_lines": pa.Table.from_pylist(
            _generate_line_rows(rng), to_arrow_schema(schema.LINE_SCHEMA)
        ),
        "sheet_rows": pa.Table.from_pylist(
            _generate_sheet_rows(rng), to_arrow_schema(schema.SHEET_SCHEMA)
        ),
        "model_scores": pa.Table.from_pylist(
            _generate_score_rows(rng), to_arrow_schema(schema.SCORE_WITH_BALANCE_SCHEMA)
        ),
        "model_runs": pa.table(
            list(zip(*RUNS, strict=True)), ["run_id", "anio", "mes", "key_salt"]
        ),
        "code_catalog": pa.Table.from_pylist(
            [*catalog, {"column_name": "no_such_column", "code": "r8"}]
        ),
    }
    for name, table in tables.items():
        location = output_dir / f"{name}.parquet"
        location.mkdir()
        row_indices = [] if empty else rng.sample(range(table.num_rows), table.num_rows)
        for part in range(3):
            pq.write_table(
                table.take(pa.array(row_indices[part::3], pa.int64())),
                location / f"part-{part}.parquet",
            )
