"""Tests that compare query output on small synthetic inputs with hand-calculated results."""

from __future__ import annotations

import datetime
import hashlib
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from duebook import schema
from duebook.cluster.workspace import to_struct_type
from duebook.queries import inputs
from duebook.queries.index import discover_queries
from duebook.schema import (
    RANDOM_FOREST,
    LOGISTIC_REGRESSION,
    MISSING_CATEGORY,
    RAW_COLUMNS,
)
from tests.helpers import HEADER, assert_same_rows, raw_row, trusted_row

TABLES = {
    "zone": (inputs.TRUSTED, schema.TRUSTED_SCHEMA),
    "raw": (inputs.RAW, schema.RAW_SCHEMA),
    "lines": (inputs.LINES, schema.LINE_SCHEMA),
    "sheets": (inputs.SHEETS, schema.SHEET_SCHEMA),
    "scores": (inputs.SCORES, schema.SCORE_WITH_BALANCE_SCHEMA),
    "runs": (inputs.RUNS, "run_id string, anio int, mes int, key_salt string"),
    "catalog": (inputs.CATALOG, "column_name string, code string"),
}
MARCH_END = datetime.date(2026, 3, 31)
CLOSED = {"credito_cerrado": True}


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the selected ``columns`` of rows matching ``where``."""

    def assert_query_result(
        query_name: str,
        expected: list[tuple],
        where: str = "true",
        columns: str = "*",
        **tables,
    ) -> None:
        for table_alias, rows in tables.items():
            table, table_schema = TABLES[table_alias][0], to_struct_type(
                TABLES[table_alias][1]
            )
            records = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(table_schema.names, row, strict=True))
                )
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(table_schema)),
                table.location(str(tmp_path)),
            )
        result_df = discover_queries()[query_name](spark, str(tmp_path))
        assert_same_rows(
            result_df.where(where).select(*columns.split()).collect(), expected
        )

    return assert_query_result


def loan_row(
    number="1", days=0, saldo=None, mora=None, debtor=None, **overrides
) -> dict:
    amounts = {"valor_saldo_total": saldo, "valor_mora_total": mora}
    return trusted_row(
        numero_de_obligacion=number,
        numero_dias_mora=days,
        identificacion6=debtor,
        **amounts,
        **overrides,
    )


def key(number: str, salt: str = "20260430", occurrence: int = 1) -> str:
    return hashlib.sha256(f"{number}|2026|3|{occurrence}|{salt}".encode()).hexdigest()


def obligation_numbers_in_split(split: str):
    """Generate obligation numbers whose first March record is assigned to ``split``."""
    return (
        str(n)
        for n in itertools.count()
        if (int(key(str(n))[:8], 16) % 10_000 < 3000) == (split == "test")
    )


def score(
    record_key: str, label: int, probability: float, saldo=None, model: str = "m"
) -> tuple:
    return "r", model, record_key, label, float(probability > 0.5), probability, saldo


def file_lines(file_id: int, *lines: str) -> list[tuple]:
    return [
        (file_id, line_no, datetime.datetime(2026, 5, 1), line)
        for line_no, line in enumerate(lines, 1)
    ]


def test_inspect_workbooks(expect):
    column_names = list(RAW_COLUMNS)
    sheets = [
        (1, 1, column_names),
        (1, 2, ["x"] * 40),
        (2, 1, [*column_names[:2], "other"]),
        (3, 2, []),
    ]
    expected = [
        (1, 32, True, None, 0, 1, 40),
        (2, 3, False, 3, 30, 0, 3),
        (3, 0, False, 1, 32, 1, 0),
    ]
    expect("inspect_workbooks", expected, sheets=sheets)


def test_header_check(expect):
    lines = file_lines(1, f"\ufeff{HEADER}\r", "a", "", "\r", " ") + file_lines(
        2, f"{HEADER}\tmore"
    )
    lines += file_lines(3, HEADER.replace("anio\tmes", "mes\tanio"), "a") + file_lines(
        4, HEADER.upper()
    )
    expected = [
        (1, 32, True, None, 0, 2),
        (2, 33, False, 33, 0, 0),
        (3, 32, False, 1, 0, 1),
        (4, 32, False, 1, 32, 0),
    ]
    expect("header_check", expected, lines=lines)


RAW_SEX_ROWS = [
    raw_row(sexo=value) for value in (None, "", "  ", "\t", "F", "F", "f", " F")
]


def test_profile_nulls(expect):
    expected = [("anio", 0, 0.0), ("sexo", 3, 0.375), ("moneda", 8, 1.0)]
    expect(
        "profile_nulls",
        expected,
        "column_name IN ('anio', 'sexo', 'moneda')",
        raw=RAW_SEX_ROWS,
    )


def test_profile_cardinality(expect):
    expect(
        "profile_cardinality",
        [("sexo", 6), ("moneda", 0)],
        "column_name IN ('sexo', 'moneda')",
        raw=RAW_SEX_ROWS,
    )


def test_profile_duplicates(expect):
    rows_differing_by_pii = [
        raw_row(nombre_completo="A"),
        raw_row(numero_de_obligacion="2"),
    ]
    expect(
        "profile_duplicates",
        [(11, 2, 3)],
        raw=[*RAW_SEX_ROWS, *rows_differing_by_pii, raw_row(moneda="F")],
    )


def test_unknown_codes(expect):
    catalog = [("sexo", "F"), ("sexo", "F"), ("moneda", "f")]
    expect(
        "unknown_codes",
        [("sexo", "\t", 2), ("sexo", "f", 2)],
        raw=RAW_SEX_ROWS * 2,
        catalog=catalog,
    )


def test_unparsable_values(expect):
    values = [
        (" 3.9", "1,2.5", "31/12/2026"),
        ("1,0", "1E+3", "1/2/2026"),
        ("2147483648", "NaN", "2026-02-30"),
    ]
    raw = [
        raw_row(mes=month, valor_cuota=instalment, fecha_de_nacimiento=birth_date)
        for month, instalment, birth_date in [*values, (" ", None, "12/31/2026")]
    ]
    expected = [("mes", "integer", 1, 1, 2), ("valor_cuota", "amount", 1, 2, 1)]
    expected += [("fecha_de_nacimiento", "date", 0, 2, 2)]
    expect("unparsable_values", expected, "unparsable_rows > 0", raw=raw)


def test_correction_impact(expect):
    def build_line(number: str, days: str, saldo: str) -> str:
        row = raw_row(
            mes="3",
            numero_de_obligacion=number,
            numero_dias_mora=days,
            valor_saldo_total=saldo,
        )
        return "\t".join(value or "" for value in row.values())

    lines = file_lines(
        1,
        HEADER,
        build_line("1", "0", "1"),
        build_line("1", "45", "7"),
        build_line("3", "999", "2"),
    )
    expected = [
        (2026, 3, "healthy", "risk", 1, 5.0, 7.0),
        (2026, 3, "absent", "special_999", 1, 0.0, 2.0),
    ]
    expect(
        "correction_impact",
        expected,
        lines=lines,
        zone=[loan_row("1", 0, 5), loan_row("1", 0, 4), loan_row("2", 0, 9)],
    )


def test_active_status(expect):
    zone = [
        loan_row(saldo=10, mora=1),
        loan_row(saldo=-4),
        loan_row(),
        loan_row(**CLOSED),
    ]
    expect(
        "active_status",
        [(False, 3, 6.0, 1.0, 0.75), (True, 1, None, None, 0.25)],
        zone=zone,
    )


def test_active_distributions(expect):
    zone = [
        *[loan_row(days=days) for days in (100, 9, None, 30, 30)],
        loan_row(days=9, **CLOSED),
    ]
    expected = [("30", 2, 1), (None, 1, 2), ("9", 1, 3), ("100", 1, 4)]
    expect(
        "active_distributions",
        expected,
        "column_name = 'numero_dias_mora'",
        "value count sort_order",
        zone=zone,
    )


def test_rating_delinquency(expect):
    zone = [
        loan_row(days=days, mora=1, calificacion="R1")
        for days in (-9, 0, 10, 20, 999, None)
    ]
    zone += [
        loan_row(days=None, calificacion=""),
        loan_row(days=5, calificacion="R1", **CLOSED),
    ]
    expect(
        "rating_delinquency",
        [("R1", 6, 204.0, 10, 999, 6.0), ("", 1, None, None, None, None)],
        zone=zone,
    )


def test_quality_checks(expect):
    early = datetime.date(2020, 1, 1)
    late = datetime.date(2020, 1, 2)
    dated_loans = [
        loan_row(
            fecha_de_otorgamiento=late,
            fecha_de_vencimiento=maturity_date,
            fecha_de_cancelacion=closure_date,
        )
        for maturity_date, closure_date in ((early, late), (early, early), (late, None))
    ]
    zone = [*dated_loans, *[loan_row(edad_cliente=age) for age in (17, 18, 100, 101)]]
    zone += [
        loan_row(days=999, saldo=-1, mora=0, valor_limite=-1, **CLOSED),
        loan_row(saldo=-2, valor_cuota=-1),
    ]
    expect("quality_checks", [(9, 1, 2, 0, 1, 2, 1, 2, 1)], zone=zone)


def test_closed_flag_consistency(expect):
    zone = [
        loan_row(saldo=-1, mora=0, fecha_de_cancelacion=MARCH_END, **CLOSED),
        loan_row(saldo=0, **CLOSED),
    ]
    zone += [
        loan_row(mora=2, estado="", fecha_de_cancelacion=datetime.date(2026, 4, 1))
    ]
    expect(
        "closed_flag_consistency",
        [(True, None, None, 2, 1, 0, 0), (False, "", None, 1, 0, 1, 1)],
        zone=zone,
    )


def test_special_code_profile(expect):
    zone = [
        loan_row(days=999, saldo=2, fecha_inicio_mora_k=datetime.date(2026, 3, day))
        for day in (1, 21)
    ]
    zone += [
        *[loan_row(days=days, saldo=50) for days in (1, 2, 3, 4, None)],
        loan_row(days=999),
        loan_row(days=999, **CLOSED),
    ]
    expect(
        "special_code_profile", [(None, None, 8, 3, 0.375, 4.0, 10, 2, 4)], zone=zone
    )


def test_duplicate_obligations(expect):
    zone = [
        *[loan_row("1")] * 3,
        loan_row("01"),
        loan_row("01", sexo=""),
        loan_row("2"),
        loan_row(""),
        loan_row(None),
        loan_row("1", mes=None),
    ]
    expect(
        "duplicate_obligations",
        [(2026, 3, 8, 2, 3, 2, 3, 1), (2026, None, 1, 0, 1, 0, 0, 0)],
        zone=zone,
    )


def test_ratio_divisor_checks(expect):
    balance_limit_pairs = [(None, None), (None, 0), (None, 5), (0, -1), (3, 5), (-3, 5)]
    expected = [
        ("ratio_utilizacion", None, 1, 1, 1, 1, 2),
        ("ratio_cuota_saldo", None, 3, 1, 1, 1, 0),
    ]
    expect(
        "ratio_divisor_checks",
        expected,
        zone=[
            loan_row(saldo=saldo, valor_limite=limit)
            for saldo, limit in balance_limit_pairs
        ],
    )


ELIGIBLE_LOANS = [
    loan_row(days=None, saldo=1),
    loan_row(days=29, saldo=2),
    loan_row(days=30, saldo=4, sexo="F"),
    loan_row(saldo=8, mora=1),
]
EXCLUDED_LOANS = [
    loan_row(days=999, saldo=16, mora=5),
    loan_row(days=90, saldo=32, **CLOSED),
]


def test_target_rule_comparison(expect):
    expected = [
        *[
            ("experimental", "healthy", 2, 0.4, 3.0, None, 0),
            ("experimental", "risk", 2, 0.4, 12.0, 1.0, 0),
        ],
        *[
            ("any_arrears", "healthy", 1, 0.2, 1.0, None, 0),
            ("any_arrears", "risk", 3, 0.6, 14.0, 1.0, 1),
        ],
        *[
            ("days_30", "healthy", 3, 0.6, 11.0, 1.0, 1),
            ("days_30", "risk", 1, 0.2, 4.0, None, 0),
        ],
        *[
            (rule, "special_999", 1, 0.2, 16.0, 5.0, 0)
            for rule in ("experimental", "any_arrears", "days_30")
        ],
    ]
    expect("target_rule_comparison", expected, zone=ELIGIBLE_LOANS + EXCLUDED_LOANS)


def test_target_signal_overlap(expect):
    zone = [
        *ELIGIBLE_LOANS,
        *EXCLUDED_LOANS,
        loan_row(days=5, sub_estado="juicio", calificacion="R4"),
    ]
    expected = [
        (False, False, False, 1, 0, 1.0, None, 0.2),
        (True, False, False, 3, 2, 14.0, 1.0, 0.6),
    ]
    expect(
        "target_signal_overlap",
        [*expected, (True, True, True, 1, 0, None, None, 0.2)],
        zone=zone,
    )


def test_label_distribution(expect):
    expected = [("experiment", 0, 3, 0.6), ("experiment", 1, 2, 0.4)]
    expect(
        "label_distribution",
        expected,
        zone=[*ELIGIBLE_LOANS, *EXCLUDED_LOANS, ELIGIBLE_LOANS[0]],
    )


def test_label_rate_by_code(expect):
    expected = [
        ("sexo", MISSING_CATEGORY, False, 3, 1, 1 / 3),
        ("sexo", "F", False, 1, 1, 1.0),
    ]
    expected += [("estado", MISSING_CATEGORY, True, 4, 2, 0.5)]
    expect(
        "label_rate_by_code",
        expected,
        "column_name IN ('sexo', 'estado')",
        zone=ELIGIBLE_LOANS + EXCLUDED_LOANS,
    )


def test_predictor_screen(expect):
    zone = [
        loan_row(sexo=sex, valor_cuota=instalment)
        for sex, instalment in (("", 0.0), ("F", -0.0), ("F", None), (None, None))
    ]
    expected = [
        ("sexo", "categorical", 1, 2, 2, False),
        ("valor_cuota", "numeric", 2, 1, 2, True),
    ]
    expect("predictor_screen", expected, "null_rows < 4", zone=zone + EXCLUDED_LOANS)


def test_category_drift(expect):
    zone = [loan_row(sexo=sex) for sex in ("F", "F", "M", None)]
    raw = [raw_row(sexo=sex) for sex in (" F ", "f", "f", None)]
    raw += [raw_row(sexo="X", numero_dias_mora="999")]
    expect(
        "category_drift",
        [("sexo", 1, 2, 1, 0.5)],
        "share_shift > 0",
        zone=zone,
        raw=raw,
    )


def test_split_overlap(expect):
    (train_number,), test_numbers = itertools.islice(
        obligation_numbers_in_split("train"), 1
    ), obligation_numbers_in_split("test")
    zone = [
        loan_row(train_number, debtor="A"),
        *[
            loan_row(next(test_numbers), debtor=debtor)
            for debtor in ("A", "B", "B", None)
        ],
    ]
    expect(
        "split_overlap",
        [("obligation", 0, 4, 0, 0.0), ("debtor", 0, 4, 1, 0.25)],
        zone=zone,
    )


def test_category_index(expect):
    zone = [
        loan_row(number, sexo=sex)
        for number, sex in zip(
            obligation_numbers_in_split("train"), ["m", "m", "a", "Z"], strict=False
        )
    ]
    zone += [
        loan_row(number, sexo=sex)
        for number, sex in zip(
            obligation_numbers_in_split("test"), ["a", "a", "", None], strict=False
        )
    ]
    expected = [
        ("m", 0, 2, 0),
        ("Z", 1, 1, 0),
        ("a", 2, 1, 2),
        ("", 3, 0, 1),
        (MISSING_CATEGORY, 3, 0, 1),
    ]
    expect(
        "category_index",
        [("sexo", *row) for row in expected],
        "column_name = 'sexo'",
        zone=zone,
    )


def test_scale_numerics(expect):
    # The lower median is 2, and the imputed training values 2, 2, 2, 6 have a sample standard deviation of 2.
    numbers = [
        *itertools.islice(obligation_numbers_in_split("train"), 4),
        *itertools.islice(obligation_numbers_in_split("test"), 2),
    ]
    zone = [
        loan_row(n, saldo=5, valor_cuota=instalment)
        for n, instalment in zip(numbers, [2, 6, None, None, -100, None], strict=True)
    ]
    expected = [
        (key(n), scaled_instalment, 0.0)
        for n, scaled_instalment in zip(
            numbers, [1.0, 3.0, 1.0, 1.0, -50.0, 1.0], strict=True
        )
    ]
    expect(
        "scale_numerics",
        expected,
        columns="record_key valor_cuota valor_saldo_total",
        zone=zone,
    )


def test_confusion_matrix(expect):
    scores = [
        score("a", 1, 0.9),
        score("b", 1, 0.8),
        score("c", 0, 0.1),
        ("r", "m", "d", 0, 1.0, 0.1, None),
    ]
    expect(
        "confusion_matrix",
        [("r", "m", 1, 1, 2), ("r", "m", 0, 0, 1), ("r", "m", 0, 1, 1)],
        scores=scores,
    )


TWO_MODEL_SCORES = [
    *[score("a", 1, 0.75, 10, RANDOM_FOREST), score("b", 0, 0.625, 3, RANDOM_FOREST)],
    *[
        score("a", 1, 0.25, 10, LOGISTIC_REGRESSION),
        score("b", 0, 0.25, 3, LOGISTIC_REGRESSION),
        score("c", 0, 0.125, 1, LOGISTIC_REGRESSION),
    ],
]


def test_model_ranking(expect):
    expected = [
        ("r", RANDOM_FOREST, 1, 1.0, 0.0, 0.0, 0.0),
        ("r", LOGISTIC_REGRESSION, 2, 0.75, -0.25, 10.0, -3.0),
    ]
    expect("model_ranking", expected, scores=TWO_MODEL_SCORES)


def test_model_agreement(expect):
    expected = [
        ("r", "fn", "tp", 1, 0.5),
        ("r", "tn", "fp", 1, 0.375),
        ("r", "tn", "unscored", 1, None),
    ]
    expect("model_agreement", expected, scores=[*TWO_MODEL_SCORES, score("z", 1, 0.9)])


def test_score_deciles(expect):
    # Of 12 ranks, 1-2 fall in decile 1 and 7-8 in decile 6. The record key breaks ties among the 11 equal scores.
    scores = [
        score("z", 1, 0.9, 5),
        *[
            score(record_key, int(record_key in "afk"), 0.5, 1)
            for record_key in "kjihgfedcba"
        ],
    ]
    expected = [(1, 2, 2, 1.0, 0.5, 0.7, 6.0, 0.5), (6, 2, 1, 0.5, 0.5, 0.5, 2.0, 0.75)]
    expected += [(10, 1, 1, 1.0, 0.5, 0.5, 1.0, 1.0)]
    expected += [
        (decile, 1, 0, 0.0, 0.5, 0.5, 1.0, 0.5 if decile < 6 else 0.75)
        for decile in (2, 3, 4, 5, 7, 8, 9)
    ]
    expect("score_deciles", [("r", "m", *row) for row in expected], scores=scores)


TRACING_TABLES = {
    "runs": [("r", 2026, 3, "s"), ("idle", 2026, 2, "t")],
    "zone": [
        *[
            loan_row("1", 0, 100),
            loan_row("1", 45, 200, sexo="F"),
            loan_row("1", 0, 7, mes=2),
        ],
        *[loan_row("2", 0, 0), loan_row("3", 0, 900)],
    ],
    "scores": [
        *[
            score(key("1", "s"), 0, 1.0, 5),
            score(key("1", "s", 2), 1, 0.75),
            score(key("2", "s"), 0, 0.9),
        ],
        *[score(key("3", "s"), 0, 0.5), score(key("3", "another salt"), 1, 0.9)],
    ],
}


def test_collections_worklist(expect):
    expected = [
        (1, key("1", "s", 2), 0.75, 200.0, 150.0),
        (2, key("1", "s"), 1.0, 100.0, 100.0),
    ]
    expect(
        "collections_worklist",
        [("r", "m", MISSING_CATEGORY, *row) for row in expected],
        **TRACING_TABLES,
    )


def test_segment_model_quality(expect):
    expected = [
        (MISSING_CATEGORY, 1, 2, 0, 0, 0.0, 0.0),
        ("F", 0, 0, 0, 1, 1.0, 1.0),
        (None, 0, 0, 0, 1, 1.0, 1.0),
    ]
    expect(
        "segment_model_quality",
        [("r", "m", "sexo", *row) for row in expected],
        "column_name = 'sexo'",
        **TRACING_TABLES,
    )


def test_delivery_reconciliation(expect):
    zone = [
        loan_row("1", 0, 5),
        loan_row("1", 0, 8, **CLOSED),
        loan_row("2", 0, 3),
        loan_row("3", **CLOSED),
    ]
    zone += [loan_row("4", mes=2), loan_row("")]
    raw = [
        raw_row(numero_de_obligacion=number, valor_saldo_total="6")
        for number in (" 1", "1", "4")
    ]
    raw += [raw_row(numero_de_obligacion="2", fecha_de_cancelacion="30/04/2026")]
    raw += [raw_row(numero_de_obligacion="3", mes="3")]
    expected = [("active", "active", 1, 8.0, 6.0), ("active", "closed", 1, 3.0, 0.0)]
    expected += [("closed", "absent", 1, 0.0, 0.0), ("absent", "active", 1, 0.0, 6.0)]
    expect("delivery_reconciliation", expected, zone=zone, raw=raw)


def test_portfolio_segments(expect):
    zone = [
        loan_row(days=45, saldo=3, tipo_de_obligacion="P", destino="x"),
        loan_row(tipo_de_obligacion="P"),
        *EXCLUDED_LOANS,
    ]
    rollup_totals = (2, 1, 0.5, 3.0, 3.0)
    expected = [
        (0, None, None, None, *rollup_totals),
        (1, "P", None, None, *rollup_totals),
        (2, "P", MISSING_CATEGORY, None, *rollup_totals),
    ]
    expected += [
        (3, "P", MISSING_CATEGORY, "x", 1, 1, 1.0, 3.0, 3.0),
        (3, "P", MISSING_CATEGORY, MISSING_CATEGORY, 1, 0, 0.0, 0.0, 0.0),
    ]
    expect("portfolio_segments", [(MARCH_END, *row) for row in expected], zone=zone)


def test_vintage_risk(expect):
    zone = [
        *ELIGIBLE_LOANS[:3],
        *EXCLUDED_LOANS,
        loan_row(days=45, saldo=5, fecha_de_otorgamiento=datetime.date(2024, 12, 31)),
    ]
    expected = [
        (MARCH_END, None, 3, 1, 1 / 3, 7.0, 4.0, 2 / 3),
        (MARCH_END, 2024, 1, 1, 1.0, 5.0, 5.0, 2.0),
    ]
    expect("vintage_risk", expected, zone=zone)


def test_delinquency_trend(expect):
    zone = [
        loan_row(saldo=4, anio=2025, mes=12),
        loan_row(saldo=5, mes=1),
        loan_row(days=30, mes=1),
        loan_row(saldo=6),
        loan_row(mes=13),
    ]
    expected = [
        (2025, 12, "000", 1, 1.0, 4.0, None, None),
        (2026, 1, "000", 1, 0.5, 5.0, 1.0, 4.0),
    ]
    expected += [
        (2026, 1, "001_030", 1, 0.5, None, None, None),
        (2026, 3, "000", 1, 1.0, 6.0, None, None),
    ]
    expect("delinquency_trend", expected, zone=zone)


# Five obligations that are healthy in February. In March, one each is delinquent, healthy, closed, coded 999 and absent.
TWO_MONTH_LOANS = [
    *[loan_row(number, 0, int(number), mes=2) for number in "123455"],
    *[
        loan_row("1", 0),
        loan_row("1", 45),
        loan_row("2", 0),
        loan_row("2", 90, **CLOSED),
        loan_row("3", **CLOSED),
        loan_row("4", 999),
    ],
    loan_row("6", mes=2, **CLOSED),
]


def test_bucket_migration(expect):
    balance_by_next_bucket = {
        "031_060": 1.0,
        "000": 2.0,
        "closed": 3.0,
        "999_especial": 4.0,
        "absent": 5.0,
    }
    expect(
        "bucket_migration",
        [
            (2026, 2, "000", next_bucket, 1, 0.2, saldo)
            for next_bucket, saldo in balance_by_next_bucket.items()
        ],
        zone=TWO_MONTH_LOANS,
    )


def test_forward_risk_rates(expect):
    expect(
        "forward_risk_rates",
        [(2026, 2, None, 1, 5, 3, 1, 1, 1, 1, 1 / 3, 1.0)],
        zone=TWO_MONTH_LOANS,
    )


def test_forward_risk_rate_is_null_when_later_month_is_incomplete(expect):
    zone = [
        loan_row("1"),
        loan_row("2"),
        loan_row("3"),
        loan_row("1", mes=4),
        loan_row("new", mes=5),
    ]
    expect(
        "forward_risk_rates",
        [(2026, 3, None, 1, 3, 1, 0, 0, 0, 2, None, 0.0)],
        zone=zone,
    )


def test_debtor_concentration(expect):
    zone = [
        loan_row("1", 0, 4, debtor="A"),
        loan_row("1", 0, 3, debtor="A"),
        loan_row("2", 999, 2, debtor="A"),
    ]
    zone += [loan_row("2", 0, 2, debtor="B"), loan_row("3", 0, -1, debtor="C")]
    zone += [loan_row("4", 0, 9, debtor=""), loan_row("", 0, 9, debtor="D")]
    expect(
        "debtor_concentration",
        [(MARCH_END, 2, 2, 8.0, 0.75, 1.0, 1.0, 0.625)],
        zone=zone,
    )


def test_preventive_watchlist(expect):
    # Obligation 1 is at risk because of a row with a null debtor. A holds 1 and 2; B holds 1, 2 and 3; C only 3 and 4.
    obligation_debtor_pairs = ["1A", "1B", "2A", "2A", "2B", "3B", "3C", "4C"]
    zone = [
        *[
            loan_row(number, debtor=debtor)
            for number, debtor in obligation_debtor_pairs
        ],
        loan_row("1", 45),
        loan_row("2", 0, 7),
    ]
    zone += [loan_row("5", debtor="A", mes=2), loan_row("6", 999, debtor="A")]
    expect(
        "preventive_watchlist",
        [(key("2"), 2026, 3, 2, 0.5, 7.0), (key("3"), 2026, 3, 1, 1 / 3, None)],
        zone=zone,
    )
