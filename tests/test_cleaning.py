"""Test that cleaning returns one typed row per input row, with ages, terms and ratios as of the cutoff date."""

from __future__ import annotations

from datetime import date

import pytest

from duebook.cluster.session import session_setting
from duebook.operators.cleaning import clean_delivery
from duebook.operators.corrections import clean_corrections
from duebook.operators.ingestion import classify_lines
from duebook.queries.inputs import RAW
from duebook.schema import TRUSTED_SCHEMA
from tests.helpers import (
    HEADER,
    assert_same_rows,
    line_table,
    raw_line,
    raw_row,
    raw_table,
)


def test_derives_columns_for_typical_loan(spark):
    loan = raw_row(
        sexo=" F ",
        fecha_de_nacimiento="1985-06-15",
        fecha_de_otorgamiento="31/10/2024",
        fecha_de_vencimiento="2027-02-28",
        valor_limite="2,000",
        valor_saldo_total="500",
        valor_cuota="50",
    )
    cleaned_df = clean_delivery(raw_table(spark, loan))
    assert cleaned_df.schema.simpleString() == TRUSTED_SCHEMA.simpleString()
    row = cleaned_df.first()
    assert (row.sexo, row.fecha_corte, row.credito_cerrado) == (
        "F",
        date(2026, 4, 30),
        False,
    )
    assert (
        row.edad_cliente,
        row.antiguedad_credito_meses,
        row.meses_hasta_vencimiento,
    ) == (40, 18, 10)
    assert (row.ratio_utilizacion, row.ratio_cuota_saldo) == (0.25, 0.1)


def test_obligation_is_closed_on_and_after_cancellation_date(spark):
    cancellation_dates = ["2026-04-29", "2026-04-30", "2026-05-01", "never", None]
    cleaned_df = clean_delivery(
        raw_table(
            spark, *[raw_row(fecha_de_cancelacion=day) for day in cancellation_dates]
        )
    )
    assert [row.credito_cerrado for row in cleaned_df.collect()] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_ratios_are_null_unless_denominator_is_positive(spark):
    rows = [
        raw_row(valor_limite=limit, valor_saldo_total="-10", valor_cuota="1")
        for limit in ("0", "-5", None, "5")
    ]
    ratios_df = clean_delivery(raw_table(spark, *rows)).select(
        "ratio_utilizacion", "ratio_cuota_saldo"
    )
    assert list(map(tuple, ratios_df.collect())) == [(None, None)] * 3 + [(-2.0, None)]


def test_months_to_maturity_depend_on_cutoff_and_can_be_negative(spark):
    raw_df = raw_table(spark, raw_row(fecha_de_vencimiento="2026-04-29"))
    cutoffs = [date(2026, 3, 29), date(2026, 4, 29), date(2026, 4, 30)]
    assert [
        clean_delivery(raw_df, cutoff).first().meses_hasta_vencimiento
        for cutoff in cutoffs
    ] == [1, 0, -1]


def test_session_settings_do_not_change_the_result(spark, awkward_dir):
    expected = clean_delivery(RAW.read(spark, awkward_dir)).collect()
    with (
        session_setting(spark, "spark.sql.ansi.enabled", "false"),
        session_setting(spark, "spark.sql.session.timeZone", "Pacific/Apia"),
    ):
        assert_same_rows(
            clean_delivery(RAW.read(spark, awkward_dir)).collect(), expected
        )


def test_blank_text_becomes_empty_string_unless_blank_as_null_is_set(spark):
    raw_df = raw_table(spark, raw_row(sexo="  "))
    assert [
        clean_delivery(raw_df, blank_as_null=enabled).first().sexo
        for enabled in (False, True)
    ] == ["", None]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="moneda, destino"):
        clean_delivery(raw_table(spark, raw_row()).drop("destino", "moneda"))


def test_correction_is_cleaned_as_of_its_own_period(spark):
    lines = [
        raw_line(anio="2024", mes="2"),
        raw_line(mes="13"),
        raw_line(numero_de_obligacion="  "),
    ]
    cleaned_df = clean_corrections(
        classify_lines(line_table(spark, {1: [HEADER, *lines]})).loaded
    )
    assert [
        (row.fecha_corte, row.reason) for row in cleaned_df.orderBy("line_no").collect()
    ] == [
        (date(2024, 2, 29), None),
        (None, "invalid_period"),
        (date(2026, 4, 30), "no_obligation_number"),
    ]
