"""Tests that raw text parses to the expected value or null without raising. All malformed input is synthetic."""

from __future__ import annotations

import calendar
import csv
import io
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.cluster.workspace import create_small_dataframe
from duebook.functions import parsing, tsv
from duebook.functions.periods import full_months_between
from duebook.functions.sql_text import sql_name, sql_text

# Keep max_examples low: each example is a whole DataFrame and triggers a Spark job.
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_rule(spark, rule, values, data_type="string") -> list:
    df = create_small_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(1)
    return [
        result for _, result in sorted(df.selectExpr("place", rule("value")).collect())
    ]


def assert_cases(spark, rule, cases: dict) -> None:
    assert dict(zip(cases, apply_rule(spark, rule, cases), strict=True)) == cases


def test_parse_integer_truncates_decimals_and_enforces_int32_range(spark):
    valid = {
        "0": 0,
        "+60": 60,
        "-3": -3,
        "0007": 7,
        "29.9": 29,
        "-0.5": 0,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "2147483648",
        "1,020",
        "1e3",
        ".5",
        "N/D",
        "",
        "5\n",
        "\t5",
        "\u0663",
        None,
    ]
    assert_cases(spark, parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_amount_strips_commas_and_requires_finite_values(spark):
    valid = {
        "1,250.75": 1250.75,
        "1.250,75": 1.25075,
        ".5": 0.5,
        "5.": 5.0,
        "1.2E+03": 1200.0,
        "-45": -45.0,
    }
    invalid = ["1e999", "NaN", "Infinity", "1d", "0x10", "1 000", ".", "-", "", None]
    assert_cases(spark, parsing.parse_amount, valid | dict.fromkeys(invalid))


def test_parse_date_prefers_day_first_and_falls_back_to_month_first(spark):
    valid = {
        "2026-04-30": date(2026, 4, 30),
        "04/03/2026": date(2026, 3, 4),
        "04/30/2026": date(2026, 4, 30),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = [
        "29/02/2026",
        "2026-4-3",
        "1/2/2026",
        "2026-04-30 00:00:00",
        "0000-01-01",
        "46142",
        "",
        None,
    ]
    assert_cases(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_date_matches_strptime_for_slash_dates(spark):
    def parse_with_strptime(text):
        for date_format in ("%d/%m/%Y", "%m/%d/%Y"):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
        return None

    date_strings = [
        f"{first:02}/{middle:02}/{year}"
        for first in range(33)
        for middle in range(33)
        for year in (1900, 2024)
    ]
    assert_cases(
        spark,
        parsing.parse_date,
        {text: parse_with_strptime(text) for text in date_strings},
    )


def test_date_format_classification(spark):
    expected = {
        "2026-04-30": "iso",
        "04/03/2026": "ambiguous",
        "03/03/2026": "day_first",
        "30/04/2026": "day_first",
    }
    expected |= {
        "04/30/2026": "month_first",
        "46142": "serial",
        "123456": "invalid",
        "31/04/2026": "invalid",
    }
    assert_cases(spark, parsing.date_form, expected | {"": "missing", None: "missing"})


def test_normalise_sheet_date_converts_to_iso_and_preserves_other_values(spark):
    converted = dict.fromkeys(
        ["46142", "46142.75", " 4.6142E+04 ", "2026-04-30T08:00:00"], "2026-04-30"
    )
    converted |= {
        "-1.5": "1899-12-28",
        "-693593": "0001-01-01",
        "2958465.9": "9999-12-31",
    }
    unchanged = [
        "2958466",
        "-693593.5",
        "1e400",
        "nan",
        "1,000",
        "30/04/2026",
        "2026-02-30T00:00",
        "",
        None,
    ]
    assert_cases(
        spark,
        parsing.normalise_sheet_date,
        converted | {cell: cell for cell in unchanged},
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_cases(
        spark,
        parsing.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\u00a0": False, "0": False},
    )


def test_full_months_between_matches_floored_months_between_at_month_ends(spark):
    dates = [
        date(year, month, day)
        for year, month in [(2023, 2), (2024, 2), (2025, 12), (2026, 4), (2026, 5)]
        for day in (1, *range(27, calendar.monthrange(year, month)[1] + 1))
    ]
    pairs_df = create_small_dataframe(
        spark,
        [(end, start) for end in dates for start in dates],
        "later date, earlier date",
    )
    assert pairs_df.filter(
        f"{full_months_between('later', 'earlier')} != floor(months_between(later, earlier))"
    ).isEmpty()


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a\u00f1 "\t\\\r\n', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_tsv_records_round_trip(spark, records):
    def parse_fields(line):
        return f"transform({tsv.split_fields(line)}, field -> {tsv.unquote_field('field')})"

    lines = apply_rule(spark, tsv.join_fields, records, "array<string>")
    assert [
        next(csv.reader(io.StringIO(line, newline=""), delimiter="\t"))
        for line in lines
    ] == records
    assert apply_rule(spark, parse_fields, lines) == [
        [value or None for value in record] for record in records
    ]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert_cases(
        spark,
        tsv.split_fields,
        dict.fromkeys(['a"b\tc', '"open\tc', '"a"b\tc', ' "a"\tc', '"']),
    )


def test_split_fields_preserves_very_large_quoted_field(spark):
    field = '"' + 'x""' * 200_000 + '"'
    assert apply_rule(spark, tsv.split_fields, [f"{field}\tend"]) == [[field, "end"]]


def test_escaping_literals_and_identifiers_prevents_sql_injection(spark):
    values = [
        "it's",
        "\\",
        "${spark.app.name}",
        "__THIS__",
        "a\nb",
        "\U0001f600",
        "",
        "' OR '1",
    ]
    assert list(spark.range(1).selectExpr(*map(sql_text, values)).first()) == values
    assert (
        spark.range(1)
        .toDF("odd `name`.x")
        .selectExpr(sql_name("odd `name`.x"))
        .first()[0]
        == 0
    )
