"""Parsers for integers, amounts and dates in raw text. Each function takes and returns a SQL expression.

Every parser returns null for invalid input, regardless of the session's ANSI mode.
Each cast is guarded by a regex: a bare cast would accept text such as ``1d``, ``NaN`` or
``2026-4``, and would incur the cost of an exception for every rejected value.
"""

from __future__ import annotations

import datetime

# ``\z`` rather than ``$``, which would also match before a trailing newline.
_INTEGER = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SLASH_DATE = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_INTEGER_SERIAL_DATE = r"\A[0-9]{1,5}\z"

# Day zero of spreadsheet serial dates.
_SERIAL_EPOCH = datetime.date(1899, 12, 30)


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only spaces. Tabs and non-breaking spaces are not blank."""
    return f"coalesce(trim({text}) = '', true)"


def finite_or_null(number: str) -> str:
    """Return ``number``, or null if it is infinite or NaN."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def parse_integer(text: str) -> str:
    """Parse an optionally signed 32-bit integer, truncating any fractional part."""
    return f"try_cast(IF({text} RLIKE r'{_INTEGER}', substring_index({text}, '.', 1), NULL) AS INT)"


def parse_decimal(text: str) -> str:
    """Parse a decimal number with optional sign and exponent as a finite double."""
    return finite_or_null(
        f"try_cast(IF({text} RLIKE r'{_DECIMAL}', {text}, NULL) AS DOUBLE)"
    )


def parse_amount(text: str) -> str:
    """Parse a monetary amount, treating commas as thousands separators."""
    return parse_decimal(f"replace({text}, ',')")


def parse_iso_date(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date in the years 1 to 9999."""
    return f"IF({text} RLIKE r'{_ISO_DATE}', try_cast({text} AS DATE), NULL)"


def _split_slash_date(text: str) -> tuple[str, str, str]:
    return f"substr({text}, 1, 2)", f"substr({text}, 4, 2)", f"substr({text}, 7, 4)"


def parse_date(text: str) -> str:
    """Parse a date as ``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``MM/dd/yyyy``, in that order of precedence.

    Month-first only applies when the middle field is too large for a month, so one cast is enough.
    """
    first, middle, year = _split_slash_date(text)
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_ISO_DATE}' THEN {text}
        WHEN {text} RLIKE r'{_SLASH_DATE}' THEN IF(
            {middle} <= '12', concat_ws('-', {year}, {middle}, {first}), concat_ws('-', {year}, {first}, {middle})
        )
    END AS DATE)"""


def date_form(text: str) -> str:
    """Classify the date format of ``text``, which must already be trimmed.

    ``ambiguous`` means that day-first and month-first parsing give different valid dates.
    """
    first, middle, _ = _split_slash_date(text)
    return f"""CASE
        WHEN {is_blank(text)} THEN 'missing'
        WHEN {text} RLIKE r'{_INTEGER_SERIAL_DATE}' THEN 'serial'
        WHEN {parse_date(text)} IS NULL THEN 'invalid'
        WHEN NOT contains({text}, '/') THEN 'iso'
        WHEN {middle} > '12' THEN 'month_first'
        WHEN {first} <= '12' AND {first} != {middle} THEN 'ambiguous'
        ELSE 'day_first'
    END"""


def parse_serial_date(text: str) -> str:
    """Parse a spreadsheet serial number as a date, dropping the fractional part (the time of day)."""
    days = f"try_cast({text} AS DOUBLE)"
    min_serial, max_serial = (
        (bound - _SERIAL_EPOCH).days for bound in (datetime.date.min, datetime.date.max)
    )
    is_valid = f"trim({text}) RLIKE r'{_DECIMAL}' AND {days} >= {min_serial} AND {days} < {max_serial + 1}"
    return f"IF({is_valid}, date_add(DATE '{_SERIAL_EPOCH}', int(floor({days}))), NULL)"


def normalise_sheet_date(cell: str) -> str:
    """Format a date cell as ``yyyy-MM-dd``. Other values pass through for the cleaning step to validate."""
    date = f"coalesce({parse_iso_date(f'substr({cell}, 1, 10)')}, {parse_serial_date(cell)})"
    return f"coalesce(string({date}), {cell})"
