"""Parsing and serialisation of TSV records as lines of text. Each function takes and returns a SQL expression.

A field that contains a tab, a double quote or a line break is enclosed in double quotes,
with embedded quotes doubled. Backslash is not an escape character.
"""

from __future__ import annotations

_TAB = "chr(9)"
_LINE_FEED = "chr(10)"
_CARRIAGE_RETURN = "chr(13)"
_QUOTE, _TWO_QUOTES = "'\"'", "'\"\"'"

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'{_QUOTED_FIELD}|[^"\t]*+'


def strip_carriage_return(line: str) -> str:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return f"IF(endswith({line}, {_CARRIAGE_RETURN}), left({line}, length({line}) - 1), {line})"


def parse_header(line: str) -> str:
    """Split a header line into column names, kept verbatim apart from a leading byte order mark."""
    return rf"split(regexp_replace({line}, r'\A\x{{FEFF}}', ''), {_TAB})"


def split_fields(line: str) -> str:
    """Split ``line`` into fields without unquoting them. Returns null if a quote is stray or unclosed."""
    terminated = f"concat({line}, {_TAB})"
    return rf"""CASE
        WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, {_TAB})
        WHEN {terminated} RLIKE r'\A(?:(?:{_FIELD})\t)*+\z' THEN regexp_extract_all({terminated}, r'\G({_FIELD})\t')
    END"""


def unquote_field(field: str) -> str:
    """Unquote a field from :func:`split_fields`. Returns null if it is empty."""
    unquoted = (
        f"replace(substr({field}, 2, length({field}) - 2), {_TWO_QUOTES}, {_QUOTE})"
    )
    return f"""CASE
        WHEN {field} IN ('', {_TWO_QUOTES}) THEN NULL WHEN startswith({field}, {_QUOTE}) THEN {unquoted} ELSE {field}
    END"""


def quote_field(value: str) -> str:
    """Format ``value`` as a TSV field, quoting it only when needed."""
    needs_quotes = " OR ".join(
        f"contains({value}, {char})"
        for char in (_TAB, _QUOTE, _LINE_FEED, _CARRIAGE_RETURN)
    )
    return f"IF({needs_quotes}, concat({_QUOTE}, replace({value}, {_QUOTE}, {_TWO_QUOTES}), {_QUOTE}), {value})"


def join_fields(values: str) -> str:
    """Join an array of values into one record with no line terminator. Nulls become empty fields."""
    return (
        f"array_join(transform({values}, value -> {quote_field('value')}), {_TAB}, '')"
    )


def has_unbalanced_quotes(line: str) -> str:
    """Check for an odd number of quotes: ``line`` opens or closes a multiline value, or has a stray quote."""
    return f"(contains({line}, {_QUOTE}) AND regexp_count({line}, {_QUOTE}) % 2 = 1)"


def split_fields_lenient(record: str, num_fields: int) -> str:
    """Split a ``record`` expected to have ``num_fields`` fields, without unquoting. Stray quotes are literal text."""
    return rf"""IF(
        size(split({record}, {_TAB})) <= {num_fields},
        split({record}, {_TAB}),
        regexp_extract_all(concat({record}, {_TAB}), r'\G({_QUOTED_FIELD}|[^\t]*+)\t')
    )"""


def unquote_field_lenient(field: str) -> str:
    """Unquote a field from :func:`split_fields_lenient`. Returns null if it is empty."""
    has_stray_quote = (
        rf"startswith({field}, {_QUOTE}) AND NOT {field} RLIKE r'\A{_QUOTED_FIELD}\z'"
    )
    return f"IF({has_stray_quote}, {field}, {unquote_field(field)})"
