"""Shared DuckDB reference SQL for cleaning, labelling, record keys and TSV ingestion.

Each rule is implemented as simply as possible, regardless of performance, to
avoid sharing bugs with the Spark code that it validates.
"""

from __future__ import annotations

from collections.abc import Iterable

from duebook.schema import (
    AMOUNT_COLUMNS,
    CATEGORICAL_PREDICTORS,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    RAW_COLUMNS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, "\nUNION ALL ")


def parse_date_sql(expr: str, date_format: str) -> str:
    """Return SQL that parses ``expr`` as a date, or yields NULL if it does not round-trip through ``date_format``."""
    parsed = f"try_strptime({expr}, '{date_format}')"
    is_valid = f"year({parsed}) BETWEEN 1 AND 9999 AND strftime({parsed}, '{date_format}') = {expr}"
    return f"CASE WHEN {is_valid} THEN {parsed}::DATE END"


def parse_decimal_sql(expr: str) -> str:
    is_number = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_number} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def typed_column_sql(name: str) -> str:
    trimmed = f"trim({name}, ' ')"
    if name in INTEGER_COLUMNS:
        is_number = rf"regexp_full_match({trimmed}, '[+-]?\d+(\.\d*)?')"
        return f"CASE WHEN {is_number} THEN TRY_CAST(split_part({trimmed}, '.', 1) AS INT) END"
    if name in AMOUNT_COLUMNS:
        return parse_decimal_sql(f"replace({trimmed}, ',', '')")
    if name in DATE_COLUMNS:
        return f"coalesce({', '.join(parse_date_sql(trimmed, fmt) for fmt in ('%Y-%m-%d', '%d/%m/%Y', '%m/%d/%Y'))})"
    return trimmed


def _months_between_sql(end_date: str, start_date: str) -> str:
    both_month_ends = (
        f"{end_date} = last_day({end_date}) AND {start_date} = last_day({start_date})"
    )
    is_partial_month = (
        f"day({end_date}) < day({start_date}) AND NOT ({both_month_ends})"
    )
    return f"(date_diff('month', {start_date}, {end_date}) - ({is_partial_month})::INT)"


def cleaned_rows_sql(
    source: str = "obligations_raw", cutoff: str = "DATE '2026-04-30'"
) -> str:
    """Return a subquery that cleans the raw rows in ``source`` into the trusted schema."""
    return f"""(
    SELECT *,
        coalesce(fecha_de_cancelacion <= fecha_corte, false) AS credito_cerrado,
        floor({_months_between_sql("fecha_corte", "fecha_de_nacimiento")} / 12)::BIGINT AS edad_cliente,
        {_months_between_sql("fecha_corte", "fecha_de_otorgamiento")}::BIGINT AS antiguedad_credito_meses,
        {_months_between_sql("fecha_de_vencimiento", "fecha_corte")}::BIGINT AS meses_hasta_vencimiento,
        CASE WHEN valor_limite > 0 THEN valor_saldo_total / valor_limite END AS ratio_utilizacion,
        CASE WHEN valor_saldo_total > 0 THEN valor_cuota / valor_saldo_total END AS ratio_cuota_saldo
    FROM (
        SELECT *, {cutoff} AS fecha_corte
        FROM (SELECT * REPLACE ({", ".join(f"{typed_column_sql(name)} AS {name}" for name in RAW_COLUMNS)}) FROM {source})
    ))"""


def labelled_rows_sql(source: str = "obligations_trusted") -> str:
    """Return a subquery that selects and labels the rows of ``source`` eligible for modelling."""
    return f"""(
    SELECT *, CASE WHEN numero_dias_mora >= 30 OR valor_mora_total > 0 THEN 1 ELSE 0 END AS label
    FROM {source} WHERE NOT credito_cerrado AND numero_dias_mora IS DISTINCT FROM 999)"""


def record_key_sql(occurrence: str, salt: str = "'20260430'") -> str:
    return f"sha256(concat(numero_de_obligacion, '|', anio, '|', mes, '|', {occurrence}, '|', {salt}))"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return (
        f"CASE WHEN {denominator} = 0 THEN 0.0 ELSE ({numerator}) / ({denominator}) END"
    )


DELINQUENCY_BUCKET = """CASE WHEN numero_dias_mora = 999 THEN '999_especial' WHEN numero_dias_mora <= 0 THEN '000'
    WHEN numero_dias_mora <= 30 THEN '001_030' WHEN numero_dias_mora <= 60 THEN '031_060'
    WHEN numero_dias_mora <= 90 THEN '061_090' WHEN numero_dias_mora <= 180 THEN '091_180' ELSE '181_mas' END"""

TOTALS = "count(*) AS registros, sum(valor_saldo_total) AS saldo_total, sum(valor_mora_total) AS mora_total"

NUMBERED_ROWS = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY coalesce(numero_de_obligacion, ''), anio, mes ORDER BY label, {expand_template("@ NULLS FIRST", PREDICTORS)}
    ) AS n
    FROM (SELECT * REPLACE ({expand_template("coalesce(@, '__MISSING__') AS @", CATEGORICAL_PREDICTORS)}) FROM {labelled_rows_sql()}))"""

MODEL_ROWS = f"""(
    SELECT {record_key_sql("n")} AS record_key, label, {expand_template("@", CATEGORICAL_PREDICTORS)}, {expand_template("@", NUMERIC_PREDICTORS)}
    FROM {NUMBERED_ROWS})"""

SPLIT_SIDE = "CASE WHEN ('0x' || record_key[1:8])::BIGINT % 10000 < 3000 THEN 'test' ELSE 'train' END"

SPLIT_ROWS = f"(SELECT *, {SPLIT_SIDE} AS side FROM {MODEL_ROWS})"

EXPECTED_NAMES = f"""[{expand_template("'@'", RAW_COLUMNS)}]"""

LINES = (
    r"(SELECT * REPLACE (regexp_replace(line, '\r$', '') AS line) FROM extract_lines)"
)

HEADERS = rf"""(
    SELECT file_id, string_split(regexp_replace(line, '^\x{{FEFF}}', ''), chr(9)) AS names
    FROM {LINES} WHERE line_no = 1)"""

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"\t]*)\t'

LOADED_LINES = f"""(
    SELECT landed_at, file_id, line_no,
        {", ".join(f"nullif(fields[{position}], '') AS {name}" for position, name in enumerate(RAW_COLUMNS, 1))}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || chr(9), '{_FIELD_PATTERN}', 1),
            lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
        FROM {LINES}
        WHERE line_no <> 1 AND regexp_full_match(line || chr(9), '(?:{_FIELD_PATTERN}){{32}}')
            AND file_id IN (SELECT file_id FROM {HEADERS} WHERE names = {EXPECTED_NAMES})
    ))"""

_VALID_PERIOD = "anio BETWEEN 1900 AND 9999 AND mes BETWEEN 1 AND 12"

CORRECTIONS = f"""(
    SELECT *,
        count(*) OVER same_key AS versions,
        row_number() OVER (same_key ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1 AS is_latest
    FROM {cleaned_rows_sql(LOADED_LINES, f"CASE WHEN {_VALID_PERIOD} THEN last_day(make_date(anio, mes, 1)) END")}
    WHERE numero_de_obligacion <> '' AND {_VALID_PERIOD}
    WINDOW same_key AS (PARTITION BY numero_de_obligacion, anio, mes))"""
