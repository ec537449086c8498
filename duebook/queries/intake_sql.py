"""DuckDB reference SQL for the queries in :mod:`duebook.queries.intake`."""

from __future__ import annotations

from duebook.queries.common_sql import (
    EXPECTED_NAMES,
    HEADERS,
    LINES,
    LOADED_LINES,
    cleaned_rows_sql,
    parse_date_sql,
    parse_decimal_sql,
    expand_template,
    typed_column_sql,
    union_all_sql,
)
from duebook.schema import (
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    DATE_COLUMNS,
    PERSONAL_COLUMNS,
    RAW_COLUMNS,
    STATUS_COLUMNS,
    TYPED_COLUMNS,
)

_HEADER_METRICS = f"""
    len(names)::INT AS header_columns,
    names IS NOT DISTINCT FROM {EXPECTED_NAMES} AS expected_columns_match,
    list_min(list_filter(
        range(1, greatest(len(names), 32) + 1),
        lambda i: i > 32 OR names[i] IS DISTINCT FROM list_extract({EXPECTED_NAMES}, i)
    ))::INT AS first_mismatch,
    len(list_filter({EXPECTED_NAMES}, lambda name: NOT list_contains(names, name)))::INT AS missing_columns"""

INSPECT_WORKBOOKS_SQL = f"""
SELECT workbook_id, {_HEADER_METRICS}, data_rows, widest_row
FROM (
    SELECT workbook_id, coalesce(any_value(cells) FILTER (row_no = 1), []) AS names,
        count(*) FILTER (row_no <> 1) AS data_rows, max(len(cells))::INT AS widest_row
    FROM sheet_rows GROUP BY workbook_id
)"""

_SERIAL_DAYS = f"""floor({parse_decimal_sql("trim(cell, ' ')")})"""

EXPORT_SHEETS_TO_TSV_SQL = f"""
WITH cells AS (
    SELECT workbook_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM sheet_rows
), dates AS (
    SELECT workbook_id, place, true AS is_date FROM cells WHERE row_no = 1 AND cell IN ({expand_template("'@'", DATE_COLUMNS)})
), normalised AS (
    SELECT workbook_id, row_no, place, CASE
        WHEN is_date IS NULL OR row_no = 1 THEN cell
        WHEN {parse_date_sql("cell[1:10]", "%Y-%m-%d")} IS NOT NULL THEN cell[1:10]
        WHEN {_SERIAL_DAYS} BETWEEN -693593 AND 2958465
            THEN strftime(DATE '1899-12-30' + {_SERIAL_DAYS}::INT, '%Y-%m-%d')
        ELSE cell END AS cell
    FROM cells LEFT JOIN dates USING (workbook_id, place)
)
SELECT workbook_id, row_no, string_agg(
    CASE WHEN regexp_matches(cell, '[\\t"\\r\\n]') THEN '"' || replace(cell, '"', '""') || '"'
        ELSE coalesce(cell, '') END,
    chr(9) ORDER BY place
) AS line
FROM sheet_rows LEFT JOIN normalised USING (workbook_id, row_no)
GROUP BY workbook_id, row_no"""

HEADER_CHECK_SQL = f"""
SELECT file_id, {_HEADER_METRICS}, data_lines
FROM (
    SELECT file_id, data_lines, coalesce(names, []) AS names
    FROM (SELECT file_id, count(*) FILTER (line_no <> 1 AND line <> '') AS data_lines FROM {LINES} GROUP BY file_id)
    LEFT JOIN {HEADERS} USING (file_id)
)"""

INGEST_RAW_FILES_SQL = f"SELECT * EXCLUDE (landed_at) FROM {LOADED_LINES}"

PROFILE_NULLS_SQL = union_all_sql(
    """SELECT '@' AS column_name, count(*) FILTER (coalesce(trim(@, ' '), '') = '') AS null_count,
        null_count / nullif(count(*), 0) AS null_pct FROM obligations_raw""",
    RAW_COLUMNS,
)

PROFILE_DUPLICATES_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(*) FILTER (n > 1) AS duplicate_groups,
    coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows
FROM (SELECT * EXCLUDE ({expand_template("@", PERSONAL_COLUMNS)}), count(*) AS n FROM obligations_raw GROUP BY ALL)"""

PROFILE_CARDINALITY_SQL = union_all_sql(
    "SELECT '@' AS column_name, count(DISTINCT @) AS approx_distinct FROM obligations_raw",
    CODE_COLUMNS,
)

PROFILE_DISTRIBUTIONS_SQL = union_all_sql(
    """SELECT '@' AS column_name, @ AS value, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, @ NULLS FIRST) AS sort_order FROM obligations_raw GROUP BY @""",
    STATUS_COLUMNS,
)

PROFILE_RAW_SNAPSHOT_SQL = f"""
SELECT 'summary' AS report, 'rows' AS item, count(*) AS figure FROM obligations_raw
UNION ALL SELECT 'summary', 'columns', 32
UNION ALL SELECT 'nulls', column_name, null_count FROM ({PROFILE_NULLS_SQL})
UNION ALL SELECT 'duplicates', 'duplicate_rows', duplicate_rows FROM ({PROFILE_DUPLICATES_SQL})
UNION ALL SELECT 'distribution_' || column_name, value, count FROM ({PROFILE_DISTRIBUTIONS_SQL})"""

_UNKNOWN_CODE = "(trim(@, ' ') <> '' AND trim(@, ' ') NOT IN (SELECT code FROM code_catalog WHERE column_name = '@'))"

UNKNOWN_CODES_SQL = union_all_sql(
    f"""SELECT '@' AS column_name, trim(@, ' ') AS code, count(*) AS registros
        FROM obligations_raw WHERE {_UNKNOWN_CODE} GROUP BY ALL""",
    CODE_COLUMNS,
)


def _is_unparsable_sql(name: str) -> str:
    return f"(trim({name}, ' ') <> '' AND {typed_column_sql(name)} IS NULL)"


UNPARSABLE_VALUES_SQL = "\nUNION ALL ".join(f"""SELECT '{name}' AS column_name,
        CASE '{name[:6]}' WHEN 'fecha_' THEN 'date' WHEN 'valor_' THEN 'amount' ELSE 'integer' END AS kind,
        count(*) FILTER (coalesce(trim({name}, ' '), '') = '') AS missing_rows,
        count({typed_column_sql(name)}) AS parsed_rows,
        count(*) FILTER ({_is_unparsable_sql(name)}) AS unparsable_rows
    FROM obligations_raw""" for name in TYPED_COLUMNS)

DATE_FORMAT_AUDIT_SQL = f"""
SELECT column_name, CASE
    WHEN coalesce(text, '') = '' THEN 'missing'
    WHEN {parse_date_sql("text", "%Y-%m-%d")} IS NOT NULL THEN 'iso'
    WHEN {parse_date_sql("text", "%d/%m/%Y")} <> {parse_date_sql("text", "%m/%d/%Y")} THEN 'ambiguous'
    WHEN {parse_date_sql("text", "%d/%m/%Y")} IS NOT NULL THEN 'day_first'
    WHEN {parse_date_sql("text", "%m/%d/%Y")} IS NOT NULL THEN 'month_first'
    WHEN regexp_full_match(text, '[0-9]{{1,5}}') THEN 'serial'
    ELSE 'invalid' END AS date_form, count(*) AS registros
FROM ({union_all_sql("SELECT '@' AS column_name, trim(@, ' ') AS text FROM obligations_raw", DATE_COLUMNS)})
GROUP BY ALL"""

_FLAGGED_RAW_ROWS = f"""(
    SELECT *, {" OR ".join(map(_is_unparsable_sql, TYPED_COLUMNS))} AS unparsable,
        {expand_template(_UNKNOWN_CODE, CODE_COLUMNS, " OR ")} AS unknown_code
    FROM obligations_raw)"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT coalesce(nullif(faults, ''), 'ok') AS reasons, count(*) AS registros, sum(valor_saldo_total) AS saldo_total
FROM (
    SELECT valor_saldo_total, concat_ws(',',
        CASE WHEN unparsable THEN 'unparsable' END,
        CASE WHEN unknown_code THEN 'unknown_code' END,
        CASE WHEN {expand_template("@ < 0", AMOUNT_COLUMNS, " OR ")} THEN 'negative_amount' END,
        CASE WHEN fecha_de_otorgamiento > fecha_de_vencimiento
            OR fecha_de_otorgamiento > fecha_de_cancelacion THEN 'date_order' END,
        CASE WHEN edad_cliente < 18 OR edad_cliente > 100 THEN 'age' END,
        CASE WHEN numero_de_obligacion <> '' AND anio IS NOT NULL AND mes IS NOT NULL
            AND count(*) OVER (PARTITION BY numero_de_obligacion, anio, mes) > 1 THEN 'repeated_key' END
    ) AS faults
    FROM {cleaned_rows_sql(_FLAGGED_RAW_ROWS)}
)
GROUP BY ALL"""
