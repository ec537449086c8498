"""DuckDB SQL equivalents of the queries in :mod:`duebook.queries.zone`."""

from __future__ import annotations

from duebook.queries.common_sql import (
    DELINQUENCY_BUCKET,
    CORRECTIONS,
    TOTALS,
    cleaned_rows_sql,
    union_all_sql,
)
from duebook.queries.intake_sql import PROFILE_DUPLICATES_SQL
from duebook.schema import STATUS_COLUMNS

_ACTIVE_OBLIGATIONS = "obligations_trusted WHERE NOT credito_cerrado"


def _percentile_sql(value: str, percentile: int, condition: str = "true") -> str:
    filter_clause = f"FILTER ({value} IS NOT NULL AND {condition})"
    return f"(list({value} ORDER BY {value}) {filter_clause})[({percentile} * count(*) {filter_clause} + 99) // 100]::INT"


BUILD_TRUSTED_ZONE_SQL = f"SELECT * FROM {cleaned_rows_sql()}"

PREPARE_SNAPSHOT_RUN_SQL = f"""
WITH landed AS (SELECT nullif(COLUMNS('(.*)'), '') AS '\\1' FROM obligations_raw)
SELECT count(*) AS raw_rows,
    (SELECT duplicate_rows FROM ({PROFILE_DUPLICATES_SQL.replace("obligations_raw", "landed")})) AS duplicate_rows,
    count(*) AS trusted_rows, 39 AS trusted_columns, false AS has_label,
    count(*) FILTER (NOT credito_cerrado) AS active_rows,
    sum(valor_saldo_total) FILTER (NOT credito_cerrado) AS active_saldo_total,
    sum(valor_mora_total) FILTER (NOT credito_cerrado) AS active_mora_total,
    count(*) FILTER (numero_dias_mora = 999) AS numero_dias_mora_999
FROM {cleaned_rows_sql("landed")}"""

LOAD_PERIOD_INTO_TRUSTED_SQL = f"""
SELECT anio, mes, count(*) FILTER (stored) AS registros,
    count(*) FILTER (stored AND NOT credito_cerrado) AS active_rows,
    sum(valor_saldo_total) FILTER (stored) AS saldo_total, count(*) FILTER (NOT stored) AS set_aside_rows
FROM (
    SELECT *, true AS stored FROM obligations_trusted WHERE (anio = 2026 AND mes = 4) IS NOT TRUE
    UNION ALL BY NAME SELECT *, (anio = 2026 AND mes = 4) IS TRUE AS stored FROM {cleaned_rows_sql()}
)
GROUP BY anio, mes"""

UPSERT_CORRECTIONS_SQL = f"""
WITH winners AS (SELECT * FROM {CORRECTIONS} WHERE is_latest)
SELECT anio, mes, count(*) AS registros, count(*) FILTER (NOT credito_cerrado) AS active_rows,
    count(*) FILTER (effect = 'updated') AS updated_keys, count(*) FILTER (effect = 'inserted') AS inserted_keys,
    sum(valor_saldo_total) AS saldo_total, sum(valor_mora_total) AS mora_total
FROM (
    SELECT *, 'kept' AS effect FROM obligations_trusted ANTI JOIN winners USING (numero_de_obligacion, anio, mes)
    UNION ALL BY NAME
    SELECT *, 'updated' AS effect FROM winners SEMI JOIN obligations_trusted USING (numero_de_obligacion, anio, mes)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS effect FROM winners ANTI JOIN obligations_trusted USING (numero_de_obligacion, anio, mes)
)
GROUP BY anio, mes"""

_SEVERITY = """CASE WHEN credito_cerrado THEN 2 WHEN numero_dias_mora = 999 THEN 5
    WHEN numero_dias_mora >= 30 OR valor_mora_total > 0 THEN 4 ELSE 3 END"""

_RISK_CLASSES = "['absent', 'closed', 'healthy', 'risk', 'special_999']"

CORRECTION_IMPACT_SQL = f"""
SELECT anio, mes, list_extract({_RISK_CLASSES}, coalesce(worst, 1)) AS class_before,
    list_extract({_RISK_CLASSES}, {_SEVERITY}) AS class_after, count(*) AS obligations,
    coalesce(sum(greatest_saldo), 0) AS saldo_before, coalesce(sum(valor_saldo_total), 0) AS saldo_after
FROM (SELECT * FROM {CORRECTIONS} WHERE is_latest)
LEFT JOIN (
    SELECT numero_de_obligacion, anio, mes, max({_SEVERITY}) AS worst, max(valor_saldo_total) AS greatest_saldo
    FROM obligations_trusted GROUP BY ALL
) USING (numero_de_obligacion, anio, mes)
GROUP BY ALL"""

ACTIVE_STATUS_SQL = f"""
SELECT credito_cerrado, {TOTALS}, count(*) / (SELECT count(*) FROM obligations_trusted) AS pct_registros
FROM obligations_trusted GROUP BY credito_cerrado"""

ACTIVE_DISTRIBUTIONS_SQL = union_all_sql(
    f"""SELECT '@' AS column_name, @::VARCHAR AS value, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, @ NULLS FIRST) AS sort_order FROM {_ACTIVE_OBLIGATIONS} GROUP BY @""",
    (*STATUS_COLUMNS, "numero_dias_mora"),
)

ACTIVE_STATE_SUBSTATE_SQL = f"""
SELECT estado, sub_estado, {TOTALS}, avg(numero_dias_mora) AS avg_dias_mora FROM {_ACTIVE_OBLIGATIONS} GROUP BY ALL"""

RATING_DELINQUENCY_SQL = f"""
SELECT calificacion, count(*) AS registros, avg(numero_dias_mora) AS avg_dias_mora,
    {_percentile_sql("numero_dias_mora", 50)} AS p50_dias_mora, {_percentile_sql("numero_dias_mora", 95)} AS p95_dias_mora,
    sum(valor_mora_total) AS mora_total
FROM {_ACTIVE_OBLIGATIONS} GROUP BY calificacion"""

DELINQUENCY_BUCKETS_SQL = f"SELECT {DELINQUENCY_BUCKET} AS bucket_dias_mora, {TOTALS} FROM {_ACTIVE_OBLIGATIONS} GROUP BY ALL"

QUALITY_CHECKS_SQL = """
SELECT count(*) AS total_rows,
    count(*) FILTER (valor_limite < 0) AS valor_limite_negativo,
    count(*) FILTER (valor_saldo_total < 0) AS saldo_negativo,
    count(*) FILTER (valor_mora_total < 0) AS mora_negativa,
    count(*) FILTER (valor_cuota < 0) AS cuota_negativa,
    count(*) FILTER (fecha_de_otorgamiento > fecha_de_vencimiento) AS otorgamiento_posterior_vencimiento,
    count(*) FILTER (fecha_de_cancelacion < fecha_de_otorgamiento) AS cancelacion_anterior_otorgamiento,
    count(*) FILTER (edad_cliente < 18 OR edad_cliente > 100) AS edad_fuera_rango_18_100,
    count(*) FILTER (numero_dias_mora = 999) AS numero_dias_mora_999
FROM obligations_trusted"""

VALIDATE_TRUSTED_ZONE_SQL = f"""
SELECT 'active_status' AS report, credito_cerrado::VARCHAR AS item, NULL::VARCHAR AS sub_item,
    registros, saldo_total, mora_total FROM ({ACTIVE_STATUS_SQL})
UNION ALL SELECT 'active_distribution_' || column_name, value, NULL, count, NULL, NULL FROM ({ACTIVE_DISTRIBUTIONS_SQL})
UNION ALL SELECT 'active_estado_subestado', estado, sub_estado, registros, saldo_total, mora_total
    FROM ({ACTIVE_STATE_SUBSTATE_SQL})
UNION ALL SELECT 'active_calificacion_mora', calificacion, NULL, registros, NULL, mora_total
    FROM ({RATING_DELINQUENCY_SQL})
UNION ALL SELECT 'active_mora_buckets', bucket_dias_mora, NULL, registros, saldo_total, mora_total
    FROM ({DELINQUENCY_BUCKETS_SQL})
UNION ALL SELECT 'quality_checks', name, NULL, value, NULL, NULL FROM (UNPIVOT ({QUALITY_CHECKS_SQL}) ON COLUMNS(*))"""

CLOSED_FLAG_CONSISTENCY_SQL = """
SELECT credito_cerrado, estado, sub_estado, count(*) AS registros,
    count(*) FILTER (valor_saldo_total <> 0) AS rows_with_balance,
    count(*) FILTER (valor_mora_total <> 0) AS rows_with_arrears,
    count(*) FILTER (fecha_de_cancelacion > fecha_corte) AS cancelled_after_cutoff
FROM obligations_trusted GROUP BY ALL"""

SPECIAL_CODE_PROFILE_SQL = f"""
SELECT sub_estado, calificacion, count(*) AS registros, count(*) FILTER (numero_dias_mora = 999) AS special_rows,
    special_rows / registros AS special_share,
    coalesce(sum(valor_saldo_total) FILTER (numero_dias_mora = 999), 0) AS special_saldo,
    {_percentile_sql("(fecha_corte - fecha_inicio_mora_k)", 50, "numero_dias_mora = 999")} AS implied_p50_days,
    {_percentile_sql("numero_dias_mora", 50, "numero_dias_mora <> 999")} AS other_p50_days,
    {_percentile_sql("numero_dias_mora", 95, "numero_dias_mora <> 999")} AS other_p95_days
FROM {_ACTIVE_OBLIGATIONS} GROUP BY sub_estado, calificacion"""

DUPLICATE_OBLIGATIONS_SQL = """
WITH versions AS (
    SELECT *, count(*) AS copies FROM obligations_trusted GROUP BY ALL
), numbers AS (
    SELECT anio, mes, coalesce(numero_de_obligacion, '') <> '' AS numbered, sum(copies) AS n, count(*) AS versions
    FROM versions GROUP BY anio, mes, numero_de_obligacion
)
SELECT anio, mes, sum(n)::BIGINT AS registros, coalesce(sum(n) FILTER (NOT numbered), 0)::BIGINT AS unnumbered_rows,
    count(*) FILTER (numbered) AS obligations, count(*) FILTER (numbered AND n > 1) AS repeated_obligations,
    coalesce(sum(n - 1) FILTER (numbered), 0)::BIGINT AS surplus_rows,
    count(*) FILTER (numbered AND versions > 1) AS conflicting_obligations
FROM numbers GROUP BY anio, mes"""

_RATIO_OUTCOMES = (
    "null_divisor",
    "zero_divisor",
    "negative_divisor",
    "null_numerator",
    "defined_rows",
)

RATIO_DIVISOR_CHECKS_SQL = f"""
SELECT ratio, tipo_de_obligacion,
    {", ".join(f"count(*) FILTER (outcome = {index}) AS {name}" for index, name in enumerate(_RATIO_OUTCOMES))}
FROM (
    SELECT *, CASE WHEN below IS NULL THEN 0 WHEN below = 0 THEN 1 WHEN below < 0 THEN 2
        WHEN above IS NULL THEN 3 ELSE 4 END AS outcome
    FROM (
        SELECT 'ratio_utilizacion' AS ratio, tipo_de_obligacion, valor_saldo_total AS above, valor_limite AS below
        FROM obligations_trusted
        UNION ALL
        SELECT 'ratio_cuota_saldo', tipo_de_obligacion, valor_cuota, valor_saldo_total FROM obligations_trusted
    )
)
GROUP BY ratio, tipo_de_obligacion"""
