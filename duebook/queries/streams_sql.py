"""DuckDB SQL equivalents of :mod:`duebook.queries.streams`. Final streaming output must match the batch result."""

from __future__ import annotations

from duebook.queries.common_sql import (
    DELINQUENCY_BUCKET,
    CORRECTIONS,
    TOTALS,
    cleaned_rows_sql,
    record_key_sql,
)
from duebook.queries.scores_sql import OUTCOMES_WITH_EXPOSURE

STREAM_TRUSTED_LOAD_SQL = f"""
SELECT anio, mes, count(*) AS registros, count(*) FILTER (NOT credito_cerrado) AS active_rows,
    count(*) FILTER (numero_dias_mora = 999) AS special_rows,
    sum(valor_saldo_total) AS saldo_total, sum(valor_mora_total) AS mora_total
FROM {cleaned_rows_sql()} GROUP BY anio, mes"""

STREAM_DELINQUENCY_BUCKETS_SQL = f"""
SELECT anio, mes, {DELINQUENCY_BUCKET} AS bucket_dias_mora, {TOTALS} FROM {cleaned_rows_sql()} WHERE NOT credito_cerrado GROUP BY ALL"""

STREAM_SCORE_METRICS_SQL = f"SELECT run_id, model, {OUTCOMES_WITH_EXPOSURE} FROM model_scores GROUP BY run_id, model"

STREAM_LATEST_CORRECTIONS_SQL = f"""
SELECT {record_key_sql("1")} AS record_key, anio, mes, versions, file_id, line_no, numero_dias_mora, valor_saldo_total
FROM {CORRECTIONS} WHERE is_latest"""
