"""DuckDB SQL equivalents of the queries in :mod:`duebook.queries.portfolio`."""

from __future__ import annotations

from duebook.queries.common_sql import (
    DELINQUENCY_BUCKET,
    cleaned_rows_sql,
    expand_template,
    record_key_sql,
    labelled_rows_sql,
)


def _monthly_obligations_sql(source: str, month: int) -> str:
    return f"""(
    SELECT numero_de_obligacion, CASE WHEN bool_and(credito_cerrado) THEN 'closed' ELSE 'active' END AS status,
        max(valor_saldo_total) AS saldo
    FROM {source} WHERE anio = 2026 AND mes = {month} AND numero_de_obligacion <> '' GROUP BY ALL)"""


DELIVERY_RECONCILIATION_SQL = f"""
SELECT coalesce(march.status, 'absent') AS status_before, coalesce(april.status, 'absent') AS status_after,
    count(*) AS obligations, sum(coalesce(march.saldo, 0)) AS saldo_before, sum(coalesce(april.saldo, 0)) AS saldo_after
FROM {_monthly_obligations_sql("obligations_trusted", 3)} AS march
FULL JOIN {_monthly_obligations_sql(cleaned_rows_sql(), 4)} AS april USING (numero_de_obligacion)
GROUP BY ALL"""

_SEGMENT_LEVELS = ("tipo_de_obligacion", "tipo_prestamo", "destino")

PORTFOLIO_SEGMENTS_SQL = f"""
SELECT fecha_corte, (3 - {expand_template("grouping(@)", _SEGMENT_LEVELS, " - ")})::INT AS depth, {expand_template("@", _SEGMENT_LEVELS)},
    count(*) AS registros, sum(label)::BIGINT AS risk_rows, avg(label) AS risk_rate,
    coalesce(sum(valor_saldo_total), 0) AS saldo_total,
    coalesce(sum(valor_saldo_total) FILTER (label = 1), 0) AS risk_saldo
FROM (SELECT * REPLACE ({expand_template("coalesce(@, '__MISSING__') AS @", _SEGMENT_LEVELS)}) FROM {labelled_rows_sql()})
GROUP BY fecha_corte, ROLLUP ({expand_template("@", _SEGMENT_LEVELS)})"""

_DATED_ROWS = """(
    SELECT *, anio::BIGINT * 12 + mes AS month_no FROM obligations_trusted
    WHERE anio IS NOT NULL AND mes BETWEEN 1 AND 12)"""

DELINQUENCY_TREND_SQL = f"""
WITH buckets AS (
    SELECT month_no, anio, mes, {DELINQUENCY_BUCKET} AS bucket_dias_mora, count(*) AS registros,
        count(*) / sum(count(*)) OVER (PARTITION BY month_no) AS pct_registros, sum(valor_saldo_total) AS saldo_total
    FROM {_DATED_ROWS} WHERE NOT credito_cerrado GROUP BY month_no, anio, mes, bucket_dias_mora
)
SELECT own.* EXCLUDE (month_no), earlier.pct_registros AS previous_pct_registros,
    earlier.saldo_total AS previous_saldo_total
FROM buckets AS own
LEFT JOIN buckets AS earlier
    ON earlier.month_no = own.month_no - 1 AND earlier.bucket_dias_mora = own.bucket_dias_mora"""

BUCKET_MIGRATION_SQL = f"""
WITH states AS (
    SELECT numero_de_obligacion AS number, month_no, anio, mes,
        coalesce(max({DELINQUENCY_BUCKET}) FILTER (NOT credito_cerrado), 'closed') AS state,
        coalesce(max(valor_saldo_total) FILTER (NOT credito_cerrado), 0) AS saldo
    FROM {_DATED_ROWS} WHERE numero_de_obligacion <> '' GROUP BY ALL
)
SELECT own.anio, own.mes, own.state AS from_state, coalesce(later.state, 'absent') AS to_state, count(*) AS obligations,
    count(*) / sum(count(*)) OVER (PARTITION BY own.anio, own.mes, own.state) AS share, sum(own.saldo) AS saldo_total
FROM states AS own LEFT JOIN states AS later ON later.number = own.number AND later.month_no = own.month_no + 1
WHERE own.state <> 'closed' AND own.month_no + 1 IN (SELECT month_no FROM states)
GROUP BY own.anio, own.mes, own.state, to_state"""

DEBTOR_CONCENTRATION_SQL = f"""
WITH holdings AS (
    SELECT fecha_corte, identificacion6, numero_de_obligacion, max(valor_saldo_total) AS saldo FROM obligations_trusted
    WHERE NOT credito_cerrado AND valor_saldo_total > 0 AND identificacion6 <> '' AND numero_de_obligacion <> ''
    GROUP BY ALL
), debtors AS (
    SELECT fecha_corte, count(*) AS obligations, sum(saldo) AS exposure,
        sum(saldo) / sum(sum(saldo)) OVER (PARTITION BY fecha_corte) AS fraction,
        row_number() OVER (PARTITION BY fecha_corte ORDER BY sum(saldo) DESC) AS place
    FROM holdings GROUP BY fecha_corte, identificacion6
)
SELECT fecha_corte, count(*) AS debtors, max(obligations) AS max_obligations, sum(exposure) AS exposure_total,
    {expand_template("sum(fraction) FILTER (place <= @) AS share_top_@", ("1", "10", "100"))},
    sum(fraction * fraction) AS concentration_index
FROM debtors GROUP BY fecha_corte"""

PREVENTIVE_WATCHLIST_SQL = f"""
WITH holdings AS (
    SELECT DISTINCT anio, mes, numero_de_obligacion, identificacion6,
        max(label) OVER obligation AS at_risk, max(valor_saldo_total) OVER obligation AS saldo
    FROM {labelled_rows_sql()} WHERE anio IS NOT NULL AND mes IS NOT NULL AND numero_de_obligacion <> ''
    WINDOW obligation AS (PARTITION BY anio, mes, numero_de_obligacion)
)
SELECT {record_key_sql("1")} AS record_key, anio, mes, count(*) AS troubled_debtors, max(risk_share) AS worst_risk_share,
    max(saldo) AS valor_saldo_total
FROM (
    SELECT *, avg(at_risk) OVER (PARTITION BY anio, mes, identificacion6) AS risk_share
    FROM holdings WHERE identificacion6 <> ''
)
WHERE at_risk = 0 AND risk_share > 0
GROUP BY numero_de_obligacion, anio, mes"""

VINTAGE_RISK_SQL = f"""
SELECT fecha_corte, year(fecha_de_otorgamiento)::INT AS grant_year, count(*) AS registros,
    sum(label)::BIGINT AS risk_rows, avg(label) AS risk_rate, coalesce(sum(valor_saldo_total), 0) AS saldo_total,
    coalesce(sum(valor_saldo_total) FILTER (label = 1), 0) AS risk_saldo,
    avg(label) / nullif(any_value(book_rate), 0) AS relative_risk
FROM (SELECT *, avg(label) OVER (PARTITION BY fecha_corte) AS book_rate FROM {labelled_rows_sql()})
GROUP BY fecha_corte, grant_year"""

FORWARD_RISK_RATES_SQL = f"""
WITH judged AS (
    SELECT numero_de_obligacion AS number, month_no, anio, mes, max(label) AS at_risk,
        max(calificacion) AS calificacion, max(valor_saldo_total) AS saldo
    FROM {labelled_rows_sql(_DATED_ROWS)} WHERE numero_de_obligacion <> '' GROUP BY ALL
), states AS (
    SELECT number, month_no, CASE
        WHEN at_risk = 1 THEN 'risk' WHEN at_risk = 0 THEN 'healthy' WHEN is_closed THEN 'closed' ELSE 'special'
    END AS state
    FROM (SELECT numero_de_obligacion AS number, month_no, bool_and(credito_cerrado) AS is_closed
          FROM {_DATED_ROWS} GROUP BY ALL) LEFT JOIN judged USING (number, month_no)
), counted AS (
    SELECT anio, mes, calificacion, horizon_months, count(*) AS healthy_obligations,
        count(*) FILTER (state <> 'special') AS known_outcomes, count(*) FILTER (state = 'risk') AS turned_risky,
        count(*) FILTER (state = 'closed') AS closed, count(*) FILTER (state = 'special') AS special_code,
        count(*) FILTER (state IS NULL) AS "absent", coalesce(sum(saldo) FILTER (state = 'risk'), 0) AS turned_saldo
    FROM (SELECT *, unnest([1, 2, 3]) AS horizon_months FROM judged WHERE at_risk = 0) AS own
    LEFT JOIN states AS later ON later.number = own.number AND later.month_no = own.month_no + own.horizon_months
    GROUP BY anio, mes, calificacion, horizon_months HAVING count(state) > 0
)
SELECT * EXCLUDE (turned_saldo),
    CASE WHEN 2 * known_outcomes >= healthy_obligations THEN turned_risky / known_outcomes END AS forward_rate,
    turned_saldo
FROM counted"""
