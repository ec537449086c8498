"""DuckDB reference SQL for the queries in :mod:`duebook.queries.labels`."""

from __future__ import annotations

from duebook.queries.common_sql import (
    MODEL_ROWS,
    SPLIT_SIDE,
    SPLIT_ROWS,
    cleaned_rows_sql,
    expand_template,
    record_key_sql,
    labelled_rows_sql,
    union_all_sql,
)
from duebook.schema import (
    CATEGORICAL_PREDICTORS,
    CODE_COLUMNS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)

_TARGET_RULES = {
    "experimental": "numero_dias_mora >= 30 OR valor_mora_total > 0",
    "any_arrears": "numero_dias_mora > 0 OR valor_mora_total > 0",
    "days_30": "numero_dias_mora >= 30",
}


def _risk_class_sql(rule: str = "experimental") -> str:
    return f"CASE WHEN numero_dias_mora = 999 THEN 'special_999' WHEN {_TARGET_RULES[rule]} THEN 'risk' ELSE 'healthy' END"


TARGET_RULE_COMPARISON_SQL = "\nUNION ALL ".join(
    f"""SELECT '{rule}' AS target_rule, {_risk_class_sql(rule)} AS risk_class, count(*) AS registros,
        count(*) / sum(count(*)) OVER () AS pct_registros,
        sum(valor_saldo_total) AS saldo_total, sum(valor_mora_total) AS mora_total,
        count(*) FILTER ({_risk_class_sql(rule)} <> {_risk_class_sql()}) AS changed_rows
    FROM obligations_trusted WHERE NOT credito_cerrado GROUP BY risk_class"""
    for rule in _TARGET_RULES
)

_SIGNALS = f"""(
    SELECT *, ({_TARGET_RULES["any_arrears"]}) IS TRUE AS in_arrears,
        (upper(sub_estado) IN ('ATRASO', 'JUICIO', 'BAJA')) IS TRUE AS deteriorated_sub_state,
        (upper(calificacion) IN ('R4', 'R5', 'R6', 'R7', 'R8')) IS TRUE AS risky_rating
    FROM {labelled_rows_sql()})"""


def _ordered_record_key_sql(tiebreakers: str) -> str:
    return record_key_sql(f"""row_number() OVER (
        PARTITION BY coalesce(numero_de_obligacion, ''), anio, mes
        ORDER BY label, {expand_template("coalesce(@, '__MISSING__')", CATEGORICAL_PREDICTORS)},
            {expand_template("@ NULLS FIRST", NUMERIC_PREDICTORS)}, {tiebreakers})""")


TARGET_COMBINED_RULE_SQL = f"""
SELECT {_ordered_record_key_sql("in_arrears, deteriorated_sub_state, risky_rating")} AS record_key,
    label, anio, mes, in_arrears, deteriorated_sub_state, risky_rating,
    (in_arrears AND deteriorated_sub_state AND risky_rating)::INT AS combined_label
FROM {_SIGNALS}"""

TARGET_SIGNAL_OVERLAP_SQL = f"""
SELECT in_arrears, deteriorated_sub_state, risky_rating, count(*) AS registros, sum(label)::BIGINT AS risk_rows,
    sum(valor_saldo_total) AS saldo_total, sum(valor_mora_total) AS mora_total,
    count(*) / sum(count(*)) OVER () AS pct_registros
FROM {_SIGNALS} GROUP BY in_arrears, deteriorated_sub_state, risky_rating"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT 'experiment' AS run_id, label, count(*) AS count, count(*) / sum(count(*)) OVER () AS pct
FROM {labelled_rows_sql()} GROUP BY label"""

LABEL_RATE_BY_CODE_SQL = f"WITH model_rows AS {labelled_rows_sql()}\n" + union_all_sql(
    """SELECT '@' AS column_name, coalesce(@, '__MISSING__') AS value,
        '@' IN ('estado', 'sub_estado', 'calificacion') AS is_leakage,
        count(*) AS registros, sum(label)::BIGINT AS risk_rows, avg(label) AS risk_rate
    FROM model_rows GROUP BY value""",
    CODE_COLUMNS,
)

PREDICTOR_SCREEN_SQL = f"WITH model_rows AS {labelled_rows_sql()}\n" + union_all_sql(
    """SELECT '@' AS column_name, CASE typeof(min(@)) WHEN 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind,
        count(*) - count(@) AS null_rows, count(DISTINCT @) AS distinct_values,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(@) AS n FROM model_rows GROUP BY @)) AS top_value_rows,
        count(DISTINCT @) < 2 AS is_constant FROM model_rows""",
    PREDICTORS,
)

CATEGORY_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, false AS is_new FROM {labelled_rows_sql()} UNION ALL BY NAME SELECT *, true AS is_new FROM {labelled_rows_sql(cleaned_rows_sql())}
)
""" + union_all_sql(
    """SELECT '@' AS column_name, count(*) FILTER (in_zone = 0) AS unseen_values,
        coalesce(sum(delivered) FILTER (in_zone = 0), 0)::BIGINT AS unseen_rows,
        count(*) FILTER (delivered = 0) AS vanished_values,
        sum(abs(delivered / (SELECT nullif(count(*), 0) FROM sides WHERE is_new)
            - in_zone / (SELECT nullif(count(*), 0) FROM sides WHERE NOT is_new))) / 2 AS share_shift
    FROM (
        SELECT count(*) FILTER (NOT is_new) AS in_zone, count(*) FILTER (is_new) AS delivered
        FROM sides GROUP BY coalesce(@, '__MISSING__')
    )""",
    CATEGORICAL_PREDICTORS,
)

MODEL_FRAME_SQL = f"SELECT * FROM {MODEL_ROWS}"

TRAIN_TEST_SPLIT_SQL = f"SELECT record_key, label, side FROM {SPLIT_ROWS}"

SPLIT_OVERLAP_SQL = f"""
WITH split AS (
    SELECT label, numero_de_obligacion AS obligation, identificacion6 AS debtor, {SPLIT_SIDE} AS side
    FROM (SELECT *, {_ordered_record_key_sql("numero_de_obligacion NULLS FIRST, identificacion6 NULLS FIRST")} AS record_key
        FROM {labelled_rows_sql()})
)
""" + union_all_sql(
    """SELECT '@' AS unit, label, count(*) AS test_rows,
        count(*) FILTER (@ IN (SELECT @ FROM split WHERE side = 'train' AND @ <> '')) AS overlap_rows,
        count(*) FILTER (@ IN (SELECT @ FROM split WHERE side = 'train' AND @ <> '')) / count(*) AS overlap_share
    FROM split WHERE side = 'test' GROUP BY label""",
    ("obligation", "debtor"),
)

CLASS_WEIGHTS_SQL = f"""
WITH train AS (SELECT * FROM {SPLIT_ROWS} WHERE side = 'train'), weights AS (
    SELECT label, count(record_key) AS train_rows, CASE WHEN count(record_key) = 0 THEN 1.0
        ELSE (SELECT count(*) / count(DISTINCT label) FROM train) / count(record_key) END AS class_weight
    FROM (VALUES (0), (1)) AS labels(label) LEFT JOIN train USING (label) GROUP BY label
)
SELECT *, train_rows * class_weight AS weighted_rows FROM weights"""

SPLIT_SUMMARY_SQL = f"""
WITH split AS {SPLIT_ROWS}
SELECT 'total_model_rows' AS metric, count(*)::VARCHAR AS value FROM split
UNION ALL {union_all_sql("SELECT '@_rows', count(*)::VARCHAR FROM split WHERE side = '@'", ("train", "test"))}
UNION ALL VALUES ('run_id', 'experiment'), ('seed', '20260430'), ('test_size', '0.3'), ('rf_trees', '40'),
    ('rf_max_depth', '8'), ('lr_max_iter', '30'), ('excluded_numero_dias_mora_999', 'true'),
    ('target_rule', 'numero_dias_mora >= 30 OR valor_mora_total > 0; excluye numero_dias_mora = 999'),
    ('target_status', 'experimental_pending_business_validation'),
    ('scope', 'classification_at_cutoff_not_future_prediction')"""
