"""DuckDB SQL equivalents of the queries in :mod:`duebook.queries.scores`."""

from __future__ import annotations

from duebook.queries.common_sql import (
    NUMBERED_ROWS,
    record_key_sql,
    safe_divide_sql,
    union_all_sql,
)

_OUTCOMES = """
    count(*) FILTER (actual_label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (actual_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (actual_label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (actual_label = 1 AND prediction = 1) AS tp"""

_PRECISION_AND_RECALL = f"""{safe_divide_sql("tp", "tp + fp")} AS precision_positive, {safe_divide_sql("tp", "tp + fn")} AS recall_positive"""

_EXPOSURES = """
    coalesce(sum(valor_saldo_total) FILTER (actual_label = 1 AND prediction = 0), 0) AS fn_saldo_expuesto,
    coalesce(sum(valor_saldo_total) FILTER (actual_label = 0 AND prediction = 1), 0) AS fp_saldo_expuesto"""

OUTCOMES_WITH_EXPOSURE = f"{_OUTCOMES}, {_PRECISION_AND_RECALL}, {_EXPOSURES}"

PUBLISH_SCORE_ZONE_SQL = """
SELECT run_id, model, count(*) AS score_rows, count(DISTINCT record_key) AS distinct_keys,
    count(*) FILTER (actual_label = 1) AS positive_rows, count(*) FILTER (prediction = 1) AS flagged_rows,
    avg(risk_probability) AS mean_probability
FROM model_scores GROUP BY run_id, model"""

CONFUSION_MATRIX_SQL = """
SELECT run_id, model, actual_label, prediction::INT AS prediction, count(*) AS count FROM model_scores GROUP BY ALL"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, model, count(*) AS test_rows, {_OUTCOMES}, (tp + tn) / test_rows AS accuracy, {_PRECISION_AND_RECALL},
    {safe_divide_sql("2 * precision_positive * recall_positive", "precision_positive + recall_positive")} AS f1_positive
FROM model_scores GROUP BY run_id, model"""

ERROR_EXPOSURE_SQL = f"""
SELECT run_id, model, fn, fp, fn_saldo_expuesto, fp_saldo_expuesto
FROM (SELECT run_id, model, {_OUTCOMES}, {_EXPOSURES} FROM model_scores GROUP BY run_id, model)"""

AUC_ROC_SQL = """
SELECT run_id, model, count(*) FILTER (actual_label = 1) AS positives, count(*) FILTER (actual_label = 0) AS negatives,
    CASE WHEN positives = 0 THEN 0.0 WHEN negatives = 0 THEN 1.0
        ELSE (sum(mean_rank * actual_label) - positives * (positives + 1) / 2) / (positives * negatives) END AS auc_roc
FROM (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM model_scores WINDOW upwards AS (PARTITION BY run_id, model ORDER BY risk_probability)
)
GROUP BY run_id, model"""

_SCORE_THRESHOLDS = """(
    SELECT DISTINCT ON (run_id, model, risk_probability) run_id, model, risk_probability,
        count(*) FILTER (actual_label = 1) OVER downwards AS tp,
        count(*) FILTER (actual_label = 0) OVER downwards AS fp,
        coalesce(sum(valor_saldo_total) FILTER (actual_label = 0) OVER downwards, 0) AS fp_saldo_expuesto,
        count(*) FILTER (actual_label = 1) OVER (PARTITION BY run_id, model) AS positives
    FROM model_scores WINDOW downwards AS (PARTITION BY run_id, model ORDER BY risk_probability DESC))"""

AUC_PR_SQL = f"""
SELECT run_id, model, count(*) AS curve_points, sum(area) AS auc_pr
FROM (
    SELECT *, (recall - lag(recall, 1, 0) OVER downwards) * (hits + lag(hits, 1, hits) OVER downwards) / 2 AS area
    FROM (SELECT *, {safe_divide_sql("tp", "positives")} AS recall, tp / (tp + fp) AS hits FROM {_SCORE_THRESHOLDS})
    WINDOW downwards AS (PARTITION BY run_id, model ORDER BY risk_probability DESC)
)
GROUP BY run_id, model"""

METRICS_TABLE_SQL = f"""
SELECT run_id, model, test_rows, accuracy, precision_positive, recall_positive, f1_positive, auc_roc, auc_pr,
    tn, fp, fn, tp, fn_saldo_expuesto, fp_saldo_expuesto
FROM ({CLASSIFICATION_METRICS_SQL}) JOIN ({ERROR_EXPOSURE_SQL}) USING (run_id, model, fn, fp)
JOIN ({AUC_ROC_SQL}) USING (run_id, model) JOIN ({AUC_PR_SQL}) USING (run_id, model)"""

MODEL_RANKING_SQL = f"""
SELECT run_id, model, (row_number() OVER best)::INT AS auc_rank, auc_roc,
    auc_roc - first(auc_roc) OVER best AS auc_delta,
    fn_saldo_expuesto - first(fn_saldo_expuesto) OVER best AS fn_saldo_delta,
    fp_saldo_expuesto - first(fp_saldo_expuesto) OVER best AS fp_saldo_delta
FROM ({METRICS_TABLE_SQL}) WINDOW best AS (PARTITION BY run_id ORDER BY auc_roc DESC, model)"""

THRESHOLD_SWEEP_SQL = f"""
SELECT run_id, model, threshold_pct, {OUTCOMES_WITH_EXPOSURE}
FROM (
    SELECT * REPLACE ((risk_probability > threshold_pct / 100)::INT AS prediction)
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM model_scores)
)
GROUP BY run_id, model, threshold_pct"""

THRESHOLD_FOR_RECALL_SQL = f"""
SELECT run_id, model, recall_target_pct, risk_probability AS min_score, tp, fp, tp / positives AS recall_positive,
    tp / (tp + fp) AS precision_positive, fp_saldo_expuesto
FROM (SELECT *, unnest([80, 90, 95, 99]) AS recall_target_pct FROM {_SCORE_THRESHOLDS})
WHERE positives > 0 AND 100 * tp >= recall_target_pct * positives
QUALIFY row_number() OVER (PARTITION BY run_id, model, recall_target_pct ORDER BY risk_probability DESC) = 1"""


def _model_scores_sql(model: str) -> str:
    outcome_expr = (
        "if(actual_label = prediction, 't', 'f') || if(prediction = 1, 'p', 'n')"
    )
    return f"(SELECT *, {outcome_expr} AS outcome FROM model_scores WHERE model = '{model}')"


MODEL_AGREEMENT_SQL = f"""
SELECT run_id, coalesce(logistic.outcome, 'unscored') AS logistic_outcome,
    coalesce(forest.outcome, 'unscored') AS forest_outcome, count(*) AS registros,
    avg(abs(logistic.risk_probability - forest.risk_probability)) AS mean_probability_gap
FROM {_model_scores_sql("logistic_regression")} AS logistic
FULL JOIN {_model_scores_sql("random_forest")} AS forest USING (run_id, record_key)
GROUP BY ALL"""

SCORE_CALIBRATION_SQL = """
SELECT run_id, model, count(*) AS test_rows, avg(risk_probability) AS mean_probability, avg(actual_label) AS risk_rate,
    avg(pow(risk_probability - actual_label, 2)) AS brier_score, avg(abs(bin_gap)) AS calibration_error,
    coalesce(sum(risk_probability * valor_saldo_total), 0) AS expected_risk_saldo,
    coalesce(sum(valor_saldo_total) FILTER (actual_label = 1), 0) AS risk_saldo
FROM (
    SELECT *, avg(risk_probability - actual_label) OVER bin AS bin_gap
    FROM model_scores WINDOW bin AS (PARTITION BY run_id, model, least(floor(risk_probability * 10), 9))
)
GROUP BY run_id, model"""

SCORE_DECILES_SQL = f"""
SELECT *, {safe_divide_sql("sum(risk_rows) OVER (own ORDER BY decile)", "sum(risk_rows) OVER own")} AS cumulative_recall
FROM (
    SELECT run_id, model, decile, count(*) AS registros, sum(actual_label)::BIGINT AS risk_rows,
        avg(actual_label) AS risk_rate, min(risk_probability) AS min_probability,
        avg(risk_probability) AS mean_probability, sum(valor_saldo_total) AS saldo_total
    FROM (
        SELECT *, row_number() OVER (own ORDER BY risk_probability DESC, record_key) AS place,
            (1 + 10 * (place - 1) // count(*) OVER own)::INT AS decile
        FROM model_scores WINDOW own AS (PARTITION BY run_id, model)
    )
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY run_id, model)"""

_RUN_RECORDS_SUBQUERY = f"""(
    SELECT run_id, {record_key_sql("n", "key_salt")} AS record_key, tipo_de_obligacion, tipo_de_sujeto, sexo,
        valor_saldo_total AS balance
    FROM {NUMBERED_ROWS} JOIN model_runs USING (anio, mes))"""

COLLECTIONS_WORKLIST_SQL = f"""
SELECT run_id, model, tipo_de_obligacion,
    (row_number() OVER (
        PARTITION BY run_id, model, tipo_de_obligacion ORDER BY risk_probability * balance DESC, record_key
    ))::INT AS priority,
    record_key, risk_probability, balance AS valor_saldo_total, risk_probability * balance AS saldo_at_risk
FROM model_scores JOIN {_RUN_RECORDS_SUBQUERY} USING (run_id, record_key)
WHERE prediction = 1 AND balance > 0
QUALIFY priority <= 100"""

SEGMENT_MODEL_QUALITY_SQL = f"""
WITH traced AS (SELECT * FROM model_scores LEFT JOIN {_RUN_RECORDS_SUBQUERY} USING (run_id, record_key))
""" + union_all_sql(
    f"""SELECT run_id, model, '@' AS column_name, @ AS value, {_OUTCOMES}, {_PRECISION_AND_RECALL}
    FROM traced GROUP BY run_id, model, @""",
    ("tipo_de_obligacion", "tipo_de_sujeto", "sexo"),
)
