"""DuckDB reference SQL for the queries in :mod:`duebook.queries.features`."""

from __future__ import annotations

from duebook.queries.common_sql import SPLIT_ROWS, expand_template, union_all_sql
from duebook.schema import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

_FEATURE_CTES = f"""
WITH split AS {SPLIT_ROWS}, codes AS (
    {union_all_sql("SELECT record_key, side, '@' AS column_name, @ AS value FROM split", CATEGORICAL_PREDICTORS)}
), indexes AS (
    SELECT column_name, value,
        least(row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, value) - 1,
            count(*) FILTER (train_rows > 0) OVER (PARTITION BY column_name))::INT AS category_index,
        train_rows, test_rows
    FROM (
        SELECT column_name, value, count(*) FILTER (side = 'train') AS train_rows,
            count(*) FILTER (side = 'test') AS test_rows
        FROM codes GROUP BY ALL
    )
), slots AS (
    SELECT *, (row_number() OVER (
        ORDER BY list_position([{expand_template("'@'", CATEGORICAL_PREDICTORS)}], column_name), category_index
    ) - 1)::INT AS slot
    FROM (
        SELECT column_name, category_index, column_name || '=' || value AS slot_name FROM indexes WHERE train_rows > 0
        UNION ALL {union_all_sql(
            "SELECT '@', count(*), '@=__unknown' FROM indexes WHERE column_name = '@' AND train_rows > 0",
            CATEGORICAL_PREDICTORS,
        )}
    )
), hot AS (
    SELECT record_key, slot
    FROM codes JOIN indexes USING (column_name, value) JOIN slots USING (column_name, category_index)
), filled AS (
    SELECT record_key, side, {expand_template(
        "coalesce(@, (SELECT quantile_disc(@, 0.5) FROM split WHERE side = 'train'), 0)::DOUBLE AS @",
        NUMERIC_PREDICTORS,
    )} FROM split
), scaled AS (
    SELECT record_key, {expand_template(
        "coalesce(@ / (SELECT stddev_samp(@) FROM filled WHERE side = 'train' HAVING min(@) < max(@)), 0) AS @",
        NUMERIC_PREDICTORS,
    )} FROM filled
)"""

CATEGORY_INDEX_SQL = f"{_FEATURE_CTES} SELECT * FROM indexes"

ONE_HOT_ENCODE_SQL = f"""{_FEATURE_CTES}
SELECT record_key, (SELECT count(*) FROM slots)::INT AS width, list(slot ORDER BY slot) AS hot_positions
FROM hot GROUP BY record_key"""

SCALE_NUMERICS_SQL = f"{_FEATURE_CTES} SELECT * FROM scaled"

_NUMERIC_FEATURE_INDEX = f"""(
    (SELECT count(*) FROM slots) + list_position([{expand_template("'@'", NUMERIC_PREDICTORS)}], '@') - 1)::INT"""

ASSEMBLE_FEATURES_SQL = _FEATURE_CTES + "\nUNION ALL ".join(
    f"""SELECT '{model}' AS model, slot AS feature_index, slot_name AS feature_name,
        count(record_key) AS nonzero_rows, count(record_key)::DOUBLE AS total
    FROM slots LEFT JOIN hot USING (slot) GROUP BY ALL
    UNION ALL """
    + union_all_sql(
        f"SELECT '{model}', {_NUMERIC_FEATURE_INDEX}, '@', count(*) FILTER (@ <> 0), coalesce(sum(@), 0) FROM {numeric_cte}",
        NUMERIC_PREDICTORS,
    )
    for model, numeric_cte in (
        ("logistic_regression", "scaled"),
        ("random_forest", "filled"),
    )
)
