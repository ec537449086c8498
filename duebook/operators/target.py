"""Risk labelling, and reports for comparing candidate label definitions.

The label classifies an obligation at its cut-off date. It is not a forecast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.measures import (
    count_rows,
    share_within,
    total_arrears,
    total_balance,
)
from duebook.functions.risk import (
    code_or_missing,
    has_special_code,
    is_active,
    is_flagged,
    risk_class,
)
from duebook.schema import CODE_COLUMNS, LABEL_COLUMN, LEAKAGE_COLUMNS
from duebook.settings import (
    ANY_ARREARS_RULE,
    DAYS_30_RULE,
    EXPERIMENTAL_RULE,
    CombinedTarget,
    TargetRule,
)


def labelled_rows(
    trusted_df: DataFrame, rule: TargetRule = EXPERIMENTAL_RULE
) -> DataFrame:
    """Filter to active rows without the special code and add the label column."""
    return trusted_df.filter(is_active() & ~has_special_code()).withColumn(
        LABEL_COLUMN, is_flagged(rule).cast("int")
    )


def label_distribution(labelled_df: DataFrame, run_id: str) -> DataFrame:
    """Return the count and fraction of rows for each label."""
    counts_df = labelled_df.groupBy(LABEL_COLUMN).count()
    return counts_df.select(
        F.lit(run_id).alias("run_id"),
        LABEL_COLUMN,
        "count",
        share_within("count").alias("pct"),
    )


def label_rate_by_code(labelled_df: DataFrame) -> DataFrame:
    """Compute the risk rate per code value, to help identify useful predictors and target leakage."""
    unpivoted_df = labelled_df.select(
        LABEL_COLUMN, *map(code_or_missing, CODE_COLUMNS)
    ).unpivot(LABEL_COLUMN, list(CODE_COLUMNS), "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.col("column_name").isin(*LEAKAGE_COLUMNS).alias("is_leakage"),
        F.count("*").alias("registros"),
        F.sum(LABEL_COLUMN).alias("risk_rows"),
    )
    return counts_df.withColumn("risk_rate", F.col("risk_rows") / F.col("registros"))


def compare_target_rules(
    trusted_df: DataFrame,
    rules: Sequence[TargetRule] = (EXPERIMENTAL_RULE, ANY_ARREARS_RULE, DAYS_30_RULE),
) -> DataFrame:
    """Summarise active rows by target rule and risk class.

    ``changed_rows`` counts the rows whose class differs from the baseline, which is the first rule.
    """
    amount_cols = ("valor_saldo_total", "valor_mora_total")
    classified_df = (
        trusted_df.filter(is_active())
        .groupBy(*[risk_class(rule).alias(rule.name) for rule in rules])
        .agg(
            F.count("*").alias("copies"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )
        .withColumn("baseline", F.col(rules[0].name))
    )
    totals_df = (
        classified_df.unpivot(
            ["baseline", "copies", *amount_cols],
            [rule.name for rule in rules],
            "target_rule",
            "risk_class",
        )
        .groupBy("target_rule", "risk_class")
        .agg(
            count_rows("copies").alias("registros"),
            total_balance(),
            total_arrears(),
            count_rows("copies", F.col("risk_class") != F.col("baseline")).alias(
                "changed_rows"
            ),
        )
    )
    share = share_within("registros", "target_rule").alias("pct_registros")
    return totals_df.select(
        "target_rule",
        "risk_class",
        "registros",
        share,
        "saldo_total",
        "mora_total",
        "changed_rows",
    )


def signal_overlap(labelled_df: DataFrame, target: CombinedTarget) -> DataFrame:
    """Report how often each combination of the target's signals occurs, and how it is currently labelled."""
    combinations_df = labelled_df.groupBy(
        *[is_flagged(signal).alias(signal.name) for signal in target.signals]
    ).agg(
        F.count("*").alias("registros"),
        F.sum(LABEL_COLUMN).alias("risk_rows"),
        total_balance(),
        total_arrears(),
    )
    return combinations_df.withColumn("pct_registros", share_within("registros"))
