"""Column expressions that classify trusted rows as active, delinquent or risky."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schema import MISSING_CATEGORY, SPECIAL_DAYS_CODE
from duebook.settings import EXPERIMENTAL_RULE, TargetRule

# Inclusive upper bound on days past due for each ageing bucket. The names sort by severity.
_BUCKET_UPPER_BOUNDS = {
    "000": 0,
    "001_030": 30,
    "031_060": 60,
    "061_090": 90,
    "091_180": 180,
}
_OPEN_BUCKET = "181_mas"
_SPECIAL_BUCKET = "999_especial"
BUCKETS = (*_BUCKET_UPPER_BOUNDS, _OPEN_BUCKET, _SPECIAL_BUCKET)


def is_active() -> Column:
    return ~F.col("credito_cerrado")


def has_special_code() -> Column:
    """Check whether days past due equals the special code. Returns false for null."""
    return F.col("numero_dias_mora").eqNullSafe(SPECIAL_DAYS_CODE)


def is_non_empty(name: str) -> Column:
    """Check whether the string column ``name`` is neither null nor empty."""
    return F.col(name).isNotNull() & (F.col(name) != "")


def code_or_missing(name: str) -> Column:
    """Fill nulls in the code column ``name`` with ``MISSING_CATEGORY``."""
    return F.coalesce(F.col(name), F.lit(MISSING_CATEGORY)).alias(name)


def has_implausible_age() -> Column:
    return ~F.col("edad_cliente").between(18, 100)


def bucket_severity() -> Column:
    """Return the row's index in :data:`BUCKETS`. Null days past due map to the most severe regular bucket."""
    severity = F.when(has_special_code(), BUCKETS.index(_SPECIAL_BUCKET))
    for index, upper_bound in enumerate(_BUCKET_UPPER_BOUNDS.values()):
        severity = severity.when(F.col("numero_dias_mora") <= upper_bound, index)
    return severity.otherwise(BUCKETS.index(_OPEN_BUCKET))


def bucket_name(severity: Column) -> Column:
    return F.elt(severity + 1, *map(F.lit, BUCKETS))


def delinquency_bucket(null_bucket: str | None = None) -> Column:
    """Return the row's bucket name. Null days past due map to ``null_bucket`` if it is given."""
    name = bucket_name(bucket_severity())
    if null_bucket is not None:
        name = F.when(F.col("numero_dias_mora").isNull(), null_bucket).otherwise(name)
    return name.alias("bucket_dias_mora")


def is_flagged(rule: TargetRule = EXPERIMENTAL_RULE) -> Column:
    """Check whether the row matches ``rule``, treating a null result as false."""
    return F.coalesce(F.expr(rule.condition), F.lit(False))


def risk_class(rule: TargetRule = EXPERIMENTAL_RULE) -> Column:
    """Label rows ``risk`` or ``healthy``. Rows with the special code cannot be assessed and get ``special_999``."""
    return (
        F.when(has_special_code(), "special_999")
        .when(is_flagged(rule), "risk")
        .otherwise("healthy")
    )
