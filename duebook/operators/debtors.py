"""The debtors behind the obligations. Their ids are grouped on but never shown.

One debtor, such as a guarantee fund, may stand behind a large share of the book.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import top_n_per_group, with_group_aggregates
from duebook.cluster.workspace import persist_result, materialise, temporary_tables
from duebook.functions.keys import obligation_key
from duebook.functions.risk import code_or_missing, is_active, is_non_empty
from duebook.schema import LABEL_COLUMN, OBLIGATION_KEY, PERIOD_COLUMNS
from duebook.settings import DEFAULT_SALT

DEBTOR_COLUMN = "identificacion6"

# 2**14 registers give a standard error of 0.8 %.
_SKETCH_BITS = 14


def debtor_concentration(
    trusted: DataFrame, tops: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Per cut-off: the share of the active balance that the largest debtors hold, and its Herfindahl index."""
    owed = trusted.filter(
        is_active()
        & (F.col("valor_saldo_total") > 0)
        & is_non_empty(DEBTOR_COLUMN)
        & is_non_empty("numero_de_obligacion")
    )
    debtors = (
        owed.groupBy("fecha_corte", DEBTOR_COLUMN, "numero_de_obligacion")
        .agg(F.max("valor_saldo_total").alias("saldo"))
        .groupBy("fecha_corte", DEBTOR_COLUMN)
        .agg(F.sum("saldo").alias("exposure"), F.count("*").alias("obligations"))
    )
    exposure = F.col("exposure")
    total = F.col("exposure_total")
    totals = debtors.groupBy("fecha_corte").agg(
        F.count("*").alias("debtors"),
        F.max("obligations").alias("max_obligations"),
        F.sum(exposure).alias("exposure_total"),
        F.sum(exposure * exposure).alias("squares"),
    )
    # Both branches read the same columns and so share their shuffles.
    largest = (
        top_n_per_group(
            debtors.drop(DEBTOR_COLUMN),
            ["fecha_corte"],
            [F.desc("exposure"), "obligations"],
            "place",
            max(tops),
        )
        .groupBy("fecha_corte")
        .agg(
            *[
                F.sum(F.when(F.col("place") <= top, exposure)).alias(f"top_{top}")
                for top in tops
            ]
        )
    )
    return totals.join(largest, "fecha_corte").select(
        "fecha_corte",
        "debtors",
        "max_obligations",
        total,
        *[(F.col(f"top_{top}") / total).alias(f"share_top_{top}") for top in tops],
        (F.col("squares") / total / total).alias("concentration_index"),
    )


@temporary_tables()
def preventive_watchlist(labelled: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """The healthy obligations of debtors who, in the same period, hold an obligation that is at risk.

    Each debtor is reduced to one risk share, so obligations are never paired.
    """
    used = labelled.filter(is_non_empty("numero_de_obligacion")).dropna(
        subset=list(PERIOD_COLUMNS)
    )
    judged = with_group_aggregates(
        used,
        OBLIGATION_KEY,
        at_risk=F.max(LABEL_COLUMN),
        saldo=F.max("valor_saldo_total"),
    )
    holdings = (
        judged.filter(is_non_empty(DEBTOR_COLUMN))
        .select(*OBLIGATION_KEY, DEBTOR_COLUMN, "at_risk", "saldo")
        .distinct()
    )
    listed = (
        with_group_aggregates(
            materialise(holdings, "holdings"),
            [DEBTOR_COLUMN, *PERIOD_COLUMNS],
            risk_share=F.avg("at_risk"),
        )
        .filter("at_risk = 0 AND risk_share > 0")
        .groupBy(*OBLIGATION_KEY)
        .agg(
            F.count("*").alias("troubled_debtors"),
            F.max("risk_share").alias("worst_risk_share"),
            F.max("saldo").alias("valor_saldo_total"),
        )
    )
    return persist_result(
        listed.select(obligation_key(salt), "*").drop("numero_de_obligacion")
    )


def distinct_debtors(trusted: DataFrame) -> DataFrame:
    """About how many debtors and obligations are active per cut-off, per product, per both and in all.

    The totals merge the finest groups' sketches, so no id is shuffled and none is counted twice.
    """
    counted = {
        "approx_debtors": DEBTOR_COLUMN,
        "approx_obligations": "numero_de_obligacion",
    }
    sketches = [
        F.hll_sketch_agg(
            F.when(is_non_empty(column), F.col(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in counted.items()
    ]
    finest = (
        trusted.filter(is_active())
        .groupBy("fecha_corte", code_or_missing("tipo_de_obligacion"))
        .agg(F.count("*").alias("registros"), *sketches)
    )
    return finest.cube("fecha_corte", "tipo_de_obligacion").agg(
        F.sum("registros").alias("registros"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in counted],
    )
