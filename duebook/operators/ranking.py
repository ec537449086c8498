"""Rank-based model metrics: exact curves, score thresholds and deciles.

A window partitioned by model would send all of a model's scores to a single task. Instead, scores
are range-partitioned into bands of roughly equal size. Each band is sorted independently and offset
by the totals of the higher bands. A score frequent enough to fill a band gets a dedicated band, which
needs no sort. Banding only distributes the work; scores are never rounded or binned in the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.cluster.session import SKEW_THRESHOLD_ROWS
from duebook.cluster.skew import join_lookup, with_row_number
from duebook.cluster.workspace import materialise
from duebook.functions.measures import ratio_or_zero, sum_or_zero
from duebook.operators.evaluation import (
    QUALITY_METRICS,
    prediction_aggregates,
    with_quality_metrics,
)
from duebook.operators.reshape import union_by_name
from duebook.schema import RUN_MODEL_KEY

RECALL_TARGETS = (80, 90, 95, 99)

_SCORE_COLUMN = "risk_probability"
# The band comes first because sorts are fastest when the leading key has high cardinality.
_BAND_KEY = ("band", *RUN_MODEL_KEY)
# Beyond this cap, bands grow in size rather than number, which keeps the sample under a million values.
_MAX_BANDS = 2**16
_SAMPLES_PER_BAND = 12


def _assign_score_bands(scores: DataFrame) -> DataFrame:
    """Add ``band``, which increases with the score, and ``level``, which flags bands holding a single frequent score.

    The number of bands depends on the row count, not on the cluster size.
    """
    # Adding zero normalises -0.0, which would otherwise sort below 0.0.
    scores = scores.withColumn(_SCORE_COLUMN, F.col(_SCORE_COLUMN) + 0.0)
    row_count = scores.count()
    num_bands = min(
        math.ceil(row_count / SKEW_THRESHOLD_ROWS.of(scores.sparkSession)), _MAX_BANDS
    )
    sample = []
    if num_bands > 1:
        sample_df = scores.select(_SCORE_COLUMN).sample(
            min(1.0, num_bands * _SAMPLES_PER_BAND / row_count), seed=0
        )
        sample = sample_df.dropna().toArrow()[_SCORE_COLUMN].sort().to_pylist()
    hot_scores = {
        score for score, count in Counter(sample).items() if count >= _SAMPLES_PER_BAND
    }
    upper_bounds = [math.nextafter(score, math.inf) for score in hot_scores]
    splits = sorted(
        {
            -math.inf,
            0.0,
            *sample[_SAMPLES_PER_BAND::_SAMPLES_PER_BAND],
            *hot_scores,
            *upper_bounds,
            math.inf,
        }
    )
    hot_band_ids = ", ".join(
        str(band)
        for band, lower_bound in enumerate(splits)
        if lower_bound in hot_scores
    )
    banded_df = Bucketizer(
        splits=splits, inputCol=_SCORE_COLUMN, outputCol="band"
    ).transform(scores)
    return banded_df.withColumn(
        "level",
        F.expr(f"int(band) IN ({hot_band_ids})") if hot_scores else F.lit(False),
    )


def _sum_over_higher_bands(col_name: str) -> Column:
    window = (
        Window.partitionBy(*RUN_MODEL_KEY)
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(col_name).over(window), F.lit(0))


def _sum_over_all_bands(col_name: str) -> Column:
    return F.sum(col_name).over(Window.partitionBy(*RUN_MODEL_KEY))


def score_curve(
    scores: DataFrame,
    totals: Mapping[str, Column] | None = None,
    **extra_measures: Column,
) -> DataFrame:
    """Aggregate ``scores`` to one row per run, model and distinct score.

    The measures are ``positives``, ``negatives`` and any ``extra_measures``. Each is also returned as
    ``flagged_<measure>``, the cumulative sum at or above the score, and as ``all_<measure>``, the model total.
    The sums or counts in ``totals`` are returned only as model totals, which needs no extra scan or shuffle.
    The aggregation, running sums and join share one shuffle by band. Rows in single-score bands skip that
    shuffle, since the band totals already give their point on the curve.
    """
    totals = totals or {}
    measures = {
        "positives": F.count_if(F.col("actual_label") == 1),
        "negatives": F.count_if(F.col("actual_label") == 0),
        **extra_measures,
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    banded_df = _assign_score_bands(scores)
    points_df = (
        banded_df.filter("NOT level")
        .repartition(*_BAND_KEY)
        .groupBy(*_BAND_KEY, _SCORE_COLUMN)
        .agg(*agg_exprs)
    )
    band_totals_df = banded_df.groupBy(*_BAND_KEY).agg(
        F.min(_SCORE_COLUMN).alias(_SCORE_COLUMN),
        *agg_exprs,
        *[total.alias(name) for name, total in totals.items()],
    )
    band_offsets_df = band_totals_df.select(
        *_BAND_KEY,
        *[F.col(name).alias(f"band_{name}") for name in (_SCORE_COLUMN, *measures)],
        *[_sum_over_higher_bands(name).alias(f"higher_{name}") for name in measures],
        *[
            _sum_over_all_bands(name).alias(f"all_{name}")
            for name in (*measures, *totals)
        ],
    )
    window = (
        Window.partitionBy(*_BAND_KEY)
        .orderBy(F.desc(_SCORE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals_df = points_df.withColumns(
        {f"running_{name}": F.sum(name).over(window) for name in measures}
    )
    return running_totals_df.join(band_offsets_df, list(_BAND_KEY), "right").select(
        *RUN_MODEL_KEY,
        *[
            F.coalesce(name, f"band_{name}").alias(name)
            for name in (_SCORE_COLUMN, *measures)
        ],
        *[
            F.expr(
                f"higher_{name} + coalesce(running_{name}, band_{name}) AS flagged_{name}"
            )
            for name in measures
        ],
        *[f"all_{name}" for name in (*measures, *totals)],
    )


def curve_areas(scores: DataFrame, **totals: Column) -> DataFrame:
    """Compute the exact ROC AUC, precision-recall AUC and any ``totals`` per run and model.

    Tied scores form a single curve point. Both areas are 0 if there are no positives, and 1 if there are no negatives.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp = F.col("flagged_positives")
    flagged = F.col("flagged_positives") + F.col("flagged_negatives")
    precision = tp / flagged
    previous_precision = F.coalesce(
        F.try_divide(tp - positives, flagged - positives - negatives), precision
    )
    sums_df = (
        score_curve(scores, totals)
        .groupBy(*RUN_MODEL_KEY)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.count("*").alias("curve_points"),
            F.sum(negatives * (tp - positives / 2)).alias("ordered_pairs"),
            F.sum(positives * (precision + previous_precision) / 2).alias(
                "precision_sum"
            ),
            *[F.max(f"all_{name}").alias(name) for name in totals],
        )
    )
    concordance = F.try_divide("ordered_pairs", positives.cast("double") * negatives)
    return sums_df.select(
        *RUN_MODEL_KEY,
        positives,
        negatives,
        "curve_points",
        F.coalesce(concordance, (positives > 0).cast("double")).alias("auc_roc"),
        ratio_or_zero(F.col("precision_sum"), positives).alias("auc_pr"),
        *totals,
    )


def metrics_table(scores: DataFrame) -> DataFrame:
    """Compute classification metrics, AUCs, confusion matrix counts and exposures per run and model.

    Exposures are omitted for scores without balances, such as published scores.
    """
    totals = prediction_aggregates(scores)
    test_rows_col, *outcome_and_exposure_cols = totals
    metrics_df = with_quality_metrics(curve_areas(scores, **totals))
    return metrics_df.select(
        *RUN_MODEL_KEY,
        test_rows_col,
        *QUALITY_METRICS,
        "auc_roc",
        "auc_pr",
        *outcome_and_exposure_cols,
    )


def model_ranking(metrics_df: DataFrame) -> DataFrame:
    """Rank each run's models from :func:`metrics_table` by ROC AUC, with deltas against the best model."""
    window = Window.partitionBy("run_id").orderBy(F.desc("auc_roc"), "model")
    deltas = {
        "auc_delta": "auc_roc",
        "fn_saldo_delta": "fn_saldo_expuesto",
        "fp_saldo_delta": "fp_saldo_expuesto",
    }
    return metrics_df.select(
        *RUN_MODEL_KEY,
        F.row_number().over(window).alias("auc_rank"),
        "auc_roc",
        *[
            (F.col(metric) - F.first(metric).over(window)).alias(name)
            for name, metric in deltas.items()
        ],
    )


def threshold_for_recall(
    scores: DataFrame, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest score threshold that meets each recall target (in percent), and report its false positives."""
    curve_df = score_curve(
        scores,
        healthy_balance=sum_or_zero("valor_saldo_total", F.col("actual_label") == 0),
    )
    tp, fp = F.col("tp"), F.col("fp")
    thresholds_df = (
        curve_df.filter(F.col("positives") > 0)
        .withColumn("recall_target_pct", F.explode(F.lit(list(targets))))
        .filter(
            F.col("flagged_positives") * 100
            >= F.col("all_positives") * F.col("recall_target_pct")
        )
        .groupBy(*RUN_MODEL_KEY, "recall_target_pct", "all_positives")
        .agg(
            F.max(_SCORE_COLUMN).alias("min_score"),
            F.max_by("flagged_positives", _SCORE_COLUMN).alias("tp"),
            F.max_by("flagged_negatives", _SCORE_COLUMN).alias("fp"),
            F.max_by("flagged_healthy_balance", _SCORE_COLUMN).alias(
                "fp_saldo_expuesto"
            ),
        )
    )
    return thresholds_df.select(
        *RUN_MODEL_KEY,
        "recall_target_pct",
        "min_score",
        tp,
        fp,
        (tp / F.col("all_positives")).alias("recall_positive"),
        (tp / (tp + fp)).alias("precision_positive"),
        "fp_saldo_expuesto",
    )


def score_deciles(scores: DataFrame) -> DataFrame:
    """Split each model's scores into deciles, highest first, and report the risk and balance of each.

    Bands that fall entirely within one decile contribute their pre-aggregated totals. Only rows in bands
    that cross a decile boundary (at most nine bands per model) are shuffled and ranked.
    """

    def rank_to_decile(rank: Column) -> Column:
        scaled_rank = (rank - 1) * 10
        row_count = F.col("all_rows")
        return (
            ((scaled_rank - scaled_rank % row_count) / row_count + 1)
            .cast("int")
            .alias("decile")
        )

    agg_exprs = [
        F.count("*").alias("registros"),
        F.sum("actual_label").alias("risk_rows"),
        F.min(_SCORE_COLUMN).alias("lowest"),
        F.sum(_SCORE_COLUMN).alias("score_sum"),
        F.sum("valor_saldo_total").alias("saldo"),
    ]
    banded_df = _assign_score_bands(scores)
    offset_cols = {
        "higher_rows": _sum_over_higher_bands("registros"),
        "all_rows": _sum_over_all_bands("registros"),
    }
    band_totals_df = materialise(
        banded_df.groupBy(*_BAND_KEY).agg(*agg_exprs).withColumns(offset_cols),
        "score-bands",
    )

    offset = F.col("higher_rows")
    crosses_boundary = rank_to_decile(offset + 1) != rank_to_decile(
        offset + F.col("registros")
    )
    whole_bands_df = band_totals_df.filter(~crosses_boundary).select(
        "*", rank_to_decile(offset + 1)
    )
    boundary_df = join_lookup(
        banded_df,
        band_totals_df.filter(crosses_boundary).select(*_BAND_KEY, *offset_cols),
        _BAND_KEY,
    )
    ranked_df = with_row_number(
        boundary_df, _BAND_KEY, [F.desc(_SCORE_COLUMN), "record_key"], "place"
    )
    split_bands_df = ranked_df.groupBy(
        *RUN_MODEL_KEY, rank_to_decile(offset + F.col("place"))
    ).agg(*agg_exprs)

    deciles_df = (
        union_by_name([whole_bands_df, split_bands_df])
        .groupBy(*RUN_MODEL_KEY, "decile")
        .agg(
            F.sum("registros").alias("registros"),
            F.sum("risk_rows").alias("risk_rows"),
            (F.sum("risk_rows") / F.sum("registros")).alias("risk_rate"),
            F.min("lowest").alias("min_probability"),
            (F.sum("score_sum") / F.sum("registros")).alias("mean_probability"),
            F.sum("saldo").alias("saldo_total"),
        )
    )
    window = Window.partitionBy(*RUN_MODEL_KEY)
    recall = ratio_or_zero(
        F.sum("risk_rows").over(window.orderBy("decile")),
        F.sum("risk_rows").over(window),
    )
    return deciles_df.withColumn("cumulative_recall", recall)
