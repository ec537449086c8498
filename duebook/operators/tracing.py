"""Join anonymised scores back to their trusted zone records. Requires access to the run's salt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.cluster.session import get_shuffle_partitions
from duebook.cluster.skew import top_n_per_group, join_lookup
from duebook.cluster.workspace import materialise
from duebook.functions.keys import record_key
from duebook.functions.periods import in_periods, get_distinct_periods
from duebook.operators.evaluation import (
    OUTCOME_COLUMNS,
    PRECISION_AND_RECALL,
    prediction_metrics,
)
from duebook.operators.modelling import anonymise, number_occurrences
from duebook.schema import PERIOD_COLUMNS, RUN_MODEL_KEY, SCORE_COLUMNS

SEGMENT_COLUMNS = ("tipo_de_obligacion", "tipo_de_sujeto", "sexo")
WORKLIST_LENGTH = 100

_RECORD_JOIN_KEY = ["packed_key", "run_id"]


def join_scores_to_records(
    scores_df: DataFrame,
    runs_df: DataFrame,
    labelled_df: DataFrame,
    predictors: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each score to the ``predictors`` of its source row in ``labelled_df``.

    Record keys for each run's period are recomputed from the run's salt. Only periods of runs with scores are read,
    and occurrences are numbered once per period, even if several runs share it. Score keys are shuffled as binary,
    which halves their size, and source row keys are not shuffled at all.
    """
    scored_runs_df = materialise(
        runs_df.join(scores_df.select("run_id").distinct(), "run_id", "left_semi"),
        "runs",
    )
    numbered_df = number_occurrences(
        labelled_df.filter(in_periods(get_distinct_periods(scored_runs_df))),
        predictors,
        keep=PERIOD_COLUMNS,
    )
    run_rows_df = join_lookup(
        numbered_df,
        scored_runs_df.select("run_id", "key_salt", *PERIOD_COLUMNS),
        PERIOD_COLUMNS,
    )
    records_df = _records_by_key(run_rows_df, predictors)

    # Hash malformed keys with MD5: the shorter digest never matches and, unlike null, does not skew the join.
    key = F.col("record_key")
    hex_key = F.when(key.rlike(r"\A[0-9a-f]{64}\z"), key).otherwise(F.md5(key))
    keyed_scores_df = scores_df.select(
        *SCORE_COLUMNS, F.unhex(hex_key).alias("packed_key")
    )
    return keyed_scores_df.join(records_df, _RECORD_JOIN_KEY, how).drop("packed_key")


def _records_by_key(run_rows_df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Return each row's key, run ID and ``predictors``, pre-partitioned for a join on key and run ID.

    Digests do not compress, but their short, repetitive inputs do. The key is therefore used only as the
    partitioning expression: its inputs are shuffled, and it is recomputed after the shuffle.
    """

    def to_binary_key(key: Column) -> Column:
        # Keys are never null. Making that explicit stops Spark from recomputing each digest for a null check.
        return F.coalesce(F.unhex(key), F.lit(b""))

    salt = F.col("key_salt")
    partition_key = to_binary_key(record_key(F.col("stem"), F.col("occurrence"), salt))
    projected_df = run_rows_df.select(
        "occurrence", *predictors, "stem", "run_id", "key_salt"
    )
    # Without an explicit count, AQE would coalesce partitions by compressed size and each task would sort more rows.
    shuffled_df = projected_df.repartition(
        get_shuffle_partitions(run_rows_df.sparkSession), partition_key, "run_id"
    )
    return (
        anonymise(shuffled_df, salt)
        .withColumn("packed_key", to_binary_key(F.col("record_key")))
        .select(*_RECORD_JOIN_KEY, *predictors)
    )


def collections_worklist(
    scores_df: DataFrame,
    runs_df: DataFrame,
    labelled_df: DataFrame,
    top_n: int = WORKLIST_LENGTH,
) -> DataFrame:
    """Return the ``top_n`` flagged obligations by balance at risk for each run, model and product.

    A large product is never sorted in a single task, regardless of ``top_n``.
    """
    flagged_df = scores_df.filter(F.col("prediction") == 1)
    joined_df = join_scores_to_records(
        flagged_df, runs_df, labelled_df, ["tipo_de_obligacion", "valor_saldo_total"]
    )
    at_risk_df = joined_df.filter(F.col("valor_saldo_total") > 0).withColumn(
        "saldo_at_risk", F.col("risk_probability") * F.col("valor_saldo_total")
    )
    group_cols = (*RUN_MODEL_KEY, "tipo_de_obligacion")
    output_cols = (
        "record_key",
        "risk_probability",
        "valor_saldo_total",
        "saldo_at_risk",
    )
    order_by = [F.desc("saldo_at_risk"), "record_key"]
    ranked_df = top_n_per_group(
        at_risk_df.select(*group_cols, *output_cols),
        group_cols,
        order_by,
        "priority",
        top_n,
    )
    return ranked_df.select(*group_cols, "priority", *output_cols)


def segment_model_quality(
    scores_df: DataFrame,
    runs_df: DataFrame,
    labelled_df: DataFrame,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute confusion matrix counts, precision and recall per value of each of ``segment_cols``.

    Scores with no matching source row are grouped under null.
    """
    joined_df = join_scores_to_records(
        scores_df, runs_df, labelled_df, segment_cols, "left"
    )
    outcome_keys = [*RUN_MODEL_KEY, "actual_label", "prediction"]
    counts_df = joined_df.groupBy(*outcome_keys, *segment_cols).count()
    unpivoted_df = counts_df.unpivot(
        [*outcome_keys, "count"], list(segment_cols), "column_name", "value"
    )
    group_cols = (*RUN_MODEL_KEY, "column_name", "value")
    return prediction_metrics(unpivoted_df, group_cols, "count").select(
        *group_cols, *OUTCOME_COLUMNS, *PRECISION_AND_RECALL
    )
