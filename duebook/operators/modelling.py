"""Build the anonymised modelling table, its train/test split and the class weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.session import SKEW_THRESHOLD_ROWS, get_shuffle_partitions
from duebook.cluster.skew import with_row_number
from duebook.functions.keys import (
    TEST,
    TRAIN,
    is_sampled,
    natural_key,
    record_key,
    assign_split,
)
from duebook.functions.measures import count_rows
from duebook.functions.periods import in_periods
from duebook.functions.risk import code_or_missing, is_non_empty, is_flagged
from duebook.operators.predictors import validate_predictors
from duebook.operators.reshape import explode_metrics, explode_records
from duebook.operators.target import labelled_rows
from duebook.schema import (
    CATEGORICAL_PREDICTORS,
    LABEL_COLUMN,
    PERIOD_COLUMNS,
    PREDICTORS,
    SPECIAL_DAYS_CODE,
)
from duebook.settings import DEFAULT_EXPERIMENT, CombinedTarget, Experiment


def predictor_columns(names: Sequence[str] = PREDICTORS) -> list[Column]:
    """Return model input columns, mapping categorical nulls to the missing category and keeping numeric nulls."""
    return [
        code_or_missing(name) if name in CATEGORICAL_PREDICTORS else F.col(name)
        for name in names
    ]


def number_occurrences(
    labelled_df: DataFrame, predictors: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's natural key (``stem``), ``occurrence`` number, label, ``predictors`` and ``keep`` columns.

    Rows with the same key are ordered by the label and all predictors. Predictors after the last requested
    one only break ties between otherwise identical rows, so they are pruned before the shuffle.
    """
    validate_predictors(labelled_df, predictors)
    if not predictors and not keep:
        return _number_by_label(labelled_df)
    sort_predictors = PREDICTORS[
        : max((PREDICTORS.index(name) + 1 for name in predictors), default=0)
    ]
    keyed_df = labelled_df.select(
        natural_key().alias("stem"),
        LABEL_COLUMN,
        *predictor_columns(sort_predictors),
        *keep,
    )
    numbered_df = with_row_number(
        keyed_df, ["stem"], [LABEL_COLUMN, *sort_predictors, *keep], "occurrence"
    )
    return numbered_df.select("stem", "occurrence", LABEL_COLUMN, *predictors, *keep)


def _number_by_label(labelled_df: DataFrame) -> DataFrame:
    """Number label-only rows from two counts per obligation instead of sorting. Healthy rows come first.

    Occurrence numbers for skewed keys are generated in chunks across several tasks.
    """
    spark = labelled_df.sparkSession
    chunk_size = SKEW_THRESHOLD_ROWS.of(spark)
    counts_df = labelled_df.groupBy(natural_key().alias("stem")).agg(
        F.count("*").alias("size"),
        F.count_if(F.col(LABEL_COLUMN) == 0).alias("healthy"),
    )
    non_skewed_df = counts_df.filter(F.col("size") <= chunk_size).withColumn(
        "start", F.lit(1)
    )
    skewed_df = counts_df.filter(F.col("size") > chunk_size).selectExpr(
        "*", f"explode(sequence(1, size, {chunk_size})) AS start"
    )
    chunks_df = non_skewed_df.unionByName(
        skewed_df.repartition(get_shuffle_partitions(spark), "stem", "start")
    )
    numbered_df = chunks_df.selectExpr(
        "*",
        f"explode(sequence(start, least(start + {chunk_size - 1}, size))) AS occurrence",
    )
    return numbered_df.selectExpr(
        "stem", "occurrence", f"int(occurrence > healthy) AS {LABEL_COLUMN}"
    )


def anonymise(numbered_df: DataFrame, salt: Column | str) -> DataFrame:
    """Replace the ``stem`` and ``occurrence`` columns from :func:`number_occurrences` with a ``record_key``."""
    key = record_key(F.col("stem"), F.col("occurrence"), salt)
    return numbered_df.select(key, "*").drop("stem", "occurrence")


def _select_model_rows(trusted_df: DataFrame, experiment: Experiment) -> DataFrame:
    filtered_df = (
        trusted_df
        if experiment.periods is None
        else trusted_df.filter(in_periods(experiment.periods))
    )
    return labelled_rows(filtered_df, experiment.target)


def model_frame(
    trusted_df: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    predictors: Sequence[str] = PREDICTORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the rows eligible for modelling, with a unique anonymised key, the label and allowed predictors.

    A row's key does not depend on the requested ``predictors``. Columns in ``keep`` are passed through.
    """
    return anonymise(
        number_occurrences(
            _select_model_rows(trusted_df, experiment), predictors, keep
        ),
        experiment.salt,
    )


def combined_labels(
    trusted_df: DataFrame,
    target: CombinedTarget,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Return each model row with the combined target's signals and the resulting label.

    Rows have the same key and original label as in :func:`model_frame`, so the two can be joined.
    """
    signals = {signal.name: is_flagged(signal) for signal in target.signals}
    labelled_df = _select_model_rows(trusted_df, experiment).withColumns(
        {**signals, "combined_label": is_flagged(target.rule).cast("int")}
    )
    output_cols = [*PERIOD_COLUMNS, *signals, "combined_label"]
    return anonymise(
        number_occurrences(labelled_df, PREDICTORS, output_cols), experiment.salt
    ).select("record_key", LABEL_COLUMN, *output_cols)


def stratified_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, giving both labels the same sampling rate."""
    return (
        df
        if fraction >= 1
        else df.filter(is_sampled(F.col("record_key"), fraction, seed))
    )


def build_split_frame(
    trusted_df: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Return the experiment's model rows with a ``side`` column assigning each to ``train`` or ``test``."""
    sampled_df = stratified_sample(
        model_frame(trusted_df, experiment, predictors),
        experiment.sample_fraction,
        experiment.seed,
    )
    return sampled_df.withColumn(
        "side", assign_split(F.col("record_key"), experiment.test_size)
    )


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    return split_df.filter(F.col("side") == split_name)


def split_counts() -> list[Column]:
    """Return aggregate expressions for the ``train_rows`` and ``test_rows`` counts."""
    return [
        F.count_if(F.col("side") == split_name).alias(f"{split_name}_rows")
        for split_name in (TRAIN, TEST)
    ]


def split_overlap(
    trusted_df: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count, per label, the test rows whose obligation or debtor also appears in the training set.

    The split is by row, and most obligations appear several times in a multi-month zone. More overlap means
    more leakage: test metrics reward memorising known obligations instead of generalising to new ones.
    """
    entity_cols = {"obligation": "numero_de_obligacion", "debtor": "identificacion6"}
    model_df = model_frame(trusted_df, experiment, keep=list(entity_cols.values()))
    is_test = assign_split(F.col("record_key"), experiment.test_size) == TEST
    aliased_cols = [
        F.col(column).alias(entity) for entity, column in entity_cols.items()
    ]
    test_label = F.col("test_label")
    entities_df = (
        model_df.select(
            F.when(is_test, F.col(LABEL_COLUMN)).alias("test_label"), *aliased_cols
        )
        .unpivot("test_label", list(entity_cols), "unit", "member")
        .groupBy("member", "unit")
        .agg(
            (F.bool_or(test_label.isNull()) & is_non_empty("member")).alias("in_train"),
            F.array(F.count_if(test_label == 0), F.count_if(test_label == 1)).alias(
                "per_label"
            ),
        )
    )
    counts_df = (
        entities_df.select(
            "unit", "in_train", F.posexplode("per_label").alias(LABEL_COLUMN, "copies")
        )
        .filter(F.col("copies") > 0)
        .groupBy("unit", LABEL_COLUMN)
        .agg(
            count_rows("copies").alias("test_rows"),
            count_rows("copies", F.col("in_train")).alias("overlap_rows"),
        )
    )
    return counts_df.withColumn(
        "overlap_share", F.col("overlap_rows") / F.col("test_rows")
    )


def class_weights(train_df: DataFrame) -> DataFrame:
    """Compute balanced class weights for both labels. A label with no rows gets weight 1."""
    counts_df = train_df.agg(
        F.count_if(F.col(LABEL_COLUMN) == 0).alias("healthy"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("risky"),
    )
    healthy_count = F.col("healthy")
    risky_count = F.col("risky")
    label_count = F.col("train_rows")
    num_classes = F.sign(healthy_count) + F.sign(risky_count)
    weight = F.coalesce(
        F.try_divide(healthy_count + risky_count, label_count * num_classes), F.lit(1.0)
    )
    label_records = explode_records(
        [
            {LABEL_COLUMN: 0, "train_rows": healthy_count},
            {LABEL_COLUMN: 1, "train_rows": risky_count},
        ]
    )
    return counts_df.select(label_records, healthy_count, risky_count).select(
        LABEL_COLUMN,
        label_count,
        weight.alias("class_weight"),
        (weight * label_count).alias("weighted_rows"),
    )


def split_summary(split_df: DataFrame, experiment: Experiment) -> DataFrame:
    """Build a training run's audit record: row counts, settings, target rule, scope and any filters or sampling."""
    audit_fields = {
        "run_id": experiment.run_id,
        "total_model_rows": F.col("train_rows") + F.col("test_rows"),
        "train_rows": F.col("train_rows"),
        "test_rows": F.col("test_rows"),
        "seed": experiment.seed,
        "test_size": str(experiment.test_size),
        "rf_trees": experiment.models.rf_trees,
        "rf_max_depth": experiment.models.rf_max_depth,
        "lr_max_iter": experiment.models.lr_max_iter,
        f"excluded_numero_dias_mora_{SPECIAL_DAYS_CODE}": True,
        "target_rule": experiment.target.description,
        # Consumers of the audit record depend on these exact strings.
        "target_status": "experimental_pending_business_validation",
        "scope": "classification_at_cutoff_not_future_prediction",
    }
    if experiment.periods is not None:
        audit_fields["periods"] = " ".join(
            f"{year}-{month:02}" for year, month in experiment.periods
        )
    if set(experiment.predictors) != set(PREDICTORS):
        audit_fields["predictors"] = " ".join(experiment.predictors)
    if experiment.sample_fraction < 1:
        audit_fields["sample_fraction"] = str(experiment.sample_fraction)
    return split_df.agg(*split_counts()).select(explode_metrics(audit_fields))
