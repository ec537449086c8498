"""Tests for labels, hashed record keys, train/test splits, sampling, class weights and predictor validation."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from duebook.functions.keys import assign_split
from duebook.functions.periods import Period
from duebook.functions.risk import delinquency_bucket
from duebook.operators import modelling
from duebook.operators.predictors import predictor_screen
from duebook.operators.profiling import count_values
from duebook.operators.target import labelled_rows
from duebook.operators.validation import delinquency_buckets
from duebook.queries import labels
from duebook.queries.inputs import TRUSTED
from duebook.schema import (
    LABEL_COLUMN,
    LEAKAGE_COLUMNS,
    PERIOD_COLUMNS,
    PERSONAL_COLUMNS,
    PREDICTORS,
)
from duebook.settings import CombinedTarget, Experiment
from tests.helpers import assert_same_rows, trusted_row, trusted_table


def test_default_label_rule(spark):
    expected = {
        (0, 0.0): 0,
        (29, 0.0): 0,
        (30, 0.0): 1,
        (0, 0.01): 1,
        (1000, 0.0): 1,
        (None, 5.0): 1,
        (None, None): 0,
    }
    cases = [*expected, (999, 0.0), (999, 500.0)]
    rows = [
        trusted_row(numero_dias_mora=days, valor_mora_total=arrears)
        for days, arrears in cases
    ]
    labelled_df = labelled_rows(
        trusted_table(
            spark, *rows, trusted_row(numero_dias_mora=60, credito_cerrado=True)
        )
    )
    assert {
        (row.numero_dias_mora, row.valor_mora_total): row.label
        for row in labelled_df.collect()
    } == expected


def test_combined_target_requires_all_three_conditions(spark):
    cases = [(5, "late", "E"), (0, "LATE", "E"), (5, "FINE", "E"), (5, "LATE", None)]
    rows = [
        trusted_row(numero_dias_mora=days, sub_estado=state, calificacion=rating)
        for days, state, rating in cases
    ]
    labelled_df = labelled_rows(
        trusted_table(spark, *rows), CombinedTarget(["Late"], ["E"]).rule
    )
    assert [row.label for row in labelled_df.collect()] == [1, 0, 0, 0]


def test_delinquency_bucket_boundaries(spark):
    expected = {
        -1: "000",
        0: "000",
        1: "001_030",
        30: "001_030",
        31: "031_060",
        60: "031_060",
        61: "061_090",
    }
    expected |= {
        90: "061_090",
        91: "091_180",
        180: "091_180",
        181: "181_mas",
        999: "999_especial",
        None: "181_mas",
    }
    trusted_df = trusted_table(
        spark, *[trusted_row(numero_dias_mora=days) for days in expected]
    )
    assert (
        dict(trusted_df.select("numero_dias_mora", delinquency_bucket()).collect())
        == expected
    )
    counts = dict(
        delinquency_buckets(trusted_df, null_bucket="sin_dato")
        .select("bucket_dias_mora", "registros")
        .collect()
    )
    assert (counts["sin_dato"], counts["181_mas"]) == (1, 1)


def test_experiment_filters_periods_and_reports_selection_in_summary(spark):
    experiment = Experiment(periods=[Period.parse("2026-02")], predictors=["sexo"])
    split_df = modelling.build_split_frame(
        trusted_table(spark, trusted_row(), trusted_row(mes=2)), experiment
    )
    summary = dict(modelling.split_summary(split_df, experiment).collect())
    assert (summary["total_model_rows"], summary["periods"], summary["predictors"]) == (
        "1",
        "2026-02",
        "sexo",
    )


def test_record_keys_number_duplicates_in_label_order(spark):
    trusted_df = trusted_table(
        spark,
        trusted_row(numero_dias_mora=45),
        trusted_row(),
        trusted_row(),
        trusted_row(mes=None),
    )
    model_df = modelling.model_frame(trusted_df, Experiment(salt="pepper"))
    expected = {"1|2026|3|1": 0, "1|2026|3|2": 0, "1|2026|3|3": 1, "1|2026||1": 0}
    assert model_df.columns == ["record_key", LABEL_COLUMN, *PREDICTORS]
    assert dict(model_df.select("record_key", LABEL_COLUMN).collect()) == {
        hashlib.sha256(f"{raw_key}|pepper".encode()).hexdigest(): label
        for raw_key, label in expected.items()
    }


def test_keys_and_splits_are_independent_of_partitioning_and_predictors(
    spark, awkward_dir
):
    trusted_df = TRUSTED.read(spark, awkward_dir)
    split_df = modelling.build_split_frame(trusted_df.coalesce(1))
    assert_same_rows(
        modelling.build_split_frame(trusted_df.repartition(17)).collect(),
        split_df.collect(),
    )
    for predictors in ((), ("tipo_de_sujeto",)):
        subset_df = modelling.build_split_frame(trusted_df, predictors=predictors)
        assert_same_rows(
            subset_df.collect(), split_df.select(*subset_df.columns).collect()
        )


def test_sample_is_unbiased_by_label_period_product_and_split(spark, sample_dir):
    model_df = modelling.model_frame(
        TRUSTED.read(spark, sample_dir), keep=PERIOD_COLUMNS
    )
    model_pdf = model_df.withColumn(
        "side", assign_split(F.col("record_key"), 0.3)
    ).toPandas()
    model_pdf["kept"] = model_pdf.record_key.isin(
        labels.stratified_sample(spark, sample_dir).toPandas().record_key
    )
    for group_columns in ([], list(PERIOD_COLUMNS), ["tipo_de_obligacion"], ["side"]):
        for _, is_sampled in model_pdf.groupby(
            [LABEL_COLUMN, *group_columns], dropna=False
        ).kept:
            assert (
                abs(is_sampled.sum() - len(is_sampled) / 10)
                <= 1.5 * math.sqrt(len(is_sampled)) + 2
            )


def test_sample_is_subset_of_model_rows_determined_by_seed(spark, awkward_dir):
    model_df = modelling.model_frame(
        TRUSTED.read(spark, awkward_dir).repartition(5)
    ).select("record_key", LABEL_COLUMN)
    sample = set(labels.stratified_sample(spark, awkward_dir).collect())
    assert set() < sample < set(model_df.collect())
    assert (
        set(modelling.stratified_sample(model_df, 0.1, Experiment().seed).collect())
        == sample
    )
    assert set(modelling.stratified_sample(model_df, 0.1, seed=1).collect()) != sample


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([0, 0, 0, 45], [(0, 3, 2 / 3, 2.0), (1, 1, 2.0, 2.0)]),
        ([0, 0], [(0, 2, 1.0, 2.0), (1, 0, 1.0, 0.0)]),
    ],
)
def test_class_weights_balance_observed_labels(spark, days, expected):
    train_df = labelled_rows(
        trusted_table(spark, *[trusted_row(numero_dias_mora=value) for value in days])
    )
    assert_same_rows(modelling.class_weights(train_df).collect(), expected)


def test_personal_and_leakage_columns_are_rejected_and_named_in_error(spark):
    trusted_df = trusted_table(spark, trusted_row())
    for column in (LABEL_COLUMN, *PERSONAL_COLUMNS, *LEAKAGE_COLUMNS):
        with pytest.raises(ValueError, match=f"(personal data|label away): {column}$"):
            Experiment(predictors=["sexo", column])
    with pytest.raises(
        ValueError, match="personal data: identificacion6.*label away: estado"
    ):
        predictor_screen(trusted_df, ["estado", "identificacion6"])
    with pytest.raises(ValueError, match="personal data: nombre_completo"):
        modelling.model_frame(trusted_df, predictors=["nombre_completo"])
    with pytest.raises(ValueError, match="personal data: nombre_completo"):
        count_values(trusted_df, ["nombre_completo"])


def test_error_lists_missing_predictors(spark):
    with pytest.raises(
        ValueError, match="lacks these predictors: moneda, edad_cliente"
    ):
        modelling.model_frame(
            trusted_table(spark, trusted_row()).drop("edad_cliente", "moneda")
        )


@pytest.mark.parametrize(
    "choice",
    [
        {"run_id": "../other"},
        {"run_id": ""},
        {"test_size": 1.0},
        {"sample_fraction": 0},
        {"predictors": ["colour"]},
    ],
)
def test_invalid_experiment_settings_are_rejected(choice):
    with pytest.raises(ValueError):
        Experiment(**choice)


def test_experiment_repr_omits_salt():
    # Dummy salt, not a real secret.
    assert "pepper" not in repr(Experiment(salt="pepper"))
