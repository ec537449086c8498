"""Tests for classifier quality on held-out data, logistic regression convergence and model persistence."""

from __future__ import annotations

import itertools
import time
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import functions as F

from duebook.cluster.session import SKEW_THRESHOLD_ROWS, clone_session, run_concurrently
from duebook.functions.keys import obligation_key, assign_split
from duebook.functions.periods import Period
from duebook.operators import classifiers, features
from duebook.operators.cleaning import clean_delivery
from duebook.operators.modelling import model_frame, filter_split, build_split_frame
from duebook.plans import feature_tables, score, studies, train
from duebook.plans.forecast import forecast_risk
from duebook.queries import features as feature_queries
from duebook.queries import models, streams
from duebook.queries.inputs import RAW, TRUSTED
from duebook.schema import (
    RANDOM_FOREST,
    LOGISTIC_REGRESSION,
    MODELS,
    PERIOD_COLUMNS,
    PREDICTORS,
    SCORE_COLUMNS,
)
from duebook.settings import Experiment, ModelSettings
from duebook.sources.score_zone import read_scores
from tests.helpers import (
    assert_same_rows,
    read_data_files,
    read_report,
    write_table,
    trusted_row,
    trusted_table,
)

MIN_AUC = {LOGISTIC_REGRESSION: 0.82, RANDOM_FOREST: 0.85}
FAST_MODEL_SETTINGS = ModelSettings(lr_max_iter=3, rf_trees=3, rf_max_depth=2)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run each model-fitting query on the sample tables and return pandas DataFrames keyed by query name."""
    queries = [
        *[
            models.logistic_scores,
            models.forest_scores,
            models.train_compare_models,
            models.feature_diagnostics,
        ],
        *[
            models.compare_model_settings,
            models.latest_period_backtest,
            models.score_new_delivery,
            models.full_run,
        ],
        *[streams.stream_scoring, models.explain_scores],
    ]
    result_pdfs = run_concurrently(
        spark, *[partial(_as_pandas, query, spark, sample_dir) for query in queries]
    )
    return {
        query.__name__: pdf for query, pdf in zip(queries, result_pdfs, strict=True)
    }


def _as_pandas(query, spark, data_dir):
    return query(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Map each record key in the test split to its label."""
    return dict(
        filter_split(build_split_frame(TRUSTED.read(spark, sample_dir)), "test")
        .select("record_key", "label")
        .collect()
    )


def rank_auc(scores) -> float:
    is_positive = scores.actual_label == 1
    return (
        scores.risk_probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def assert_score_quality(scores, labels: dict, model: str) -> None:
    assert tuple(scores.columns) == SCORE_COLUMNS and set(scores.model) == {model}
    assert sorted(zip(scores.record_key, scores.actual_label, strict=True)) == sorted(
        labels.items()
    )
    assert scores.risk_probability.between(0, 1).all()
    assert (scores.prediction == (scores.risk_probability > 0.5)).all()
    assert rank_auc(scores) >= MIN_AUC[model]


def test_both_models_score_all_held_out_records_and_meet_min_auc(results, held_out):
    assert_score_quality(results["logistic_scores"], held_out, LOGISTIC_REGRESSION)
    assert_score_quality(results["forest_scores"], held_out, RANDOM_FOREST)


def test_saved_models_meet_min_auc_on_new_delivery(spark, sample_dir, results):
    labels = dict(
        model_frame(
            clean_delivery(RAW.read(spark, sample_dir)), predictors=()
        ).collect()
    )
    scores = results["score_new_delivery"]
    for model in MODELS:
        assert_score_quality(scores[scores.model == model], labels, model)


def test_model_comparison_covers_all_held_out_records(results, held_out):
    assert sorted(results["train_compare_models"].model) == list(MODELS)
    for row in results["train_compare_models"].itertuples():
        assert row.test_rows == row.tn + row.fp + row.fn + row.tp == len(held_out)
        assert row.tp + row.fn == sum(held_out.values())
        assert row.auc_roc >= MIN_AUC[row.model]


def test_model_settings_are_ranked_on_same_test_set(results, held_out):
    ranked = results["compare_model_settings"].sort_values("auc_rank")
    assert (
        list(ranked.auc_rank) == [1, 2, 3, 4] and ranked.auc_roc.is_monotonic_decreasing
    )
    assert set(ranked.test_rows) == {len(held_out)} and set(ranked.positive_rows) == {
        sum(held_out.values())
    }
    assert (ranked.auc_roc >= ranked.model.map(MIN_AUC)).all()


def test_backtest_holds_out_only_latest_month(spark, sample_dir, results):
    valid_period_df = model_frame(
        TRUSTED.read(spark, sample_dir), keep=PERIOD_COLUMNS
    ).where("anio IS NOT NULL AND mes BETWEEN 1 AND 12")
    periods = [tuple(row) for row in valid_period_df.select(*PERIOD_COLUMNS).collect()]
    latest_count = periods.count(max(periods))
    assert len(results["latest_period_backtest"]) == 2
    for row in results["latest_period_backtest"].itertuples():
        assert (row.anio, row.mes, row.train_rows, row.test_rows) == (
            *max(periods),
            len(periods) - latest_count,
            latest_count,
        )
        assert row.auc_roc >= MIN_AUC[row.model]


def test_monthly_run_scores_test_split_of_delivery(spark, sample_dir, results):
    split_pdf = build_split_frame(
        clean_delivery(RAW.read(spark, sample_dir)), predictors=()
    ).toPandas()
    test_pdf = split_pdf[split_pdf.side == "test"]
    assert len(results["full_run"]) == 2
    for row in results["full_run"].itertuples():
        assert (row.model_rows, row.score_rows, row.positive_rows) == (
            len(split_pdf),
            len(test_pdf),
            test_pdf.label.sum(),
        )
        assert row.auc_roc >= 0.77


def test_diagnostics_identify_important_features(results):
    values = results["feature_diagnostics"].set_index(["model", "feature_name"]).value
    coefficients = values[LOGISTIC_REGRESSION]
    importances = values[RANDOM_FOREST]
    assert set(coefficients.index) == set(importances.index)
    assert importances.min() >= 0 and importances.sum() == pytest.approx(1)
    assert coefficients[
        "meses_hasta_vencimiento"
    ] < 0 and "meses_hasta_vencimiento" in importances.nlargest(5)
    assert coefficients["sexo=__unknown"] == importances["sexo=__unknown"] == 0


def test_contributions_reproduce_logistic_score_and_determine_top_reasons(results):
    scores = results["logistic_scores"].set_index("record_key").risk_probability
    explanations = results["explain_scores"].set_index("record_key").loc[scores.index]
    contributions = np.stack(explanations.contributions)
    assert contributions.shape == (len(results["explain_scores"]), len(PREDICTORS))
    np.testing.assert_allclose(explanations.risk_probability, scores, atol=1e-6)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-explanations.base_log_odds - contributions.sum(1))),
        scores,
        atol=1e-6,
    )
    assert np.abs(contributions.mean(axis=0)).max() < 0.1
    for values, reasons in zip(contributions, explanations.reasons, strict=True):
        assert list(reasons) == [
            PREDICTORS[i]
            for i in np.argsort(-values, kind="stable")[:3]
            if values[i] > 0
        ]


def test_forecast_trains_on_history_without_leakage_from_scored_months(spark, tmp_path):
    # Each month has its own cohort of obligations; those with a high instalment become delinquent a month later.
    def write_history(recent_days_past_due: int) -> str:
        rows = []
        for month, number in itertools.product((1, 2, 3), range(40)):
            obligation = {
                "numero_de_obligacion": f"{month}-{number}",
                "valor_cuota": float(number),
            }
            days_past_due = (45 if month == 1 else recent_days_past_due) * (
                number >= 30
            )
            next_month = {
                "mes": month + 1,
                "numero_dias_mora": days_past_due,
                "credito_cerrado": not days_past_due,
            }
            rows += [
                trusted_row(mes=month, **obligation),
                trusted_row(**next_month, **obligation),
            ]
        return write_table(
            trusted_table(spark, *rows), tmp_path / f"zone {recent_days_past_due}"
        )

    def run_forecast(zone_path: str) -> list:
        return sorted(
            forecast_risk(
                spark,
                zone_path,
                Period(2026, 3),
                str(tmp_path),
                Experiment(models=FAST_MODEL_SETTINGS),
            ).collect()
        )

    unlabelled = run_forecast(write_history(999))
    labelled = run_forecast(write_history(45))
    assert Counter((row.mes, row.next_label) for row in labelled) == {
        (2, 0): 60,
        (2, 1): 20,
        (3, None): 80,
    }
    assert Counter((row.mes, row.next_label) for row in unlabelled) == {
        (2, 0): 60,
        (2, None): 20,
        (3, None): 80,
    }
    assert [row.risk_probability for row in labelled] == pytest.approx(
        [row.risk_probability for row in unlabelled]
    )
    auc_by_model = {
        row["model"]: float(row["auc_roc"])
        for row in read_report(tmp_path / "quality/experiment")
    }
    assert auc_by_model.keys() == set(MODELS) and auc_by_model[LOGISTIC_REGRESSION] == 1


def test_stream_scoring_covers_all_active_rows_and_separates_classes(
    spark, sample_dir, results
):
    class_stats = results["stream_scoring"].set_index("risk_class")
    assert (
        class_stats.scored_rows.sum()
        == clean_delivery(RAW.read(spark, sample_dir))
        .where("NOT credito_cerrado")
        .count()
    )
    assert (
        class_stats.mean_probability["risk"]
        >= class_stats.mean_probability["healthy"] + 0.15
    )
    assert class_stats.scored_rows["special_999"] > 0


def test_converged_coefficients_reach_newton_method_optimum(
    spark, awkward_dir, tmp_path
):
    feature_tables.store_feature_vectors(
        spark, TRUSTED.location(awkward_dir), str(tmp_path)
    )
    rows = filter_split(
        spark.read.parquet(f"{tmp_path}/vectors/model={LOGISTIC_REGRESSION}"), "train"
    ).collect()
    x = np.array([[1, *row.features.toArray()] for row in rows])
    y = np.array([row.label for row in rows])
    weights = 0.5 / np.bincount(y)[y]
    penalty = classifiers.L2_PENALTY * (weights @ (x - weights @ x) ** 2)

    def objective(coefs):
        return (
            weights @ (np.logaddexp(0, x @ coefs) - y * (x @ coefs))
            + penalty @ coefs**2 / 2
        )

    newton_coefs = np.zeros(x.shape[1])
    free_mask = (np.ptp(x, axis=0) > 0) | (np.arange(x.shape[1]) == 0)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ newton_coefs))
        hessian = (x.T * weights * probabilities * (1 - probabilities)) @ x + np.diag(
            penalty
        )
        gradient = x.T @ (weights * (probabilities - y)) + penalty * newton_coefs
        newton_coefs[free_mask] -= np.linalg.solve(
            hessian[np.ix_(free_mask, free_mask)], gradient[free_mask]
        )

    coefs_df = studies.converged_coefficients(
        spark, TRUSTED.location(awkward_dir), str(tmp_path / "reports")
    )
    coefs = np.array(
        [row.coefficient for row in coefs_df.orderBy("feature_index").collect()]
    )
    assert objective(coefs) == pytest.approx(objective(newton_coefs), rel=1e-5)
    assert not coefs[~free_mask].any()
    assert read_report(tmp_path / "reports/convergence")[0]["converged"] == "true"


def test_encoding_matches_spark_string_indexer_and_one_hot_encoder(spark, small_dir):
    split_df = build_split_frame(TRUSTED.read(spark, small_dir), predictors=["destino"])
    subset_df = filter_split(split_df, "train").where("record_key < '2'")
    indexer = StringIndexer(
        inputCol="destino", outputCol="index", handleInvalid="keep"
    ).fit(subset_df)
    encoder = OneHotEncoder(
        inputCol="index", outputCol="expected", handleInvalid="keep"
    ).fit(indexer.transform(subset_df))
    stages = [
        indexer,
        encoder,
        *features.learn_preparation(subset_df, ["destino"]).stages(features.FEATURES),
    ]
    rows = PipelineModel(stages).transform(split_df).collect()
    assert all(row.features == row.expected for row in rows)
    assert any(row.features[len(row.features) - 1] for row in rows)


def test_run_artifacts_are_complete_and_isolated_from_other_runs(
    spark, awkward_dir, tmp_path
):
    zone_path = TRUSTED.location(awkward_dir)
    experiment = Experiment("first", models=FAST_MODEL_SETTINGS)
    output_dirs = [str(tmp_path / name) for name in ("reports", "models", "scores")]
    train.train_and_compare(spark, zone_path, *output_dirs, experiment)
    first_run_files = read_data_files(tmp_path)
    other_experiment = Experiment(
        "other",
        sample_fraction=0.5,
        models=FAST_MODEL_SETTINGS,
        predictors=["valor_cuota"],
    )
    reports = train.train_and_compare(spark, zone_path, *output_dirs, other_experiment)

    assert read_data_files(tmp_path).items() > first_run_files.items()
    assert len(read_data_files(tmp_path / "reports/first")) == 5
    assert {row.feature_name for row in reports["feature_diagnostics"].collect()} == {
        "valor_cuota"
    }
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()

    loaded_models = {
        name: PipelineModel.load(f"{tmp_path}/models/first/{name}") for name in MODELS
    }
    rescored_df = classifiers.score_records(
        filter_split(build_split_frame(TRUSTED.read(spark, awkward_dir)), "test"),
        loaded_models,
        "first",
    )
    published_df = read_scores(spark, output_dirs[2]).where("run_id = 'first'")
    assert_same_rows(
        rescored_df.select(*SCORE_COLUMNS).collect(), published_df.collect()
    )

    delivery_scores_df = score.score_delivery(
        spark,
        RAW.location(awkward_dir),
        output_dirs[1],
        str(tmp_path / "new"),
        experiment,
    )
    model_row_count = model_frame(clean_delivery(RAW.read(spark, awkward_dir))).count()
    assert (
        delivery_scores_df.where(F.col("risk_probability").between(0, 1)).count()
        == 2 * model_row_count
    )


@pytest.mark.parametrize(("days", "risk"), [(0, 0.0), (45, 1.0)])
def test_single_class_input_with_null_predictors_predicts_that_class(
    spark, tmp_path, days, risk
):
    rows = [
        trusted_row(numero_de_obligacion=str(n), mes=2 + n % 2, numero_dias_mora=days)
        for n in range(30)
    ]
    trusted_df = trusted_table(spark, *rows)
    scores = (
        train.fit_run(trusted_df, Experiment(models=FAST_MODEL_SETTINGS))
        .held_out_scores()
        .collect()
    )
    assert {(row.model, row.risk_probability) for row in scores} == {
        (model, risk) for model in MODELS
    }

    zone_path = write_table(trusted_df, tmp_path / "zone")
    assert studies.backtest_latest_period(
        spark, zone_path, str(tmp_path / "scores")
    ).isEmpty()
    assert studies.converged_coefficients(
        spark, zone_path, str(tmp_path / "reports")
    ).isEmpty()


def test_empty_input_produces_no_scores(spark, empty_dir):
    for query in (models.logistic_scores, models.forest_scores):
        scores_df = query(spark, empty_dir)
        assert tuple(scores_df.columns) == SCORE_COLUMNS and scores_df.isEmpty()


def test_held_out_rows_do_not_affect_fit_and_runs_cannot_be_mixed(spark):
    def build_trusted_df(shift: float):
        rows = [
            trusted_row(
                numero_de_obligacion=str(n),
                numero_dias_mora=n % 3 * 20,
                valor_cuota=float(n % 3 + n % 2),
            )
            for n in range(90)
        ]
        is_test = (
            assign_split(obligation_key(Experiment().salt), Experiment().test_size)
            == "test"
        )
        overrides = {
            "valor_cuota": F.col("valor_cuota") + shift,
            "sexo": F.lit(f"only in test {shift}"),
        }
        return trusted_table(spark, *rows).withColumns(
            {
                name: F.when(is_test, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )

    first_run, second_run = (
        train.fit_run(
            build_trusted_df(shift),
            Experiment(models=FAST_MODEL_SETTINGS),
            [LOGISTIC_REGRESSION],
        )
        for shift in (0.0, 1e6)
    )
    models_by_run = {
        "first": first_run.models[LOGISTIC_REGRESSION],
        "second": second_run.models[LOGISTIC_REGRESSION],
    }
    assert first_run.feature_names == second_run.feature_names
    np.testing.assert_allclose(
        *[model.stages[-1].coefficients.toArray() for model in models_by_run.values()]
    )
    with pytest.raises(ValueError, match="not fitted together"):
        classifiers.with_risk_predictions(first_run.split, models_by_run)


def test_saved_preprocessing_pipeline_reproduces_stored_vectors(
    spark, awkward_dir, tmp_path
):
    feature_tables.store_feature_vectors(
        spark, TRUSTED.location(awkward_dir), str(tmp_path)
    )
    model_df = model_frame(TRUSTED.read(spark, awkward_dir))
    for name, features_column in classifiers.FEATURES_COLUMN_BY_MODEL.items():
        recomputed_df = PipelineModel.load(
            f"{tmp_path}/preparation/experiment/{name}"
        ).transform(model_df)
        stored_df = spark.read.parquet(f"{tmp_path}/vectors/model={name}")
        assert dict(recomputed_df["record_key", features_column].collect()) == dict(
            stored_df["record_key", "features"].collect()
        )


def test_training_raises_on_empty_input_or_missing_predictors(spark, empty_dir):
    with pytest.raises(ValueError, match="no train rows"):
        train.fit_run(TRUSTED.read(spark, empty_dir))
    with pytest.raises(ValueError, match=f"lacks these predictors: {PREDICTORS[0]}"):
        train.fit_run(TRUSTED.read(spark, empty_dir).drop(PREDICTORS[0]))


def test_random_forest_depends_only_on_training_rows(spark, sample_dir):
    experiment = Experiment(models=ModelSettings(rf_trees=5, rf_max_depth=4))

    def fit_and_score(df) -> dict:
        scores_df = train.fit_run(df, experiment, [RANDOM_FOREST]).held_out_scores()
        return dict(scores_df["record_key", "risk_probability"].collect())

    other_session = clone_session(
        spark, {SKEW_THRESHOLD_ROWS.key: "3", "spark.sql.shuffle.partitions": "3"}
    )
    trusted_df = TRUSTED.read(other_session, sample_dir)
    rekeyed_df = trusted_df.withColumn(
        "numero_de_obligacion", F.concat(F.lit("new "), F.monotonically_increasing_id())
    )
    extra_test_df = rekeyed_df.where(
        assign_split(obligation_key(experiment.salt), experiment.test_size) == "test"
    )
    assert (
        fit_and_score(TRUSTED.read(spark, sample_dir)).items()
        < fit_and_score(extra_test_df.union(trusted_df)).items()
    )


def test_large_forests_are_fitted_sequentially_with_identical_scores(
    spark, tmp_path, monkeypatch
):
    rows = [
        trusted_row(
            numero_de_obligacion=str(n),
            numero_dias_mora=n % 3 * 20,
            valor_cuota=float(n % 3 + n % 7),
        )
        for n in range(120)
    ]
    zone_path = write_table(trusted_table(spark, *rows), tmp_path / "zone")
    settings = {
        "quick": FAST_MODEL_SETTINGS,
        "deeper": ModelSettings(lr_max_iter=5, rf_trees=4, rf_max_depth=3),
    }
    fit_intervals = []

    def fit_and_score(forest_bytes: int) -> list:
        session = clone_session(spark, {"spark.duebook.forestBytes": str(forest_bytes)})
        studies.compare_settings(
            session, zone_path, f"{tmp_path}/{forest_bytes}", settings=settings
        )
        return read_scores(spark, f"{tmp_path}/{forest_bytes}").collect()

    def timed(fit):
        def timed_fit(estimator, vectors_df):
            start = time.monotonic()
            model = fit(estimator, vectors_df)
            fit_intervals.append((type(estimator), start, time.monotonic()))
            return model

        return timed_fit

    concurrent_scores = fit_and_score(2**30)
    for estimator_cls in (LogisticRegression, RandomForestClassifier):
        monkeypatch.setattr(estimator_cls, "fit", timed(estimator_cls.fit))
    assert_same_rows(fit_and_score(0), concurrent_scores)

    assert Counter(estimator_cls for estimator_cls, *_ in fit_intervals) == {
        LogisticRegression: 2,
        RandomForestClassifier: 2,
    }
    for (estimator_cls, start, end), (
        _,
        other_start,
        other_end,
    ) in itertools.permutations(fit_intervals, 2):
        assert (
            estimator_cls is LogisticRegression
            or end <= other_start
            or other_end <= start
        )


def test_encoding_and_fitting_support_over_100k_categories(spark, tmp_path):
    unique_columns = {
        "numero_de_obligacion": F.col("id").cast("string"),
        "destino": F.col("id").cast("string"),
    }
    exploded_df = trusted_table(spark, trusted_row()).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(150_000)))
    )
    trusted_df = (
        exploded_df.repartition(8)
        .withColumns(unique_columns | {"numero_dias_mora": F.col("id") % 2 * 45})
        .drop("id")
    )
    write_table(trusted_df, TRUSTED.location(str(tmp_path)))

    encoded_df = feature_queries.one_hot_encode(spark, str(tmp_path))
    row_count, width, index_count = encoded_df.selectExpr(
        "count(*)", "max(width)", "count(DISTINCT hot_positions[8])"
    ).first()
    assert (row_count, width) == (150_000, index_count + 18) and index_count > 100_000
    run = train.fit_run(
        TRUSTED.read(spark, str(tmp_path)),
        Experiment(models=FAST_MODEL_SETTINGS),
        [LOGISTIC_REGRESSION],
    )
    assert (
        len(run.feature_names)
        == run.models[LOGISTIC_REGRESSION].stages[-1].numFeatures
        == width + 8
    )
