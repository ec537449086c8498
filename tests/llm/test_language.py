from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duebook.llm.language.identify import (
    LanguageTrainingConfig,
    identify_language,
    filter_by_language_score,
    label_positions,
    train_language_model,
)
from duebook.llm.language.network import (
    PADDING,
    Network,
    compute_gradients,
    position_probabilities,
)
from duebook.llm.queries import read_corpus_table, document_languages
from tests.llm.corpus import collect_by_id, make_documents, generate_text

# Three synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "mnopqrst", "cc": "áéíóúüñç"}
FAST_TRAINING = LanguageTrainingConfig(steps=40, max_documents=45)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*["aa"] * 100, *["bb", "cc"] * 20]
    texts = [
        generate_text(seed, 120, ALPHABETS[lang]) for seed, lang in enumerate(langs)
    ]
    return make_documents(
        spark,
        [*texts, None, "", "123", "unlabelled"],
        langs=[*langs, "dd", "dd", "dd", None],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*[weights.astype(float) for weights in Network.random(3, 3, rng)])
    symbols = np.array([[1, 2], [2, 0], [0, PADDING], [1, PADDING]])
    classes = np.array([[2, 0], [2, 1], [0, 1], [1, 1]])

    def compute_loss() -> float:
        target_probs = np.take_along_axis(
            position_probabilities(network, symbols), classes[:, None], axis=1
        )[:, 0]
        return -np.log(target_probs[symbols != PADDING]).mean()

    for weights, gradients in zip(
        network, compute_gradients(network, symbols, classes), strict=True
    ):
        for index in np.ndindex(*np.minimum(weights.shape, 3)):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.random(4, 2, np.random.default_rng(0))
    windows = np.array([[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 9, PADDING]]).T
    probs = position_probabilities(network, windows)
    assert len(set(probs[1, 0].tolist())) == 3
    assert probs[:3] == pytest.approx(
        position_probabilities(network, windows[:3]), abs=1e-6
    )
    assert not probs[3].any()


def test_training_ignores_partitioning_and_unusable_rows(labelled, model):
    retrained = train_language_model(labelled.repartition(5), FAST_TRAINING)
    assert model.languages == retrained.languages == ("aa", "bb", "cc")
    assert all(map(np.array_equal, model.network, retrained.network))


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = (
        generate_text(1, 5000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 20_000, ALPHABETS["bb"])
    )
    texts = [None, "", " 12 ?! 😀", "ñú", mixed_text, "abc", "abc"]
    df = make_documents(spark, texts, langs=[None] * 7).withColumns(
        {"score": F.lit("taken"), "row": F.lit(1)}
    )
    rows = collect_by_id(identify_language(df, model))
    assert [rows[i].lang_pred for i in range(7)] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "aa",
        "aa",
    ]
    assert [rows[i].score for i in (0, 1, 2, 4)] == pytest.approx(
        [0, 0, 0, 0.8], abs=0.03
    )
    assert rows[0].row == 1


def test_scores_are_independent_of_batching(model):
    texts = [generate_text(seed, 7 * seed + 1, "abcmnoñ") for seed in range(6)]
    batch_scores = model.pool(pa.array(texts)).field("score").to_pylist()
    assert batch_scores == pytest.approx(
        [model.pool(pa.array([text]))[0]["score"].as_py() for text in texts], abs=1e-5
    )


def test_label_positions_returns_language_runs(spark, model):
    rows = collect_by_id(
        label_positions(
            make_documents(spark, ["abcd" * 32 + "mnop" * 16, None, "mnop"]), model
        )
    )
    assert [list(map(tuple, rows[i].lang_runs)) for i in range(3)] == [
        [(0, 128, "aa"), (128, 192, "bb")],
        [],
        [(0, 4, "bb")],
    ]


def test_detects_language_boundary_at_any_window_offset(model):
    offsets = range(70, 140)
    actual = model.runs(
        pa.array([("abcd" * 40)[:offset] + "mnop" * 20 for offset in offsets])
    ).to_pylist()
    assert {tuple(run["lang"] for run in runs) for runs in actual} == {("aa", "bb")}
    assert [runs[0]["end"] for runs in actual] == pytest.approx(list(offsets), abs=2)
    assert [runs[1]["end"] for runs in actual] == [offset + 80 for offset in offsets]


def test_config_rejects_context_that_fills_window():
    with pytest.raises(ValueError, match="context"):
        LanguageTrainingConfig(window=16, context=8)


def test_filter_drops_only_texts_without_dominant_language(spark, model):
    texts = [
        "abcd" * 48,
        "abcd" * 48 + "mnop" * 48,
        "abcd" * 48 + "mnop" * 48 + "ñç" * 48,
        None,
        "42",
    ]
    assert sorted(
        collect_by_id(filter_by_language_score(make_documents(spark, texts), model))
    ) == [0, 1]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    df = make_documents(spark, ["some words", "42"], langs=[None, None])
    model = train_language_model(df)
    assert {row.lang_pred for row in identify_language(df, model).collect()} == {"und"}
    assert list(collect_by_id(filter_by_language_score(df, model))) == [0]


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = collect_by_id(read_corpus_table(spark, sample_dir, "documents"))
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(ground_truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
