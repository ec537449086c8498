"""Train a language identifier on labelled documents and predict the language of each document or byte."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.common.batches import (
    unflatten_lists,
    flatten_bytes,
    lengths_to_offsets,
    batched_udf,
)
from duebook.llm.common.frames import balanced_sample, with_struct_fields
from duebook.llm.language.network import PADDING, Network, position_probabilities, train

UNDETERMINED = "und"

_EXCERPT_BYTES = 512
# Values processed per time step; larger batches no longer fit in the CPU cache.
_VALUES_PER_STEP = 8192
# Fraction of training windows spliced from two excerpts, so that the network learns to detect language switches.
_SPLICED_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. The defaults suit a few languages; increase ``units`` and ``steps`` for dozens."""

    # Maximum number of labelled documents to sample. Each contributes one excerpt of at most 512 bytes.
    max_documents: int = 6000
    units: int = 8
    # Window size in bytes, for both training and inference.
    window: int = 64
    # Windows overlap, so that each byte is labelled with at least this many bytes of context on either side.
    context: int = 8
    batch: int = 64
    steps: int = 200
    rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.context < self.window:
            raise ValueError(
                "A window must be longer than the context at both of its ends"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network
    window: int
    context: int

    def _read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run inference on batches of windows, yielding their text indices and per-byte probabilities.

        Every byte is labelled in exactly one window. Its probabilities are 0 in windows where it is only context.
        """
        text_bytes, offsets = flatten_bytes(texts)
        stride = self.window - 2 * self.context
        n_windows = -(-np.diff(offsets) // stride)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        label_starts = offsets[text_idx] + stride * (
            np.arange(len(text_idx)) - lengths_to_offsets(n_windows)[text_idx]
        )
        max_starts = np.maximum(offsets[text_idx + 1] - self.window, offsets[text_idx])
        starts = np.clip(label_starts - self.context, offsets[text_idx], max_starts)
        batch_size = max(_VALUES_PER_STEP // max(self.network.outputs.shape), 1)
        for batch_start in range(0, len(text_idx), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            tokens = _extract_windows(
                text_bytes, starts[batch], offsets[text_idx[batch] + 1], self.window
            )
            positions = (
                starts[batch] - label_starts[batch] + np.arange(self.window)[:, None]
            )
            is_labelled = (positions >= 0) & (positions < stride)
            yield text_idx[batch], position_probabilities(
                self.network, tokens
            ) * is_labelled[:, None]

    def pool(self, texts: pa.Array) -> pa.Array:
        """Mean-pool the per-byte probabilities and return each text's top language and its mean probability."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_idx, probabilities in self._read(texts):
            np.add.at(sums, text_idx, probabilities.sum(axis=0).T)
        sizes = sums.sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(sizes > 0, sums.argmax(axis=1), sums.shape[1])
        )
        scores = sums.max(axis=1) / np.where(sizes > 0, sizes, 1)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def runs(self, texts: pa.Array) -> pa.Array:
        """Segment each text into runs of consecutive bytes with the same predicted language."""
        _, offsets = flatten_bytes(texts)
        by_window = (
            probabilities.transpose(2, 0, 1) for _, probabilities in self._read(texts)
        )
        labels = np.concatenate(
            [
                np.zeros(0, int),
                *(batch.argmax(axis=2)[batch.any(axis=2)] for batch in by_window),
            ]
        )
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        text_starts = offsets[np.searchsorted(offsets, bounds[:-1], side="right") - 1]
        fields = [
            bounds[:-1] - text_starts,
            bounds[1:] - text_starts,
            pa.array(self.languages).take(labels[bounds[:-1]]),
        ]
        return unflatten_lists(
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
            np.searchsorted(bounds, offsets),
        )


def _extract_windows(
    text_bytes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one column of ``size`` tokens per start offset, padded from the corresponding end offset onwards."""
    positions = starts + np.arange(size)[:, None]
    return np.where(
        positions < ends, text_bytes.take(positions, mode="clip"), np.intp(PADDING)
    )


def fit_excerpts(
    excerpts: pa.Array, labels: list[str], config: LanguageTrainingConfig
) -> LanguageModel:
    """Train on random windows of non-empty ``excerpts``. With no excerpts, the model predicts only ``und``."""
    rng = np.random.default_rng(config.seed)
    languages, class_ids = np.unique(
        np.array(labels or [UNDETERMINED], object), return_inverse=True
    )
    network = Network.random(config.units, len(languages), rng)
    text_bytes, offsets = flatten_bytes(excerpts)
    sampling_probs = 1 / np.bincount(class_ids)[class_ids] / len(languages)

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        excerpt_idx = rng.choice(len(labels), config.batch, p=sampling_probs)
        excerpt_starts = offsets[excerpt_idx]
        excerpt_ends = offsets[excerpt_idx + 1]
        # Some windows extend past the end of their excerpt, so the network also learns to classify short texts.
        starts = rng.integers(
            excerpt_starts,
            np.maximum(excerpt_ends - config.window // 8, excerpt_starts + 1),
        )
        return (
            _extract_windows(text_bytes, starts, excerpt_ends, config.window),
            class_ids[excerpt_idx],
        )

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        (tokens, targets), (suffix_tokens, suffix_targets) = (
            sample_windows(),
            sample_windows(),
        )
        splice_points = rng.integers(
            round(config.window / _SPLICED_FRACTION), size=config.batch
        )
        is_suffix = (np.arange(config.window)[:, None] >= splice_points) & (
            tokens != PADDING
        )
        return np.where(is_suffix, suffix_tokens, tokens), np.where(
            is_suffix, suffix_targets, targets
        )

    train(network, next_batch, config.steps if len(languages) > 1 else 0, config.rate)
    return LanguageModel(tuple(languages), network, config.window, config.context)


def train_language_model(
    labelled_docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded, class-balanced sample of ``labelled_docs`` (``text``, ``lang``).

    Rows with no language or no letters are ignored. Training is deterministic for the same input rows.
    """
    max_offset = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0))
    start = 1 + F.pmod(F.xxhash64("text"), max_offset + 1).cast("int")
    excerpts = labelled_docs.select(
        "lang",
        F.col("text").cast("binary").substr(start, F.lit(_EXCERPT_BYTES)).alias("text"),
    )
    sample = balanced_sample(excerpts, "lang", config.max_documents)
    rows = sample.filter(_has_letter(F.col("text").cast("string"))).collect()
    return fit_excerpts(
        pa.array([row.text for row in rows], pa.binary()),
        [row.lang for row in rows],
        config,
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _readable_text() -> Column:
    return F.when(_has_letter(F.col("text")), F.col("text").cast("binary"))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    predict_udf = batched_udf(
        documents.sparkSession, model.pool, "struct<lang_pred: string, score: double>"
    )
    return predict_udf(_readable_text())


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean per-byte probability, and that mean as ``score``.

    A text that is null or has no letters gets ``und`` and a score of 0. Ties are broken by language sort order.
    Every text is processed in full using overlapping windows. No shuffle is required.
    """
    return with_struct_fields(documents, _predict_language(documents, model))


def label_positions(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_runs``: the predicted language of every byte of ``text``, as ``[start, end)`` byte ranges.

    A text that is null or has no letters has no runs.
    """
    runs_udf = batched_udf(
        documents.sparkSession,
        model.runs,
        "array<struct<start: bigint, end: bigint, lang: string>>",
    )
    return documents.withColumn("lang_runs", runs_udf(_readable_text()))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter ``documents`` to those that contain a letter and score at least ``min_score`` for some language.

    The default threshold keeps texts that are split evenly between two known languages.
    """
    return documents.filter(_has_letter(F.col("text"))).filter(
        _predict_language(documents, model)["score"] >= min_score
    )
