"""Batched Viterbi segmentation that reuses forward scores across words with a common prefix.

Processing words in sorted order is equivalent to a depth-first traversal of their trie. The search stores forward
scores only for the current path, and scores each node once for all words that share that prefix.

For unigram models, each piece adds its log probability. BPE scores are merge priorities and cannot be summed
meaningfully. However, a sequence of pieces is a valid BPE output if and only if every adjacent pair is, so a piece
adds 0 if it can follow the previous piece and negative infinity otherwise. Only the BPE path has a finite score.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.tokens.piece_model import PieceModel

_IMPOSSIBLE_SCORE = -math.inf
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 2**17
_WORD_CACHE_BYTES = 16 * 2**20


class _MergeStep(NamedTuple):
    """State of a piece during BPE merging: its first and last symbols, and the priority of the next merge."""

    first: str
    last: str
    priority: float


class PieceSegmenter:
    """Segments words using one model, with bounded caches of encoded words and lookups shared across calls."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._prefixes = {
            piece[:end] for piece in model.scores for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._advance = functools.lru_cache(_MAX_CACHE_ENTRIES)(self._pieces_ending)
        self._gain = functools.lru_cache(_MAX_CACHE_ENTRIES)(
            self._merge_gain if model.is_bpe else self._unigram_gain
        )
        self._history = functools.lru_cache(_MAX_CACHE_ENTRIES)(self._merge_history)
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed ids of each word. Cache misses are sorted and segmented in one trie traversal."""
        cache_indices = pc.index_in(distinct_words, self._words)
        new_words = distinct_words.filter(cache_indices.is_null())
        sorted_words = new_words.sort()
        new_ids = pa.array(
            self._walk(sorted_words.cast(pa.large_string()).to_pylist()),
            pa.large_binary(),
        )
        new_indices = pc.add(
            pc.index_in(new_words, sorted_words),
            pa.scalar(len(self._words), cache_indices.type),
        )
        words = pa.concat_arrays([self._words, sorted_words])
        ids = pa.concat_arrays([self._ids, new_ids])
        if words.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _walk(self, sorted_words: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed ids of each word. Order does not affect the ids, but sorted input maximises prefix reuse."""
        advance = self._advance
        gain = self._gain
        packed_ids = self.model.packed_ids
        # One entry per node from the root: (best score, last piece of the best path, partially matched suffix).
        path, prev_word = [(0.0, "", "")], ""
        for word in sorted_words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word, strict=False):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            suffix, prev_word = path[-1][2], word

            for character in word[prefix_length:]:
                suffix, pieces = advance(suffix, character)
                best_score = _IMPOSSIBLE_SCORE
                best_piece = character
                for piece in pieces:
                    prev_score, prev_piece, _ = path[-len(piece)]
                    if (score := prev_score + gain(prev_piece, piece)) > best_score:
                        best_score, best_piece = score, piece
                        if best_score == 0.0:
                            break
                path.append((best_score, best_piece, suffix))

            end, ids = len(word), []
            while end:
                piece = path[end][1]
                ids.append(packed_ids(piece))
                end -= len(piece)
            yield b"".join(reversed(ids))

    def _pieces_ending(
        self, suffix: str, character: str
    ) -> tuple[str, tuple[str, ...]]:
        """Append ``character`` and return the longest suffix that is a piece prefix, plus the pieces ending here."""
        text = suffix + character
        tails = [text[start:] for start in range(len(text))]
        pieces = [tail for tail in tails[:-1] if tail in self.model.scores]
        return next((tail for tail in tails if tail in self._prefixes), ""), (
            *pieces,
            character,
        )

    def _unigram_gain(self, _prev_piece: str, piece: str) -> float:
        return self.model.scores.get(piece, self._unknown_score)

    def _merge_history(self, piece: str) -> list[_MergeStep]:
        """Return the BPE merge steps for ``piece``, merging the highest-priority pair first (leftmost on ties)."""
        symbols, history = list(piece), []
        while True:
            pair_scores = [
                self.model.scores.get(left + right, _IMPOSSIBLE_SCORE)
                for left, right in itertools.pairwise(symbols)
            ]
            history.append(
                _MergeStep(
                    symbols[0], symbols[-1], max(pair_scores, default=_IMPOSSIBLE_SCORE)
                )
            )
            if history[-1].priority == _IMPOSSIBLE_SCORE:
                return history
            i = pair_scores.index(history[-1].priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _merge_gain(self, prev_piece: str, piece: str) -> float:
        """Score a BPE transition by replaying both pieces' merges. It is invalid if a cross-boundary merge comes first."""
        if self._history(piece)[-1].first != piece:
            return _IMPOSSIBLE_SCORE
        if not prev_piece:
            return 0.0
        left_steps = iter(self._history(prev_piece))
        right_steps = iter(self._history(piece))
        left, right = next(left_steps), next(right_steps)
        while True:
            boundary_priority = self.model.scores.get(
                left.last + right.first, _IMPOSSIBLE_SCORE
            )
            if (
                boundary_priority > left.priority
                and boundary_priority >= right.priority
            ):
                return _IMPOSSIBLE_SCORE
            if left.priority == right.priority == _IMPOSSIBLE_SCORE:
                return 0.0
            if left.priority >= right.priority:
                left = next(left_steps)
            else:
                right = next(right_steps)


@functools.lru_cache(1)
def piece_search(model_content: bytes) -> PieceSegmenter:
    """Return the segmenter for a serialised model, cached per Python worker for reuse across tasks."""
    return PieceSegmenter(PieceModel(model_content))
