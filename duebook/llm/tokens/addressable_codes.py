"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant first. Level 0 holds the first chunk of every value, level 1 the
second chunk of those that need one, and so on. A continuation bitmap marks values with more chunks, and a value's
rank (the number of set bits before it) is its index in the next level. A rank directory avoids a full bitmap scan.

The encoded format is a sequence of little-endian 64-bit words::

    number of levels
    per level: chunk width in bits, number of chunks
    per level: packed chunks; then, except in the last level, the bitmap and its rank directory
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

WORD_DTYPE = np.dtype("<u8")

_WORD_BITS = 64
# The rank directory has one word for each block of the bitmap.
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS
_BITS_PER_FLAG = 1 + 1 / _BLOCK_WORDS


class WordArray(Protocol):
    """An array-like container of 64-bit words that supports integer array indexing."""

    def __getitem__(self, indices: np.ndarray) -> np.ndarray: ...


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size of ``values``, by dynamic programming over bit positions."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for bit in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << bit) if bit else len(values)
        best[bit] = min(
            (
                n_chunks * (end - bit + _BITS_PER_FLAG * (end < max_bits))
                + best[end][0],
                [end - bit, *best[end][1]],
            )
            for end in range(bit + 1, max_bits + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: list[int] | None = None) -> np.ndarray:
    """Encode unsigned 32-bit ``values`` using the given chunk ``widths``, or the optimal widths by default."""
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & (1 << width) - 1, width))
        if level < len(widths):
            has_next = values >= 1 << width
            sections += _bitmap_with_ranks(has_next)
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections], dtype=WORD_DTYPE)


def decode(encoded: np.ndarray) -> np.ndarray:
    """Decode all values in their original order."""
    high_bits = None
    for level in reversed(_read_levels(encoded)):
        values = _unpack_bits(encoded[level.chunks_at : level.bitmap_at], level.width)[
            : level.count
        ]
        if high_bits is not None:
            has_next = np.unpackbits(
                encoded[level.bitmap_at : level.ranks_at].view(np.uint8),
                bitorder="little",
            )
            values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.width
        high_bits = values
    return high_bits


def decode_at(encoded: WordArray, indices: np.ndarray) -> np.ndarray:
    """Decode only the values at ``indices``, reading a few words per level for each."""
    levels = _read_levels(encoded)
    indices = np.asarray(indices, np.int64)
    if ((indices < 0) | (indices >= levels[0].count)).any():
        raise IndexError(f"The code holds {levels[0].count} values")
    values = np.zeros(len(indices), WORD_DTYPE)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= (
            _read_bits(encoded, level.chunks_at, indices * level.width, level.width)
            << shift
        )
        if level is not levels[-1]:
            has_next = _read_bits(encoded, level.bitmap_at, indices, 1) == 1
            pending = pending[has_next]
            indices = _rank(encoded, level, indices[has_next])
            shift += level.width
    return values.astype(np.uint32)


def _read_levels(encoded: WordArray) -> list[_Level]:
    offset = 1 + 2 * int(encoded[np.arange(1)][0])
    levels = []
    for width, count in encoded[np.arange(1, offset)].reshape(-1, 2).tolist():
        bitmap_offset = offset + _ceil_div(count, _WORD_BITS) * width
        n_blocks = _ceil_div(count, _BLOCK_BITS)
        levels.append(
            _Level(
                width,
                count,
                offset,
                bitmap_offset,
                bitmap_offset + n_blocks * _BLOCK_WORDS,
            )
        )
        offset = levels[-1].ranks_at + n_blocks
    return levels


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``chunks``. Each group of 64 fills exactly ``width`` words, so shifts are vectorised across groups."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % _WORD_BITS))
        .reshape(-1, _WORD_BITS)
        .T.astype(WORD_DTYPE, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for i, lane in enumerate(lanes):
        word_index, shift = divmod(i * width, _WORD_BITS)
        words[word_index] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= lane >> _WORD_BITS - shift
    return words.T.ravel()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for i in range(_WORD_BITS):
        word_index, shift = divmod(i * width, _WORD_BITS)
        lane = words[word_index] >> shift
        if shift + width > _WORD_BITS:
            lane |= words[word_index + 1] << _WORD_BITS - shift
        lanes[i] = lane & (1 << width) - 1
    return lanes.T.ravel()


def _bitmap_with_ranks(flags: np.ndarray) -> list[np.ndarray]:
    bitmap = np.packbits(
        np.pad(flags, (0, -len(flags) % _BLOCK_BITS)), bitorder="little"
    ).view(WORD_DTYPE)
    block_popcounts = (
        np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1, dtype=WORD_DTYPE)
    )
    return [bitmap, block_popcounts.cumsum(dtype=WORD_DTYPE) - block_popcounts]


def _read_bits(
    encoded: WordArray, base: int, bit_offsets: np.ndarray, width: int
) -> np.ndarray:
    shifts = (bit_offsets % _WORD_BITS).astype(WORD_DTYPE)
    first = encoded[base + bit_offsets // _WORD_BITS]
    last = encoded[base + (bit_offsets + width - 1) // _WORD_BITS]
    return (first >> shifts | last << 1 << _WORD_BITS - 1 - shifts) & (1 << width) - 1


def _rank(encoded: WordArray, level: _Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each of ``indices`` in the level's bitmap."""
    blocks, offsets = np.divmod(indices, _BLOCK_BITS)
    words = encoded[
        level.bitmap_at + _BLOCK_WORDS * blocks[:, None] + np.arange(_BLOCK_WORDS)
    ]
    bits_before = np.clip(
        offsets[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS), 0, _WORD_BITS
    ).astype(WORD_DTYPE)
    popcounts = np.where(
        bits_before > 0,
        np.bitwise_count(words << (_WORD_BITS - bits_before) % _WORD_BITS),
        0,
    )
    return encoded[level.ranks_at + blocks].astype(np.int64) + popcounts.sum(
        axis=1, dtype=np.int64
    )
