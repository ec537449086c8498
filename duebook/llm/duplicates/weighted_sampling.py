"""Weighted MinHash using Improved Consistent Weighted Sampling (ICWS; Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_UNIFORM_BITS = 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit ``values`` with SplitMix64, a bijective mixer with full avalanche."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _three_uniforms(bits: np.ndarray) -> list[np.ndarray]:
    """Derive three independent uniform values in the open interval (0, 1) from each random 64-bit word."""
    fields = (
        (bits >> i * _UNIFORM_BITS).astype(np.int32) & 2**_UNIFORM_BITS - 1
        for i in range(3)
    )
    return [(field.astype(np.float32) + 0.5) / 2**_UNIFORM_BITS for field in fields]


def draw_samples(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a weighted MinHash signature of ``n_samples`` hashes for each set.

    ``offsets`` delimits the sets in ``elements`` and ``weights``. Every set must be non-empty.
    """
    log_weights = np.log(weights).astype(np.float32)
    positions = np.arange(len(elements))
    samples = np.empty((len(offsets) - 1, n_samples), np.uint64)
    for sample_idx, seed in enumerate(mix64(np.arange(n_samples, dtype=np.uint64))):
        # Random values depend only on the element and the sample's seed, so they are consistent across sets.
        bits = mix64(elements ^ seed)
        u1, u2, u3, u4, beta, _ = _three_uniforms(bits) + _three_uniforms(mix64(bits))
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(log_weights / r + beta)
        rank = c * np.exp(r * (beta - t - 1))
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum rank and its index.
        min_idx = (
            np.minimum.reduceat(
                rank.view(np.int32).astype(np.int64) << 32 | positions, offsets[:-1]
            )
            & 2**32 - 1
        )
        samples[:, sample_idx] = bits[min_idx] + t[min_idx].astype(np.int64).view(
            np.uint64
        )
    return samples


def hash_bands(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each one. Different bands never share a hash."""
    return (
        mix64(samples)
        .reshape(len(samples), n_bands, samples.shape[1] // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
