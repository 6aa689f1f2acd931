"""Deterministic Gaussian noise derived from a row's key.

Each value depends only on the key, the draw index and its position, so the noise is stable across
task retries and repartitioning, and a sampler can resume at any step.
"""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def standard_normal(keys: np.ndarray, count: int, draw_index: int = 0) -> np.ndarray:
    """Generate `count` float32 standard normal values per 64-bit key, with shape `(count, len(keys))`."""
    num_pairs = (count + 1) // 2
    counters = (
        np.arange(
            draw_index * num_pairs + 1,
            (draw_index + 1) * num_pairs + 1,
            dtype=np.uint64,
        )
        * _INCREMENT
    )
    bits = counters[:, None] + keys.view(np.uint64)
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31

    # The Box-Muller transform produces two normal values from the 32-bit halves of each word.
    halves = bits.view(np.int32)
    uniform = (np.abs(halves[:, 0::2].astype(np.float32)) + 0.5) * 2.0**-31
    angle = halves[:, 1::2].astype(np.float32) * (np.pi * 2.0**-31)
    values = np.empty((2, num_pairs, len(keys)), np.float32)
    np.cos(angle, out=values[0])
    np.sin(angle, out=values[1])
    values *= np.sqrt(-2 * np.log(uniform))
    return values.reshape(2 * num_pairs, len(keys))[:count]
