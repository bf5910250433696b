"""Vectorised hash functions for arrays of 64-bit integers."""

from __future__ import annotations

import numpy as np

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_windows(values: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Hash each sliding window of ``length`` values whose elements are ``stride`` apart."""
    n_windows = max(len(values) - (length - 1) * stride, 0)
    hashes = np.full(n_windows, _GOLDEN_GAMMA)
    for offset in range(0, length * stride, stride):
        hashes = mix64(hashes + values[offset : offset + n_windows])
    return hashes
