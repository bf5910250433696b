"""Word shingles and one-permutation MinHash signatures.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash. An empty bin
copies the first non-empty bin in its own fixed random probe sequence ("optimal densification",
Shrivastava, 2017).
"""

from __future__ import annotations

import numpy as np
import xxhash

from meterloom.llm.hashing import hash_windows, mix64


def shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``size``-word shingles, ASCII-lowercased. Shorter texts yield just one."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(size, len(words)))), strict=False)
    )


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of :func:`shingles`."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    sorted_hashes = np.sort(hash_windows(word_hashes, min(size, len(words))))
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


class OnePermutationHasher:
    """Computes MinHash signatures with ``bands * rows_per_band`` bins."""

    def __init__(self, bands: int, rows_per_band: int, seed: int = 0):
        self.bands = bands
        self.n_bins = bands * rows_per_band
        rng = np.random.default_rng(seed)
        probe_ranks = np.tile(np.arange(self.n_bins, dtype=np.uint16), (self.n_bins, 1))
        self._visited_at = rng.permuted(probe_ranks, axis=1)
        self._salts = rng.integers(1 << 64, size=self.n_bins, dtype=np.uint64)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash for each bin. ``hashes`` must be sorted and non-empty."""
        bins = (hashes >> 32) * np.uint64(self.n_bins) >> 32
        is_bin_min = np.append(True, bins[1:] != bins[:-1])
        filled_bins = bins[is_bin_min]
        min_hashes = hashes[is_bin_min]
        signature = np.empty(self.n_bins, np.uint64)
        signature[filled_bins] = min_hashes
        is_empty = np.ones(self.n_bins, bool)
        is_empty[filled_bins] = False
        signature[is_empty] = min_hashes[
            self._visited_at[is_empty][:, filled_bins].argmin(axis=1)
        ]
        return signature

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or an empty array if there are no hashes."""
        if not len(hashes):
            return hashes.view(np.int64)
        salted = mix64(self.signature(hashes) ^ self._salts)
        return salted.reshape(self.bands, -1).sum(axis=1).view(np.int64)
