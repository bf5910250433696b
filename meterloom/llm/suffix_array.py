"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only *S-type* suffixes, those smaller than their successors, are sorted by comparison. An L-type
suffix is its first byte followed by a smaller suffix, so a single ascending scan of the buckets
visits the successors in sorted order and induces the position of every L-type suffix.
"""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffix array of ``text``; ``order`` holds offsets sorted by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        padded = text + bytes(max(depth, 8))
        self.depth = depth
        self._bytes = np.frombuffer(text, np.uint8)
        self._heads = np.ndarray(len(text), ">u8", padded, strides=(1,))
        self._prefixes = np.ndarray(len(text), f"S{depth}", padded, strides=(1,))
        is_s_type = _classify_suffix_types(self._bytes)
        self.order = self._induce(self._sort(np.flatnonzero(is_s_type)), is_s_type)

    def common_prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's common prefix length with the previous one, capped at ``depth``."""
        prefixes = self._prefixes[suffixes].view(np.uint8).reshape(-1, self.depth)
        mismatches = np.ones((len(prefixes), self.depth + 1), bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
        min_lengths = len(self._bytes) - np.maximum(suffixes, np.roll(suffixes, 1))
        return np.minimum(mismatches.argmax(axis=1), min_lengths)

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes, presorting on the first 8 bytes as integers to speed up the string sort."""
        suffixes = suffixes[np.argsort(self._heads[suffixes].astype(np.uint64))]
        return suffixes[np.argsort(self._prefixes[suffixes], kind="stable")]

    def _induce(self, s_suffixes: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
        """Induce the full order. Each bucket holds L-type suffixes in scan order, then S-type."""
        text = self._bytes
        if not len(text):
            return s_suffixes
        follows_l_type = np.append(False, ~is_s_type[:-1])
        bucket_sizes = np.bincount(text, minlength=256)
        l_counts = bucket_sizes - np.bincount(text[s_suffixes], minlength=256)
        bucket_ends = bucket_sizes.cumsum()
        next_free = bucket_ends - bucket_sizes
        order = np.empty(len(text), np.int64)
        order[np.arange(len(s_suffixes)) + l_counts.cumsum()[text[s_suffixes]]] = (
            s_suffixes
        )

        def append_to_buckets(suffixes: np.ndarray) -> None:
            first_bytes = text[suffixes]
            counts = np.bincount(first_bytes, minlength=256)
            slots = np.repeat(next_free - counts.cumsum() + counts, counts) + np.arange(
                len(suffixes)
            )
            order[slots] = suffixes[np.argsort(first_bytes, kind="stable")]
            next_free[:] += counts

        def induce_from_range(start: int, stop: int) -> int:
            scanned = order[start:stop]
            append_to_buckets(scanned[follows_l_type[scanned]] - 1)
            return stop

        append_to_buckets(np.array([len(text) - 1]))
        for byte in np.flatnonzero(bucket_sizes):
            cursor = bucket_ends[byte] - bucket_sizes[byte]
            while cursor < next_free[byte]:
                cursor = induce_from_range(cursor, next_free[byte])
            induce_from_range(cursor, bucket_ends[byte])
        return order


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, whose next different byte is greater. End of text sorts lowest."""
    deltas = np.diff(text.astype(np.int16), append=np.int16(-1))
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))
