"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁".encode()

# Maps a byte offset to (match length, replacement).
Matches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie, then null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_size :]

    def longest_rules(
        self, text: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Yield ``(offset, (length, replacement))`` for the longest rule matching at each offset.

        Trie traversal is vectorised across all offsets and advances one byte per step.
        """
        if not len(self._offsets):
            return
        lengths, values = np.zeros((2, len(text)), np.int32)
        starts = np.arange(len(text))
        nodes = np.full(len(text), self._offsets[0])
        depth = 0
        while n_active := np.searchsorted(starts, len(text) - depth):
            labels = text[starts[:n_active] + depth]
            nodes = nodes[:n_active] ^ labels
            has_child = self._labels[nodes] == labels
            starts = starts[:n_active][has_child]
            children = nodes[has_child]
            depth = depth + 1
            nodes = children ^ self._offsets[children]
            is_terminal = self._ends_rule[children]
            lengths[starts[is_terminal]], values[starts[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
        for start in np.flatnonzero(lengths).tolist():
            end = self._replacements.find(0, values[start])
            yield start, (int(lengths[start]), self._replacements[values[start] : end])


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalisation settings. ``symbols`` holds its user-defined pieces."""

    rules: CharacterMap
    symbols: tuple[bytes, ...]
    adds_space: bool
    space_is_suffix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        matches, start = self._matches(text), 0
        while self.squeezes_spaces:
            length, replacement = matches.get(start, (1, text[start : start + 1]))
            if replacement != b" ":
                break
            start += length
        if start == len(text):
            return b"", np.array([start], np.int32)

        output, source_offsets = _apply_replacements(text, matches)
        if self.squeezes_spaces:
            output, source_offsets = _collapse_spaces(output, source_offsets)
        if self.adds_space and not self.space_is_suffix:
            output = b" " + output
            source_offsets = np.append(np.int32(start), source_offsets)

        space = SPACE_MARK if self.marks_spaces else b" "
        widths = np.where(
            np.frombuffer(output + b"\0", np.uint8) == SPACE, len(space), 1
        )
        output = output.replace(b" ", space)
        source_offsets = np.repeat(source_offsets, widths)
        end = len(output)
        while self.squeezes_spaces and output.endswith(space, 0, end):
            end -= len(space)
        output = output[:end]
        source_offsets = source_offsets[: end + 1]
        if self.adds_space and self.space_is_suffix:
            output = output + space
            source_offsets = np.append(
                source_offsets, source_offsets[-1:].repeat(len(space))
            )
        return output, source_offsets

    def _matches(self, text: bytes) -> Matches:
        """Find matches by offset. User-defined symbols override rules and are left unchanged."""
        matches = dict(self.rules.longest_rules(np.frombuffer(text, np.uint8)))
        if self.symbols:
            symbol_patterns = map(
                re.escape, sorted(self.symbols, key=len, reverse=True)
            )
            for match in re.finditer(b"(?=(%b))" % b"|".join(symbol_patterns), text):
                matches[match.start()] = (len(match[1]), match[1])
        return matches


def _apply_replacements(text: bytes, matches: Matches) -> tuple[bytes, np.ndarray]:
    """Apply matches from left to right, skipping any that overlap one already applied."""
    is_char_start = (np.frombuffer(text + b"\0", np.uint8) & 0xC0) != 0x80
    char_offsets = np.maximum.accumulate(
        np.arange(len(text) + 1, dtype=np.int32) * is_char_start
    )
    parts, source_offsets, cursor = [], [], 0
    for start, (length, replacement) in sorted(matches.items()):
        if start >= cursor:
            parts += text[cursor:start], replacement
            source_offsets += char_offsets[cursor:start], char_offsets[
                start : start + 1
            ].repeat(len(replacement))
            cursor = start + length
    return b"".join([*parts, text[cursor:]]), np.concatenate(
        [*source_offsets, char_offsets[cursor:]]
    )


def _collapse_spaces(
    output: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces. In other runs, keep only spaces from the run's first source offset."""
    values = np.frombuffer(output, np.uint8)
    is_space = values == SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(values) + 1))
    )
    keep_mask = ~is_space | (
        (run_starts > 0) & (source_offsets[run_starts] == source_offsets[:-1])
    )
    return values[keep_mask].tobytes(), source_offsets[np.append(keep_mask, True)]
