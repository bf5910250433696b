"""Text statistics used by the quality rules and the quality classifier.

Words are split on ASCII whitespace. Null text has no words, and all ratios are 0 for text
without words.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from meterloom.llm.batches import map_rows
from meterloom.llm.tables import to_utf8_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Words up to this many bytes are a proxy for stop words, which would need a list per language.
SHORT_WORD_LENGTH = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
)

RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}

_OTHER, _CAPITAL, _LETTER, _DIGIT = range(4)


def _classify_code_point(code: int) -> int:
    category = unicodedata.category(chr(code))
    if category == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _OTHER)


_CHAR_CLASSES = np.fromiter(map(_classify_code_point, range(1 << 16)), np.uint8)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for each row's full ``text``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by trigrams that occur at least twice, including the first occurrence.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS))
    texts = documents.select(col("doc_id").cast("bigint"), to_utf8_bytes("text"))
    counts = map_rows(
        texts, lambda doc_id, text: (doc_id, *_compute_counts(text)), schema
    )
    return counts.withColumns(
        {
            name: coalesce(try_divide(*operands), lit(0.0))
            for name, operands in RATIO_COLUMNS.items()
        }
    )


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_counts = np.bincount(
        _CHAR_CLASSES.take(code_points, mode="clip"), minlength=4
    )
    n_spaces = len(text) - word_lengths.sum()
    return (
        len(words),
        len(code_points) - n_spaces,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        class_counts[_CAPITAL] + class_counts[_LETTER],
        class_counts[_CAPITAL],
        class_counts[_DIGIT],
        np.count_nonzero(word_lengths <= SHORT_WORD_LENGTH),
        len(word_counts),
        max(word_counts.values(), default=0),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    n_ngrams = len(words) - REPEAT_WINDOW + 1
    if n_ngrams < 2:
        return 0
    ngrams = zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    first_seen = np.fromiter(
        map({}.setdefault, ngrams, range(n_ngrams)), np.int64, n_ngrams
    )
    is_repeated = np.bincount(first_seen)[first_seen] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
