"""Tests for suffix arrays and repeated passage removal, checked against brute-force results."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from meterloom.llm import queries
from meterloom.llm.anchors import WINDOWS_PER_BATCH
from meterloom.llm.repeated_passages import remove_repeated_passages
from meterloom.llm.suffix_array import SuffixArray
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose, read_sample_rows
from tests.support import make_dataframe, collect_rows


def brute_force_repeated_passages(texts: list[str | None], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if text[i : i + window] in seen:
                removed_mask[i : i + window] = True
            seen.add(text[i : i + window])
        runs = re.finditer(b"\1+", removed_mask.tobytes())
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return rows


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))])
@pytest.mark.parametrize("depth", [3, 9, 200])
def test_suffix_array_is_sorted_with_correct_lcp_lengths(alphabet, depth):
    for size in range(150):
        text = bytes(random.Random(size).choices(alphabet, k=size))
        suffix_array = SuffixArray(text, depth)
        prefixes = [text[i : i + depth] for i in suffix_array.order]
        assert sorted(suffix_array.order) == list(range(size))
        assert prefixes == sorted(
            prefixes, key=lambda prefix: prefix.ljust(depth, b"\0")
        )
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert suffix_array.common_prefixes(suffix_array.order).tolist() == lcp_lengths


@pytest.mark.parametrize(
    ("window", "pieces_per_key"), [(100, 8192), (100, 3), (8, 40), (31, 8192)]
)
def test_removals_match_brute_force(spark, window, pieces_per_key):
    passage, line = prose(1, 60), prose(2, 12)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{prose(seed, 30)} {passage} {prose(-seed, 9)}" for seed in range(10, 30)),
        *(f"{prose(seed % 7, 20)} {line} {prose(seed, 20)}" for seed in range(30, 60)),
        *("0123456789" * 3 + "x" * size for size in (69, 69, 70, 70)),
        *(passage[:60], passage[60:120], prose(3, 40) * 3),
    ]
    deduplicated_df = remove_repeated_passages(
        make_corpus(spark, texts), window, pieces_per_key
    )
    assert collect_rows(deduplicated_df.drop("text")) == brute_force_repeated_passages(
        texts, window
    )


def test_sample_and_long_text_match_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    assert collect_rows(queries.passage_removals(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeated_passages(texts, 100)
    ]
    long_text = prose(0, 60_000).replace("é", "e")
    texts = [
        long_text[WINDOWS_PER_BATCH - 150 : WINDOWS_PER_BATCH + 150],
        long_text + long_text[:500],
    ]
    deduplicated_df = remove_repeated_passages(make_corpus(spark, texts))
    assert collect_rows(deduplicated_df.drop("text")) == brute_force_repeated_passages(
        texts, 100
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    rows = [(None, "abcdefghé"), (1, "abcdefghé"), (1, "abcdefghé"), (2, "!abcdefghè?")]
    deduplicated_df = remove_repeated_passages(
        make_dataframe(spark, "doc_id bigint, text string", rows), 8
    )
    assert collect_rows(deduplicated_df, "doc_id", "kept_bytes", "text") == [
        (1, "abcdefghé".encode(), "abcdefghé"),
        (2, b"!\xa8?", "!?"),
    ]
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()
