"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from meterloom.llm import queries
from meterloom.llm.components import connected_components
from meterloom.llm.minhash import OnePermutationHasher, shingle_hashes
from meterloom.llm.near_duplicates import find_near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose, read_sample_rows
from tests.support import make_dataframe, collect_rows


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({" ".join(words[i : i + shingle_size]) for i in starts})
    group_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], i == group_ids[i])
        for i in range(len(texts))
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("n_words", [9, 45, 3000])
def test_minhash_estimates_jaccard_similarity(n_words):
    hasher = OnePermutationHasher(40, 5)
    estimates = []
    for trial in range(60):
        words = [f"w{trial}x{i}" for i in range(n_words + n_words // 3)]
        parts = (
            " ".join(part).encode() for part in (words[:n_words], words[-n_words:])
        )
        left, right = (hasher.signature(shingle_hashes(part, 1)) for part in parts)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)


def test_connected_components_of_shuffled_path_cycle_and_self_loop(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        (501, 502),
        (502, 500),
        (500, 501),
        (7000, 7000),
    ]
    components = collect_rows(
        connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
    )
    assert components == [
        *((node, 0) for node in range(1, 300)),
        (501, 500),
        (502, 500),
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")]
    assert collect_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_near_duplicates(texts, 4)


def test_finds_pairs_missed_by_initial_centers(spark):
    base, boilerplate = prose(1, 300), prose(2, 200)
    texts = [
        *(apply_random_edits(base, seed, 3 + seed % 7) for seed in range(90)),
        *(f"{boilerplate} {prose(100 + n, 110 - n)}" for n in range(100)),
        base,
    ]
    assert collect_rows(
        find_near_duplicates(make_corpus(spark, texts))
    ) == brute_force_near_duplicates(texts, 5)


def test_handles_edge_case_texts_transitive_matches_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(400)]
    long_text = prose(3, 50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "É x", "é x", long_text, apply_random_edits(long_text, 0, 50)),
        *(" ".join(words[:size]) for size in (14, 12, 10)),
        *(" ".join(words[start : start + 104]) for start in range(100, 280, 10)),
    ]
    assert collect_rows(
        find_near_duplicates(make_corpus(spark, texts))
    ) == brute_force_near_duplicates(texts, 5)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(None, "b"), (1, "a"), (1, "b"), (1, None), (2, "b"), (2, "b")]
    result_df = find_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )
    assert collect_rows(result_df) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
