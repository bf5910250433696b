"""Tests for benchmark contamination detection. All questions and names are synthetic."""

from __future__ import annotations

import pytest

from meterloom.llm import decontamination, queries
from meterloom.llm.decontamination import (
    find_contamination,
    match_items,
    build_templates,
)
from meterloom.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    has_python_operator,
    read_sample_rows,
)
from tests.support import make_dataframe, collect_rows, collect_values

QUESTION_TEMPLATE = "{0} buys {2} {4} of rice and gives {3} {4} to {1}. How much rice does {0} have left?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ana", "Ben", 12, 5, "kg")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "What is 12 times 7?"),
    (3, "2 3 5 7 11 13 17 19 23"),
    (4, None),
    (5, "Why not?"),
    (None, "an item without an id is still looked for in all texts"),
]
CONTAMINATION_CASES = {
    BENCHMARK_ITEM: (True, False),
    BENCHMARK_ITEM.lower().replace(" ", "\n "): (True, False),
    BENCHMARK_ITEM.upper().replace(".", ";"): (True, False),
    QUESTION_TEMPLATE.format("Mary Jo", "Émile", "1,250.5", "seven", "pounds"): (
        True,
        True,
    ),
    QUESTION_TEMPLATE.format("Eve", "Tom", 9, 2, "kg").replace(
        "does Eve", "does Tom"
    ): (False, False),
    QUESTION_TEMPLATE.format("Eve", "Tom", 9, 2, "kg").replace("2 kg", "2 cups"): (
        False,
        False,
    ),
    QUESTION_TEMPLATE.format("Eve", "Eve", 9, 2, "kg"): (False, False),
    "Ana buys 12 kg of rice and gives a party": (False, False),
    "Kim 3 kg of Oslo and Bo 2 kg to Al. How Odd": (False, False),
    "what is 31 times 4": (True, True),
    "2 3 5 7 11 13 17 19 23": (True, False),
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": (False, False),
    "Why not?": (False, False),
    BENCHMARK_ITEMS[-1][1]: (True, False),
}


def test_templates_replace_values_with_typed_placeholders(spark):
    templates = build_templates(
        make_corpus(spark, ["If Mary Jo walks 3.5 km in two HOURS"]), "doc_id"
    )
    assert collect_values(templates, "template") == [
        ["if", "@", "walks", "#", "%", "in", "#", "%"]
    ]


@pytest.mark.parametrize("broadcast_keys", [0, decontamination.MAX_BROADCAST_KEYS])
def test_flags_consistent_variants_but_not_near_misses(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", broadcast_keys)
    texts = [
        f"{prose(i, 40)} {case} {prose(-i, 40)}"
        for i, case in enumerate(CONTAMINATION_CASES)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{prose(0, 60_000)} {BENCHMARK_ITEM}"]
    result_df = find_contamination(
        make_corpus(spark, texts),
        make_dataframe(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS),
    )
    actual = [
        row[1:]
        for row in collect_rows(result_df, "doc_id", "contaminated", "reparameterised")
    ]
    assert actual == [
        *CONTAMINATION_CASES.values(),
        *[(False, False)] * len(EDGE_CASE_TEXTS),
        (True, False),
    ]
    assert not has_python_operator(result_df)


def test_matches_passage_on_both_sides_of_insertion(spark):
    words = prose(1, 30).split()
    documents = make_corpus(
        spark, [" ".join([*words[:9], "as they say", *words[9:18]])]
    )
    matches = match_items(
        documents, make_dataframe(spark, SCHEMAS["benchmark"], [(7, " ".join(words))])
    )
    assert collect_rows(matches) == [(0, 7, 18, False)]


def test_sample_contamination_matches_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.lower().replace(".", " ").replace(",", " ").split()
        return set(zip(*(words[shift:] for shift in range(13)), strict=False))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row["text"])
            for row in read_sample_rows(sample_dir, "benchmark")
        )
    )
    documents = read_sample_rows(sample_dir, "documents")
    expected = [
        row["doc_id"]
        for row in documents
        if extract_ngrams(row["text"]) & benchmark_ngrams
    ]
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert expected and collect_values(contaminated_df, "doc_id") == expected


def test_handles_empty_tables_and_null_or_duplicate_ids(spark):
    documents = make_dataframe(
        spark,
        "doc_id bigint, text string",
        [(None, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)],
    )
    empty_benchmark, benchmark = (
        make_dataframe(spark, SCHEMAS["benchmark"], rows)
        for rows in ([], BENCHMARK_ITEMS)
    )
    assert collect_rows(find_contamination(documents, empty_benchmark)) == [
        (1, False, 0, 0, False)
    ]
    assert find_contamination(make_corpus(spark, []), benchmark).isEmpty()
