"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é😀\x00 \xa0x",
    "a" * 700,
    "to be " * 400,
    "x\n\nx\nx \nx",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "kept count key bucket score size start position words component_id label slot".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vo zi pu dra fen gor hul".split()

    def generate_word() -> str:
        use_stopword = rng.random() < 0.3
        stopword = rng.choice("the of and to in is a it as on".split())
        return (
            stopword
            if use_stopword
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by applying one of three noise patterns, chosen by seed."""
    words = prose(seed, n_words).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal ones, to test for name collisions."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with ids starting at 0."""
    documents = make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))
    return with_conflicting_columns(documents).repartition(3)


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs Python code."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
