"""Corpus pipeline that filters, deduplicates and tokenizes the ``documents`` table."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm import stages
from meterloom.llm.resumable import run_stages
from meterloom.llm.tables import read_corpus_table, stage_dataframe
from meterloom.session import build_session

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = stage_dataframe(stage(spark, documents, sf_dir), name)
    return documents


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's document count and output paths."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    results = run_stages(build_session(), STAGES, args.data_dir, args.output)
    for name, table in results.items():
        print(name, table.read().count(), *table.live_folders(), sep="\t")


if __name__ == "__main__":
    main()
