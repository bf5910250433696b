"""Run pipeline stages with checkpoints, so an interrupted run resumes after its last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.tables import SHUFFLE_CLEANUP_SETTINGS, read_corpus_table
from meterloom.session import scoped_settings, scratch_scope
from meterloom.sinks.tables import Table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, Table]:
    """Run the named stages on ``documents`` and return each stage's table under ``output_dir``.

    A stage is skipped if its output already exists for the same sequence of upstream stages, so an
    output directory corresponds to a single snapshot of the input data. A stage interrupted while
    writing is rerun. Each stage's intermediate tables are deleted as soon as it finishes.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    results = {}
    for name, stage in stages:
        table = Table(spark, f"{output_dir}/{'-'.join([*results, name])}")
        if not table.exists():
            with scratch_scope(spark), scoped_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
                table.replace(stage(spark, documents, data_dir))
        documents, results[name] = table.read(), table
    return results
