"""Pipeline stages that turn raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Stages that compare documents require unique ids, so
they drop rows with a null id and deduplicate by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from meterloom.llm.decontamination import find_contamination
from meterloom.llm.near_duplicates import find_near_duplicates
from meterloom.llm.pieces import decode_pieces, encode_pieces
from meterloom.llm.quality_rules import apply_quality_rules
from meterloom.llm.queries import load_piece_model
from meterloom.llm.repeated_passages import remove_repeated_passages
from meterloom.llm.tables import deduplicate_by_id, read_corpus_table, stage_dataframe


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, calibrated on the labels in ``data_dir``."""
    documents = _deduplicate_documents(documents)
    quality_results = apply_quality_rules(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return _exclude_rejected(documents, quality_results.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    documents = _deduplicate_documents(documents)
    return _exclude_rejected(
        documents, find_near_duplicates(documents).filter("NOT kept")
    )


def cut_repeated_passages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute ``n_chars``."""
    passthrough_columns = {
        name: col("carried")[name] for name in documents.drop("doc_id", "text").columns
    }
    deduplicated = remove_repeated_passages(documents, carry=list(passthrough_columns))
    n_chars = length("text").cast("bigint")
    return deduplicated.withColumns({**passthrough_columns, "n_chars": n_chars}).select(
        documents.columns
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``."""
    documents = _deduplicate_documents(documents)
    contamination_results = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return _exclude_rejected(documents, contamination_results.filter("contaminated"))


def tokenize(
    spark: SparkSession,
    documents: DataFrame,
    data_dir: str,
    model_path: str | None = None,
) -> DataFrame:
    """Return each document's token ids, byte spans, token count and a digest of the decoded text."""
    model = load_piece_model(model_path)
    return encode_pieces(documents, model).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "decoded_sha256": sha2(decode_pieces(col("ids"), model), 256),
        }
    )


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    other_columns = documents.drop("doc_id", "text").columns
    return deduplicate_by_id(documents, "doc_id", "text", *other_columns).select(
        documents.columns
    )


def _exclude_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rejected ids with a sort-merge anti join; they grow with the corpus, so avoid a broadcast."""
    rejected_ids = stage_dataframe(rejected.select("doc_id"), "rejected").hint("merge")
    return documents.join(rejected_ids, "doc_id", "anti").select(documents.columns)
