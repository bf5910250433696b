"""Queries that run each corpus operator on the full tables in a data directory and report per row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    str_to_map,
)

from meterloom.llm.decontamination import find_contamination
from meterloom.llm.near_duplicates import find_near_duplicates
from meterloom.llm.page_differencing import extract_main_text
from meterloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from meterloom.llm.quality_classifier import score_quality
from meterloom.llm.quality_rules import apply_quality_rules
from meterloom.llm.repeated_passages import remove_repeated_passages
from meterloom.llm.sharding import assign_shards, build_balanced_tree, place
from meterloom.llm.tables import read_corpus_table, stage_dataframe, to_utf8_bytes
from meterloom.llm.warc_reader import assemble_captures, read_records
from meterloom.llm.warc_writer import write_archives
from meterloom.session import new_scratch_path

MODEL_FILE = "piece_bpe_32k.model"

# Per-document overhead in a shard's index, in addition to the text.
ROW_OVERHEAD_BYTES = 16


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, or the default model from ``TOKENIZER_DIR``."""
    return PieceModel.load(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, anomaly score and whether it passes the quality rules."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_results = apply_quality_rules(documents, labels)
    return quality_results.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained by deduplication."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the neighbouring page it was compared with."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's quality score, holding out 20% of ids from training as a test set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(documents, labels.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory and return each page's record metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    captures = assemble_captures(read_records(spark, folder, payloads=False))
    page_id = str_to_map(col("metadata")[0]["head"], lit("\r\n"), lit(": "))["page-id"]
    fields = ("record_id", "type", "refers_to", "payload_bytes", "payload_digest")
    responses = captures.select(
        page_id.cast("bigint").alias("page_id"),
        *(f"response.{name}" for name in fields),
    )
    responses = stage_dataframe(responses, "stored_pages")
    join_condition = coalesce("page.refers_to", "page.record_id") == col(
        "holder.record_id"
    )
    return (
        responses.alias("page")
        .join(responses.alias("holder"), join_condition, "left")
        .selectExpr(
            "page.page_id",
            "holder.payload_bytes",
            "holder.payload_digest",
            "page.type AS record_type",
            "IF(page.type = 'revisit', holder.page_id, NULL) AS refers_to",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    documents, benchmark_items = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark_items)


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard for ``n_shards + 1``."""
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    resharded = place(entries, build_balanced_tree(n_shards + 1)).withColumnRenamed(
        "shard", "grown_shard"
    )
    assigned = assign_shards(resharded, build_balanced_tree(n_shards))
    return assigned.select(
        *entries.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of duplicate text removed from each document and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and bytes spanned."""
    model = load_piece_model(model_path)
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_pieces(col("ids"), model), 256).alias("decoded_sha256"),
        (array_max("ends") - array_min("starts")).cast("bigint").alias("spanned_bytes"),
    )
