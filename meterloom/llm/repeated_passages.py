"""Exact substring deduplication: remove passages seen earlier in the corpus, using suffix arrays.

A single suffix array would be many times larger than the corpus. Instead, texts are split into
segments, keyed so that identical windows share a key (see ``anchors``), and each task builds suffix
arrays for a few keys at a time. Adjacent suffixes whose common prefix covers a full window are
duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from meterloom.llm.anchors import anchor_length, extend_anchors, find_candidate_segments
from meterloom.llm.batches import Columns, map_batches, map_rows
from meterloom.llm.suffix_array import SuffixArray
from meterloom.llm.tables import deduplicate_by_id, stage_dataframe, to_utf8_bytes

# Sized so that each suffix array fits in the CPU cache.
SEGMENTS_PER_ARRAY = 2048

SPAN_SCHEMA = "doc_id bigint, start int, end int"
RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>,
    kept_bytes binary, text string"""


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 100,
    max_segments_per_key: int = 8192,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. For each document, the result contains
    ``n_bytes``, the maximal ``removed`` spans as half-open byte offsets, the remaining
    ``kept_bytes``, and their decoded ``text``, with partial characters at span boundaries dropped.

    Keys with more than ``max_segments_per_key`` segments are split, which bounds task memory
    without affecting the result. Null text is treated as empty. Null and duplicate ids are handled
    by :func:`deduplicate_by_id`. The ``carry`` columns are passed through in a ``carried`` struct;
    other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError(f"a passage must have at least 8 bytes, got {min_bytes}")
    passthrough_columns = {"carried": struct(*carry)} if carry else {}
    unique_docs = deduplicate_by_id(documents, "doc_id", "text", *carry)
    unique_docs = unique_docs.withColumns(
        {"text": to_utf8_bytes("text"), **passthrough_columns}
    ).select("doc_id", "text", *passthrough_columns)
    candidates = stage_dataframe(
        find_candidate_segments(unique_docs.select("doc_id", "text"), min_bytes),
        "pieces",
    )
    segments = candidates.filter("key IS NOT NULL").drop("end")
    segments, duplicate_span_dfs = _split_skewed_keys(
        segments, min_bytes, max_segments_per_key
    )
    duplicate_span_dfs.append(
        candidates.filter("key IS NULL").select("doc_id", "start", "end")
    )

    def find_partition_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_repeated_spans(batch, min_bytes)
            for batch in _rebatch_on_key_boundaries(batches)
        )

    partitioned = segments.drop("lead").repartition("key").sortWithinPartitions("key")
    spans = reduce(
        DataFrame.union,
        duplicate_span_dfs,
        map_batches(partitioned, find_partition_spans, SPAN_SCHEMA),
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    spans_by_doc = stage_dataframe(
        spans_by_doc.select("doc_id", "spans.start", "spans.end"), "repeated_spans"
    )
    return map_rows(
        unique_docs.join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        RESULT_SCHEMA,
        list(passthrough_columns),
    )


def _split_skewed_keys(
    segments: DataFrame, window_size: int, max_segments_per_key: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split keys over ``max_segments_per_key``, returning the segments and dropped duplicate spans.

    Identical segments under a skewed key are deduplicated, and the earliest is rekeyed with a
    longer anchor. Anchors reach the window size in a logarithmic number of iterations, at which
    point no key is skewed.
    """
    balanced_dfs = []
    duplicate_span_dfs = []
    anchor_size = anchor_length(window_size)
    while True:
        key_counts = segments.groupBy("key").count()
        skewed_keys = stage_dataframe(
            key_counts.filter(col("count") > max_segments_per_key).select("key"),
            "crowded_keys",
        )
        if skewed_keys.isEmpty():
            break
        balanced_dfs.append(segments.join(skewed_keys, "key", "anti"))
        skewed_segments = segments.join(skewed_keys, "key", "semi")
        first_occurrence = F.min(struct("doc_id", "start")).alias("at")
        earliest = skewed_segments.groupBy("key", "lead", "piece").agg(first_occurrence)
        segments = stage_dataframe(
            earliest.select("key", "at.*", "lead", "piece"), "earliest_pieces"
        )
        spans = skewed_segments.selectExpr(
            "doc_id", "start", "start + length(piece) AS end"
        )
        duplicate_span_dfs.append(spans.join(segments, ["doc_id", "start"], "anti"))
        if anchor_size == window_size:
            break
        segments, anchor_size = extend_anchors(segments, window_size, anchor_size)
    return reduce(DataFrame.unionByName, balanced_dfs, segments), duplicate_span_dfs


def _rebatch_on_key_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted segments into small batches without splitting a key across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while pending.num_rows > SEGMENTS_PER_ARRAY:
            keys = pending["key"].to_numpy()
            end = int(np.searchsorted(keys, keys[SEGMENTS_PER_ARRAY - 1], side="right"))
            if end == len(keys):
                break
            yield pending[:end]
            pending = pending[end:]
    if pending is not None:
        yield pending


def _find_repeated_spans(batch: pa.RecordBatch, window_size: int) -> Columns:
    """Return the spans of windows that occur earlier in the batch, as ``SPAN_SCHEMA`` columns."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    segments = batch["piece"].to_pylist()
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    ends = sizes.cumsum()
    is_window_start = np.repeat(ends, sizes) - np.arange(sizes.sum()) >= window_size

    suffix_array = SuffixArray(b"".join(segments), window_size)
    window_offsets = suffix_array.order[is_window_start[suffix_array.order]]
    group_starts = np.flatnonzero(
        suffix_array.common_prefixes(window_offsets) < window_size
    )
    is_duplicate = is_window_start
    is_duplicate[np.minimum.reduceat(window_offsets, group_starts)] = False

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(ends, run_starts, side="right")
    offset_shift = (batch["start"].to_numpy() - ends + sizes)[segment_indices]
    return (
        batch["doc_id"].take(segment_indices),
        run_starts + offset_shift,
        run_ends + offset_shift + window_size - 1,
    )


def _remove_spans(
    doc_id: int, text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    removed_spans, retained_chunks, cursor = [], [], 0
    for start, end in sorted(zip(starts or (), ends or (), strict=True)):
        if not removed_spans or start > cursor:
            retained_chunks.append(text[cursor:start])
            removed_spans.append({"start": start})
        removed_spans[-1]["end"] = cursor = max(cursor, end)
    retained_chunks.append(text[cursor:])
    decoded_text = "".join(chunk.decode(errors="ignore") for chunk in retained_chunks)
    return doc_id, len(text), removed_spans, b"".join(retained_chunks), decoded_text
