"""Split texts into segments so that identical byte windows always get the same key.

A window's *anchor* (minimizer) is its fixed-length substring with the smallest hash, with ties
going to the leftmost. It depends only on the window's bytes, and consecutive windows usually share
it. A *segment* is the text spanned by such a run of windows, and its key is the anchor's hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from meterloom.llm.batches import Columns, map_batches, map_rows, iter_rows
from meterloom.llm.hashing import hash_windows
from meterloom.llm.tables import stage_dataframe

# ``start`` and ``end`` are document offsets; ``lead`` is the anchor's offset within the segment.
SEGMENT_SCHEMA = "doc_id bigint, start int, end int, key bigint, lead int, piece binary"

WINDOWS_PER_BATCH = 1 << 18
SEGMENTS_PER_BATCH = 1 << 14
MAX_CACHED_SEGMENTS = 1 << 18


def anchor_length(window_size: int) -> int:
    """Return a third of the window in bytes, rounded down to whole 8-byte words (at least one).

    This is long enough to make chance matches rare, yet short enough for many windows to share it.
    """
    return max(window_size // 24, 1) * 8


def find_anchored_runs(text: bytes, window_size: int) -> np.ndarray:
    """Return an array with three rows: each run's key, first window offset and anchor offset."""
    anchor_size = anchor_length(window_size)
    run_batches = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(text) - window_size + 1, WINDOWS_PER_BATCH):
        chunk = text[offset : offset + WINDOWS_PER_BATCH + window_size - 1]
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).astype(np.uint64)
        hashes = hash_windows(words, anchor_size // 8, stride=8)
        ranks = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchors = _sliding_minimum(ranks, window_size - anchor_size + 1).astype(
            np.uint32
        )
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        anchors = anchors[run_starts]
        run_batches.append(
            np.array(
                [hashes[anchors].view(np.int64), run_starts + offset, anchors + offset]
            )
        )
    return np.concatenate(run_batches, axis=1)


def find_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the segments whose key occurs more than once, as ``SEGMENT_SCHEMA`` rows.

    ``texts`` has ``doc_id`` and binary ``text`` columns. A first pass shuffles only the keys and
    records those that occur once in a bitmap per document. It is a plain aggregation, so hot keys
    are combined map-side and are never used as join keys.

    Frequent segments are also deduplicated map-side: a segment that the task recently emitted from
    an earlier position is returned as offsets only, with a null ``piece``.
    """
    keys = map_rows(
        texts,
        lambda doc_id, text: (doc_id, find_anchored_runs(text, window_size)[0]),
        "doc_id bigint, keys array<bigint>",
    )
    key_counts = keys.select("doc_id", posexplode("keys").alias("run", "key")).groupBy(
        "key"
    )
    key_counts = key_counts.agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("doc_id", "run"))
    )
    bitmap_words = key_counts.filter("n = 1").groupBy(
        "doc_id", shiftright("run", 6).alias("word")
    )
    bitmap_words = bitmap_words.agg(expr("bit_or(shiftleft(1L, run & 63)) AS bits"))
    singleton_bitmaps = bitmap_words.groupBy("doc_id").agg(
        collect_list(struct("word", "bits")).alias("lone")
    )

    def segment_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen_segments: set[bytes] = set()
        documents = (row for batch in batches for row in iter_rows(batch))
        rows = (
            segment
            for row in documents
            for segment in _iter_segments(*row, window_size, seen_segments)
        )
        while batch_rows := list(islice(rows, SEGMENTS_PER_BATCH)):
            yield zip(*batch_rows, strict=True)

    texts_with_bitmaps = texts.join(
        stage_dataframe(singleton_bitmaps, "lone_pieces"), "doc_id", "left"
    )
    return map_batches(
        texts_with_bitmaps.sortWithinPartitions("doc_id"),
        segment_partition,
        SEGMENT_SCHEMA,
    )


def extend_anchors(
    segments: DataFrame, window_size: int, anchor_size: int
) -> tuple[DataFrame, int]:
    """Lengthen anchors to spread segments over more keys; return the segments and new anchor size.

    Each window extends its anchor by half of its remaining bytes: to the left if there is room,
    otherwise to the right. This splits a segment into at most two, and identical windows still
    share a key.
    """
    extension = (window_size - anchor_size + 1) // 2
    anchor_offset = col("lead")
    max_offset = length("piece") - window_size

    def build_subsegment(
        first_window: Column, last_window: Column, anchor: Column
    ) -> Column:
        return when(
            first_window <= last_window,
            struct(
                xxhash64(substring("piece", anchor + 1, anchor_size + extension)).alias(
                    "key"
                ),
                "doc_id",
                (col("start") + first_window).alias("start"),
                (anchor - first_window).alias("lead"),
                substring(
                    "piece", first_window + 1, last_window - first_window + window_size
                ).alias("piece"),
            ),
        )

    left_extended = build_subsegment(
        lit(0), least(anchor_offset - extension, max_offset), anchor_offset - extension
    )
    right_extended = build_subsegment(
        greatest(anchor_offset - extension + 1, lit(0)), max_offset, anchor_offset
    )
    subsegments = segments.select(inline(array(left_extended, right_extended)))
    return subsegments.filter("piece IS NOT NULL"), anchor_size + extension


def _iter_segments(
    doc_id: int,
    text: bytes,
    singleton_bitmap: list[dict] | None,
    window_size: int,
    seen_segments: set[bytes],
) -> Iterator[tuple]:
    """Yield a text's ``SEGMENT_SCHEMA`` rows, with offsets only for segments already seen.

    Overlapping or adjacent duplicate spans are merged, so periodic text produces few rows.
    """
    duplicate_spans: list[list[int]] = []
    for key, start, anchor, end in _iter_unmasked_runs(
        singleton_bitmap or [], text, window_size
    ):
        segment = text[start:end]
        if segment not in seen_segments:
            if len(seen_segments) == MAX_CACHED_SEGMENTS:
                seen_segments.clear()
            seen_segments.add(segment)
            yield doc_id, start, end, key, anchor - start, segment
        elif duplicate_spans and start <= duplicate_spans[-1][1]:
            duplicate_spans[-1][1] = end
        else:
            duplicate_spans.append([start, end])
    yield from (
        (doc_id, start, end, None, None, None) for start, end in duplicate_spans
    )


def _iter_unmasked_runs(
    bitmap: list[dict], text: bytes, window_size: int
) -> Iterator[list[int]]:
    """Yield the key, start, anchor and end of each run whose bit is not set in ``bitmap``."""
    runs = find_anchored_runs(text, window_size)
    n_runs = runs.shape[1]
    words = np.zeros(n_runs // 64 + 1, "<i8")
    for entry in bitmap:
        words[entry["word"]] = entry["bits"]
    is_unset = np.unpackbits(words.view(np.uint8), count=n_runs, bitorder="little") == 0
    ends = np.append(runs[1, 1:] + window_size - 1, len(text))[:n_runs]
    unmasked_runs = np.vstack([runs, ends]).T[is_unset]
    for offset in range(0, len(unmasked_runs), SEGMENTS_PER_BATCH):
        yield from unmasked_runs[offset : offset + SEGMENTS_PER_BATCH].tolist()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
