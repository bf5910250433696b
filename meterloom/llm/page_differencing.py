"""Extract the main text of web pages by removing lines shared with a neighbouring page.

Pages with similar paths on the same host use the same template. Their lines are aligned by longest
common subsequence (LCS), and matching lines are treated as template content. HTML markup is then
used to handle two cases that alignment gets wrong: sentences that appear in both articles by
coincidence, and boilerplate that varies between pages, such as comments.
"""

from __future__ import annotations

import os
from collections.abc import Collection, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lower,
    regexp_extract,
    size,
    struct,
    xxhash64,
)

from meterloom.llm.batches import map_rows
from meterloom.llm.html_lines import PROSE_TAGS, Line, extract_text_lines
from meterloom.llm.tables import deduplicate_by_id, stage_dataframe
from meterloom.operators.ordering import with_position

_HOST_AND_PATH_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)

# A neighbour that shares more than this fraction of a page's text may be the same article.
DUPLICATE_PAGE_THRESHOLD = 0.5


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``partner_id`` and ``n_shared_lines`` for each page.

    ``partner_id`` is the neighbour used for comparison, and ``n_shared_lines`` is the number of
    shared lines removed. Pages with no URL or no lines in common with a neighbour fall back to
    markup-only extraction. Null or empty HTML yields empty text. Pages with the same path are
    ordered by id. Null and duplicate ids are handled by :func:`deduplicate_by_id`; other columns
    are ignored.

    Alignment uses only line hashes, so pages are parsed twice but shuffled only once.
    """
    pages = deduplicate_by_id(pages, "page_id", "url", "html")
    fingerprints = stage_dataframe(
        map_rows(
            pages,
            _fingerprint_page,
            "page_id bigint, url string, lines array<bigint>, sizes array<int>",
        ),
        "outlines",
    )
    alignments = map_rows(
        fingerprints.drop("url").join(_find_neighbours(fingerprints), "page_id"),
        _align_with_partner,
        "page_id bigint, partner_id bigint, shared array<int>",
    )

    def extract_page_text(
        page_id: int, url: str, html: str, partner_id: int, shared: list[int]
    ) -> tuple:
        lines = extract_text_lines(html)
        template_indices = set(shared or ())
        content_indices = (
            _select_article_lines(lines, template_indices)
            if use_markup
            else set(range(len(lines))) - template_indices
        )
        text = "\n".join(lines[i].text for i in sorted(content_indices))
        return page_id, url, text, partner_id, len(template_indices - content_indices)

    # Force a sort-merge join: nearly every page has an alignment, so they are too large to broadcast.
    return map_rows(
        pages.join(
            stage_dataframe(alignments, "shared_lines").hint("merge"), "page_id", "left"
        ),
        extract_page_text,
        "page_id bigint, url string, text string, partner_id bigint, n_shared_lines int",
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common_values = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common_values]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common_values
    ]
    if len(left) < 2 or left == right:
        return indices
    mid = len(left) // 2
    prefix_lengths = _lcs_lengths(left[:mid], right)
    suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    prefix_lcs = longest_common_subsequence(left[:mid], right[:split])
    suffix_lcs = longest_common_subsequence(left[mid:], right[split:])
    return [indices[i] for i in prefix_lcs] + [indices[mid + i] for i in suffix_lcs]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = lengths[:-1] + (right_values == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended))
    return lengths


def _fingerprint_page(page_id: int, url: str | None, html: str | None) -> tuple:
    encoded_lines = [line.text.encode() for line in extract_text_lines(html)]
    return (
        page_id,
        url,
        [xxhash.xxh3_64_intdigest(t) >> 1 for t in encoded_lines],
        list(map(len, encoded_lines)),
    )


def _find_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Return each page's ``path`` and the previous and next pages on its host, sorted by path.

    A host may use several templates, so pages are also ranked within groups that share a host and
    first line. Positions are computed over sorted ranges, which spreads a host across many tasks.
    """
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    group_keys = array(xxhash64(lower(host)), xxhash64(lower(host), get("lines", 0)))
    positions = fingerprints.filter((size("lines") > 0) & (host != ""))
    positions = positions.select(
        "page_id", path.alias("path"), explode(group_keys).alias("order")
    )
    positions = with_position(positions, ["order"], ["path", "page_id"], "position")
    candidates = positions.join(fingerprints, "page_id").select(
        "order",
        explode(array(col("position") - 1, col("position") + 1)).alias("position"),
        struct("page_id", "path", "lines").alias("page"),
    )
    neighbour_pairs = positions.join(candidates, ["order", "position"])
    return neighbour_pairs.groupBy("page_id", "path").agg(
        collect_list("page").alias("neighbours")
    )


def _align_with_partner(
    page_id: int, lines: list[int], sizes: list[int], path: str, neighbours: list[dict]
) -> tuple:
    """Align with the overlapping neighbour whose path is closest, ranking likely duplicates last."""
    candidates = []
    for neighbour in neighbours:
        shared_indices = longest_common_subsequence(lines, neighbour["lines"])
        if 0 < len(shared_indices) < len(lines):
            overlap_ratio = sum(sizes[i] for i in shared_indices) / sum(sizes)
            prefix_length = len(os.path.commonprefix([path, neighbour["path"]]))
            candidates.append(
                (
                    max(overlap_ratio, DUPLICATE_PAGE_THRESHOLD),
                    -prefix_length,
                    neighbour["page_id"],
                    shared_indices,
                )
            )
    return page_id, *min(candidates, default=(None, []))[-2:]


def _select_article_lines(
    lines: list[Line], template_indices: Collection[int]
) -> set[int]:
    """Return the indices of non-template lines and shared article prose, excluding boilerplate."""
    content = {i: line for i, line in enumerate(lines) if not line.is_furniture}
    content = {i: line for i, line in content.items() if line.in_article} or content
    content_slots = {
        line.slot for i, line in content.items() if i not in template_indices
    }
    return {
        i
        for i, line in content.items()
        if i not in template_indices
        or (line.tag in PROSE_TAGS and (line.in_article or line.slot in content_slots))
    }
