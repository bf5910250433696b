"""Near-duplicate detection using one-permutation MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each member of an LSH bucket is compared only with the bucket's centre, so a bucket of n
   documents yields n - 1 candidate pairs. Each pair is verified exactly on its full shingle sets.
3. A star misses an edge when two members are similar to each other but not to the centre. Documents
   that may be affected are re-bucketed by their rarest shingles (prefix filtering), which separates
   those that share only boilerplate without losing any edge. More stars are then built in these
   buckets until no bucket spans multiple components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    row_number,
    struct,
    when,
)

from meterloom.llm.batches import map_rows
from meterloom.llm.components import connected_components, with_component
from meterloom.llm.minhash import OnePermutationHasher, shingle_hashes, shingles
from meterloom.llm.tables import deduplicate_by_id, stage_dataframe, to_utf8_bytes
from meterloom.operators.joins import prepare_for_skew_join
from meterloom.operators.ordering import GROUP_LIMIT_THRESHOLD, top_n_per_group

# The number of centres per unresolved bucket grows by this factor on each iteration.
CENTRE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their word shingles reaches ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def links(self, text: bytes, other_text: bytes) -> bool:
        """Return whether two texts meet the threshold, comparing exact shingles, not hashes."""
        left = shingles(text, self.shingle_words)
        right = shingles(other_text, self.shingle_words)
        n_shared = len(left & right)
        return n_shared >= math.ceil(
            self.threshold * (len(left) + len(right) - n_shared)
        )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    rows_per_band: int = 5,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    LSH misses a pair with similarity s with probability ``(1 - s ** rows_per_band) ** bands``. With
    the defaults, this is 1e-7 at the threshold and lower above it.

    Null texts and texts without words have no shingles and never match. Null and duplicate ids are
    handled by :func:`deduplicate_by_id`; extra columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = deduplicate_by_id(documents, "doc_id", "text").withColumn(
        "text", to_utf8_bytes("text")
    )
    hasher = OnePermutationHasher(bands, rows_per_band)
    sketches = stage_dataframe(
        _compute_sketches(texts, shingle_words, hasher), "sketches"
    )
    representatives = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id")
    )

    star_edges = stage_dataframe(
        _build_star_edges(sketches.join(representatives, "doc_id", "semi")), "spokes"
    )
    texts = stage_dataframe(_join_edge_texts(star_edges, texts), "candidate_texts")
    components = connected_components(
        _verify_candidate_pairs(star_edges, texts, similarity)
    )
    unresolved_ids = (
        _find_unresolved_bucket_members(star_edges, components)
        .select("doc_id")
        .distinct()
    )
    components = _resolve_remaining_links(unresolved_ids, components, texts, similarity)

    digest_components = with_component(representatives, components).select(
        "set_digest", "component_id"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return (
        sketches.join(prepare_for_skew_join(digest_components), "set_digest")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: OnePermutationHasher
) -> DataFrame:
    def compute_sketch(doc_id: int, text: bytes) -> tuple:
        hashes = shingle_hashes(text, shingle_words)
        return (
            doc_id,
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            hasher.buckets(hashes),
        )

    schema = (
        "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>"
    )
    return map_rows(texts, compute_sketch, schema)


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Pair the ``centre`` (smallest id) of each ``bucket`` with every other member's ``doc_id``."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("n")
    )
    centres = stage_dataframe(bucket_stats.filter("n > 1").drop("n"), "centres")
    return members.join(centres, "bucket").filter("doc_id != centre")


def _join_edge_texts(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to documents that appear in ``edges``.

    This is the only shuffle of all texts. Candidates grow with the corpus, so they are not broadcast.
    """
    candidate_ids = edges.select(
        explode(array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    return texts.join(candidate_ids.hint("merge"), "doc_id", "semi")


def _verify_candidate_pairs(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``doc_id`` and ``centre`` pairs that meet the similarity threshold."""
    pairs = edges.select("doc_id", "centre").distinct()
    pairs_with_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    compared_pairs = map_rows(
        pairs_with_texts.select("doc_id", "centre", "text", "centre_text"),
        lambda doc_id, centre, *text_pair: (
            doc_id,
            centre,
            similarity.links(*text_pair),
        ),
        "doc_id bigint, centre bigint, linked boolean",
    )
    return stage_dataframe(compared_pairs.filter("linked").drop("linked"), "links")


def _find_unresolved_bucket_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``in_largest`` flags members of the largest component within their bucket.
    """
    members = with_component(members, components)
    component_sizes = members.groupBy("bucket", "component_id").count()
    largest = F.max(struct("count", "component_id"))["component_id"].alias("largest")
    buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, count("*").alias("n"))
        .filter("n > 1")
    )
    in_largest = col("component_id") == col("largest")
    members = members.join(prepare_for_skew_join(buckets), "bucket")
    return members.withColumn("in_largest", in_largest).drop("largest", "n")


def _resolve_remaining_links(
    unresolved_ids: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge all remaining links among the documents in ``unresolved_ids`` into ``components``.

    Each centre is compared with every member it could match, then removed from its bucket. Centres
    are selected from both inside and outside the largest component, so a bucket is resolved once
    either group is exhausted.
    """
    texts = stage_dataframe(
        texts.join(unresolved_ids, "doc_id", "semi"), "undecided_texts"
    )
    if texts.isEmpty():
        return components
    members = _build_prefix_filter_buckets(texts, similarity)
    n_centres = 1
    while not (
        members := stage_dataframe(
            _find_unresolved_bucket_members(members, components), "members"
        )
    ).isEmpty():
        n_centres = min(n_centres * CENTRE_GROWTH_FACTOR, GROUP_LIMIT_THRESHOLD)
        sort_keys = [col("size") - col("reach"), "doc_id"]
        centres = top_n_per_group(
            members, ["bucket", "in_largest"], sort_keys, n_centres, "rank"
        )
        edges = members.alias("m").join(
            prepare_for_skew_join(centres).alias("c"), "bucket"
        )
        edges = edges.filter("m.component_id != c.component_id")
        edges = edges.filter("m.size <= c.reach AND c.size <= m.reach")
        links = _verify_candidate_pairs(
            edges.selectExpr("m.doc_id", "c.doc_id AS centre"), texts, similarity
        )
        if not links.isEmpty():
            components = connected_components(components.union(links))
        members = members.join(centres, ["bucket", "doc_id"], "anti")
    return components


def _build_prefix_filter_buckets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket each document by every shingle that could be the rarest one it shares with a match.

    If two sets share no shingle rarer than a given one, their overlap is limited to that shingle
    and those after it in rarity order. This gives ``reach``, an upper bound on the ``size`` of any
    document that the member can match through that bucket.
    """
    shingle_words, (numerator, denominator) = (
        similarity.shingle_words,
        similarity.threshold.as_integer_ratio(),
    )
    shingle_sets = map_rows(
        texts,
        lambda doc_id, text: (
            doc_id,
            shingle_hashes(text, shingle_words).view(np.int64),
        ),
        "doc_id bigint, hashes array<bigint>",
    )
    size = F.size("hashes").cast("bigint").alias("size")
    doc_shingles = shingle_sets.select(
        "doc_id", size, explode("hashes").alias("bucket")
    )
    shared_shingles = stage_dataframe(
        doc_shingles.groupBy("bucket").count().filter("count > 1"), "shared_shingles"
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
    ranked = doc_shingles.hint("merge").join(shared_shingles, "bucket")
    ranked = ranked.withColumn(
        "remaining", row_number().over(frequency_window).cast("bigint")
    )
    prefixes = ranked.filter(
        f"remaining * {denominator} >= size * {numerator}"
    ).selectExpr(
        "bucket",
        "doc_id",
        "size",
        f"remaining * {denominator + numerator} DIV {numerator} - size AS reach",
    )
    prefixes = stage_dataframe(prefixes, "rare_shingles")
    min_sizes = prefixes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return (
        prefixes.join(prepare_for_skew_join(min_sizes), "bucket")
        .filter("reach >= smallest")
        .drop("smallest")
    )
