"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential variate from the hash of its name and the document
id, scaled by its weight, and the child with the smallest draw is selected. A child's draw is
independent of its siblings, so changing a weight only moves documents into or out of that child and
never affects documents outside its parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from meterloom.operators.ordering import with_position

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Node:
    """A region, rack or shard that receives its parent's rows in proportion to its ``weight``."""

    name: str | int
    weight: float = 1.0
    children: Sequence[Node] = ()


def build_balanced_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2
) -> list[Node]:
    """Distribute shards 0 to ``n_shards - 1`` round-robin across equally weighted racks.

    Rack and region weights stay fixed as shards are added, so a new shard takes rows only from its
    own rack and no rows move between existing shards. Shards are evenly loaded when the shard count
    is a multiple of the rack count.
    """
    n_racks = n_regions * racks_per_region
    racks = [
        Node(
            f"rack-{rack}",
            children=[Node(shard) for shard in range(rack, n_shards, n_racks)],
        )
        for rack in range(min(n_racks, n_shards))
    ]
    return [
        Node(f"region-{region}", children=racks[region::n_regions])
        for region in range(min(n_regions, len(racks)))
    ]


def place(documents: DataFrame, regions: Sequence[Node]) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, overwriting any that already exist.

    Placement depends only on ``doc_id`` and needs no shuffle. Rows with the same id go to the same
    shard, as do all rows with a null id.
    """
    nodes, placed = [Node("root", children=regions)], documents
    parent_index, name_columns = lit(0), {}
    for level in LEVELS:
        sibling_groups = [
            [child for child in node.children if child.weight > 0] for node in nodes
        ]
        nodes = [child for siblings in sibling_groups for child in siblings]
        if not all(sibling_groups) or len({node.name for node in nodes}) < len(nodes):
            raise ValueError(
                f"every branch needs a {level} with weight, and each its own name"
            )
        placed = placed.withColumn(level, _select_child(sibling_groups, parent_index))
        parent_index, name_columns[level] = (
            col(level),
            lit([node.name for node in nodes])[col(level)],
        )
    return placed.withColumns(name_columns)


def assign_shards(documents: DataFrame, regions: Sequence[Node]) -> DataFrame:
    """Apply :func:`place` and add ``slot``, a contiguous zero-based index per shard, ordered by id.

    Every row gets a unique slot regardless of its id or text, and a shard does not need to fit in
    one task. Null ids sort first. Ties between duplicate ids are broken deterministically by a hash
    of the row.
    """
    placed = place(documents.drop("slot"), regions)
    packed = placed.select("shard", "doc_id", struct("*").alias("row"))
    doc_id = col("doc_id").cast("bigint")
    sort_keys = [doc_id, xxhash64(col("row").cast("string"))]
    return with_position(packed, ["shard"], sort_keys, "slot", clock=doc_id).select(
        "row.*", "slot"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet files of consecutive slots to a new directory, partitioned by region/rack/shard."""
    sorted_df = assigned.repartitionByRange(*LEVELS, "slot").sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.partitionBy(*LEVELS).parquet(output_dir)


def _select_child(sibling_groups: list[list[Node]], parent_index: Column) -> Column:
    """Return the index of the child with the smallest draw. Indices are relative to each level."""
    nodes = [child for siblings in sibling_groups for child in siblings]
    names = lit([str(node.name) for node in nodes])
    weights = lit([float(node.weight) for node in nodes])
    group_offsets = lit([0, *accumulate(map(len, sibling_groups))])

    def score_child(child_index: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(col("doc_id").cast("bigint"), names[child_index]), 12
        )
        draw = -log((hash_bits + 0.5) / 2**52) / weights[child_index]
        return struct(draw.alias("draw"), child_index.alias("child"))

    child_indices = sequence(
        group_offsets[parent_index], group_offsets[parent_index + 1] - 1
    )
    return array_min(transform(child_indices, score_child))["child"]
