"""Linking of group members that satisfy a pairwise predicate, without materializing all pairs or capping group size.

Only connectivity matters, so each task skips pairs that are already connected and emits a spanning forest. A group
that is too large for one task is first compared with its pivot, which resolves a cluster of near-duplicates in linear
time. Members that do not match the pivot are then compared with all others, in tiles of bounded size. If there are
so many that this would take quadratic time, the group is first split into smaller groups.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from sparecast.llm import arrays
from sparecast.llm.components import EDGES_SCHEMA, UnionFind, align_batches_by_key
from sparecast.llm.corpus import annotate
from sparecast.operators.joins import broadcast_if_small, semi_join, materialize_lookup
from sparecast.session import materialize, get_task_count

# Takes a column of payloads and returns a vectorised predicate over pairs of its row indices.
PairPredicateFactory = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Reassigns members (`id`, `group`) to smaller groups, such that every matching pair still shares a group.
GroupSplitter = Callable[[DataFrame], DataFrame]

# Tiling replicates the whole group once per non-core block. Above this many blocks, splitting the group is cheaper.
MAX_OUTER_BLOCKS = 4


def _compare_with_pivots(
    large_groups: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Add a `core` column that flags the members matching their group's pivot."""

    def match_pivot(chunk: pa.RecordBatch) -> list[np.ndarray]:
        pivots = chunk["pivot_payload"].dictionary_encode()
        is_match = make_predicate(
            pa.concat_arrays([chunk["payload"], pivots.dictionary])
        )
        return [is_match(np.arange(len(chunk)), len(chunk) + pivots.indices.to_numpy())]

    pivots = (
        large_groups.filter(col("id") == col("pivot"))
        .groupBy("group")
        .agg(F.min("payload").alias("pivot_payload"))
    )
    with_pivots = large_groups.join(materialize_lookup(pivots, "pivots"), "group")
    return materialize(
        annotate(
            with_pivots,
            match_pivot,
            "core boolean",
            drops=["pivot_payload"],
            by="payload",
        ),
        "cores",
    )


def _count_blocks(flagged_members: DataFrame) -> DataFrame:
    """Count the non-core (`n_outer`) and core (`n_core`) blocks per group, omitting groups that are entirely core."""

    def count_blocks_where(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)))

    is_core = col("core")
    block_counts = flagged_members.groupBy("group").agg(
        count_blocks_where(~is_core).alias("n_outer"),
        count_blocks_where(is_core).alias("n_core"),
    )
    return materialize(block_counts.filter(col("n_outer") > 0), "blocks")


def _assign_tiles(flagged_members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash each group's members into blocks and replicate them to their block pairs (tiles), except core-core pairs."""
    block_lookup = broadcast_if_small(block_counts)
    is_core = col("core")
    n_outer = col("n_outer")
    n_core = col("n_core")
    row_hash = xxhash64("id", "payload")
    block = when(is_core, n_outer + pmod(row_hash, n_core)).otherwise(
        pmod(row_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    replicated = (
        flagged_members.join(block_lookup, "group")
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
    )
    return replicated.select(
        xxhash64(
            "group", least("block", "partner"), greatest("block", "partner")
        ).alias("tile"),
        signum(col("block") - col("partner")).cast("int").alias("side"),
        when(is_core, col("pivot")).otherwise(col("id")).alias("id"),
        "payload",
    )


def _build_tile_forest(
    tiles: pa.RecordBatch, make_predicate: PairPredicateFactory
) -> pa.RecordBatch:
    """Build a spanning forest by comparing each tile's rows at increasing offsets, vectorised across all tiles."""
    is_match = make_predicate(tiles["payload"])
    forest = UnionFind(tiles["id"].to_numpy())
    sides = tiles["side"].to_numpy()
    bounds = arrays.find_run_offsets(tiles["tile"].to_numpy())
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    rows = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            return forest.links()
        # Skip pairs on the same side of a tile: they are compared in their block's diagonal tile, where `side` is 0.
        left = rows[
            (sides[rows] * sides[rows + offset] <= 0)
            & forest.apart(rows, rows + offset)
        ]
        left = left[is_match(left, left + offset)]
        forest.connect(left, left + offset)


def _split_large_groups(large_groups: DataFrame, splitter: GroupSplitter) -> DataFrame:
    """Reassign the members of `large_groups` to smaller groups and select new pivots."""
    payloads = large_groups.select("id", "payload", "weight").distinct()
    members = materialize(
        splitter(large_groups).join(payloads.hint("merge"), "id"), "dispersed"
    )
    pivots = members.groupBy("group").agg(
        when(F.sum("weight") > 1, F.min("id")).alias("pivot")
    )
    return members.join(
        materialize_lookup(pivots.filter(col("pivot").isNotNull()), "new-pivots"),
        "group",
        "left",
    )


def link_within_groups(
    members: DataFrame,
    make_predicate: PairPredicateFactory,
    splitter: GroupSplitter | None = None,
) -> DataFrame:
    """Return `EDGES_SCHEMA` edges with the same connected components as the graph of all within-group matches.

    `members` has a `group`, an `id`, the `payload` for the predicate, and a `weight` that counts towards a block's
    capacity of about 1. `pivot` is the ID of one member if the group is too large for a block, and null otherwise.
    """

    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_tile_forest(tiles, make_predicate)
            for tiles in align_batches_by_key(batches, "tile")
        )

    small_groups = members.filter(col("pivot").isNull())
    small_groups = small_groups.select(
        col("group").alias("tile"), lit(0).alias("side"), "id", "payload"
    )
    flagged_members = _compare_with_pivots(
        members.filter(col("pivot").isNotNull()), make_predicate
    )
    edges = flagged_members.filter("core").select(
        col("id").alias("node"), col("pivot").alias("parent")
    )
    block_counts = _count_blocks(flagged_members)
    needs_split = col("n_outer") > MAX_OUTER_BLOCKS
    if splitter and not block_counts.filter(needs_split).isEmpty():
        groups_to_split = semi_join(
            flagged_members, block_counts.filter(needs_split), ["group"]
        )
        edges = edges.unionByName(
            link_within_groups(
                _split_large_groups(groups_to_split, splitter), make_predicate
            )
        )
        block_counts = block_counts.filter(~needs_split)
    tiles = small_groups.unionByName(
        _assign_tiles(flagged_members, block_counts)
    ).repartition(get_task_count(members.sparkSession), "tile")
    # A retried task may produce a different forest, so materialize each one fully before it is shuffled.
    return materialize(
        tiles.sortWithinPartitions("tile").mapInArrow(build_forests, EDGES_SCHEMA),
        "links",
    ).unionByName(edges)
