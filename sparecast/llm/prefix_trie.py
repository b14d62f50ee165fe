"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree packing.

Each conversation is encoded as a path of turn digests, so no text is shuffled. The paths are range-partitioned and
sorted, and each partition builds and contracts a `trie_forest`. Contracted forests are merged across partition
boundaries, `fan_in` at a time, so neither a shared first turn nor heavy duplication skews the data onto one task.

Very long conversations are split into several paths, each anchored at a digest of the preceding turns. Counts from
the deeper paths are then propagated to their ancestors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparecast.llm.trie_forest import (
    FOREST_SCHEMA,
    NODE_COLUMNS,
    STEP_BYTES,
    Node,
    contract,
)
from sparecast.operators.groups import GroupedRows
from sparecast.operators.joins import broadcast_if_small, materialize_lookup
from sparecast.session import apply_defaults, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]++"

# Counts propagated to a path from the deeper paths of the same conversation.
DESCENDANT_COUNT_COLUMNS = ("n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PartitionSettings:
    """Partitioning options for the trie build. They never affect the result.

    Each path has at most `path_turns` turns. Paths are sorted into `partitions` range partitions. By default, Spark
    chooses the partition count based on the data size.
    """

    path_turns: int = 1024
    fan_in: int = 256
    partitions: int | None = None

    def __post_init__(self):
        if self.path_turns < 1 or self.fan_in < 2:
            raise ValueError(
                "a path needs room for a turn, and a merge for two forests"
            )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by `depth` and the smallest `conv_id` among their member conversations.

    `chains` is the path-compressed form, with one row per run of nodes that have the same members.
    """

    chains: DataFrame
    paths: DataFrame
    turns: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per distinct conversation prefix, including the empty root at depth 0.

        `conv_id` and `depth` identify the node, and `parent_conv_id` its parent. `n_convs` counts the conversations
        with this prefix, and `n_ends` those that end at it. `n_children` counts its direct children, and `n_leaves`
        the leaves of its subtree, which includes the node itself. `saved_tokens` is the number of words saved by
        storing each node of that subtree only once.
        """
        # Skip non-root anchors, since each is also the last node of an ancestor chain.
        chains = self.chains.where((size("words") > 0) | (col("depth") == 0))
        chain_nodes = chains.select(
            "*", posexplode_outer("words").alias("link", "n_words")
        )
        node_index = coalesce("link", lit(-1))
        n_below = size("words") - 1 - node_index
        suffix_words = aggregate(
            F.slice("words", -1 - n_below, n_below + 1),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        saved_in_chain = when(
            col("n_convs") > 1, (col("n_convs") - 1) * suffix_words
        ).otherwise(0)
        return chain_nodes.select(
            "conv_id",
            (col("depth") - n_below).alias("depth"),
            when(node_index > 0, col("conv_id"))
            .otherwise(col("parent_conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            when(n_below > 0, 1).otherwise(col("n_children")).alias("n_children"),
            "n_leaves",
            (col("saved_tokens") + saved_in_chain).alias("saved_tokens"),
            when(n_below > 0, 0).otherwise(col("n_ends")).alias("n_ends"),
        )

    def ends(self) -> DataFrame:
        """Return each conversation's ID as `member`, with the `conv_id` and `depth` of its terminal node."""
        members = self.paths.where("n_ends > 0").select(
            col("conv_id").alias("member"),
            _digest(concat("anchor", "path")).alias("node_key"),
        )
        terminal_nodes = self.chains.where("n_ends > 0").select(
            "node_key", "conv_id", "depth"
        )
        return members.join(broadcast_if_small(terminal_nodes), "node_key").drop(
            "node_key"
        )

    def packed(self) -> DataFrame:
        """Return the non-root `nodes`, each with the non-null `role` and full `text` of its last turn.

        Shared prefixes are deduplicated losslessly: following parents from a conversation's node in `ends` recovers
        all of its turns. This rescans `turns`.
        """
        turn_index = col("link")
        exploded_paths = self.paths.select(
            "conv_id", "start", "path", posexplode("words").alias("link", "n_words")
        )
        step = substring("path", turn_index * STEP_BYTES + 1, STEP_BYTES).alias("step")
        steps = exploded_paths.select(
            "conv_id", (col("start") + turn_index + 1).alias("depth"), step
        )
        distinct_turns = materialize_lookup(
            _hash_turns(self.turns).select("step", "role", "text").distinct(),
            "distinct-turns",
        )
        return (
            self.nodes()
            .join(steps, ["conv_id", "depth"])
            .join(distinct_turns, "step")
            .drop("step")
        )


def _digest(value: Column) -> Column:
    return substring(unhex(sha2(value, 256)), 1, STEP_BYTES)


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Replace null `role` and `text` values with empty strings and add a digest of both as `step`."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    step = _digest(concat_ws(":", octet_length(role), role, text))
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), step.alias("step")
    )


def _build_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's `position`, `step` digest and `n_words`, ending each conversation with a null sentinel."""
    conv_id = col("conv_id").cast("long")
    n_words = regexp_count("text", lit(WORD_PATTERN)).alias("n_words")
    steps = materialize(
        _hash_turns(turns).select(conv_id, "turn", "step", n_words), "steps"
    )
    conv_ids = (
        steps.select(conv_id)
        if conversations is None
        else steps.select(conv_id).union(conversations.select(conv_id))
    )
    steps = steps.unionByName(conv_ids.distinct(), allowMissingColumns=True).where(
        conv_id.isNotNull()
    )
    return (
        GroupedRows.of(steps, "conv_id")
        .numbered([isnull("step"), asc_nulls_first("turn"), "step"])
        .rows()
    )


def _build_paths(steps: DataFrame, path_turns: int) -> DataFrame:
    """Group steps into `Node` rows. Each conversation ends in its only partial path, which may be empty."""
    start = (col("position") - 1 - (col("position") - 1) % path_turns).alias("start")
    sorted_steps = sort_array(
        collect_list(when(isnotnull("step"), struct("position", "step", "n_words")))
    )
    paths = steps.groupBy("conv_id", start).agg(
        sorted_steps.alias("steps"), count_if(isnull("step")).alias("n_ends")
    )
    paths = paths.withColumn(
        "path", unhex(array_join(transform("steps", lambda turn: F.hex(turn.step)), ""))
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hashes = (
        bit_xor(xxhash64(lit(seed), "start", "path")).over(preceding_window)
        for seed in range(2)
    )
    anchor = _digest(concat_ws(":", "start", *prefix_hashes))
    counts = {
        "n_convs": lit(1).cast("long"),
        **dict.fromkeys((*DESCENDANT_COUNT_COLUMNS, "n_orphans"), lit(0).cast("long")),
    }
    paths = paths.withColumns(
        {"anchor": anchor, "words": col("steps.n_words"), **counts}
    )
    return materialize(paths.select(*NODE_COLUMNS), "paths")


def _contract_partitions(sorted_nodes: DataFrame, whole: bool) -> DataFrame:
    """Contract each partition of sorted nodes into `FOREST_SCHEMA` rows, with the partition ID as `stretch`."""
    schema = to_arrow_schema(StructType.fromDDL(FOREST_SCHEMA))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_nodes = []
        for batch in batches:
            chains, open_nodes = contract(
                open_nodes + [Node(**row) for row in batch.to_pylist()], whole=False
            )
            yield pa.RecordBatch.from_pylist(chains, schema)
        chains, open_nodes = contract(open_nodes, whole)
        yield pa.RecordBatch.from_pylist(
            chains + [node.row("anchor", "path", "words") for node in open_nodes],
            schema,
        )

    forests = sorted_nodes.select(*NODE_COLUMNS).mapInArrow(
        contract_partition, FOREST_SCHEMA
    )
    position_columns = {
        "stretch": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return materialize(forests.withColumns(position_columns), "forests")


def _build_chains(paths: DataFrame, settings: PartitionSettings) -> DataFrame:
    """Build the chains under each anchor in `paths`, plus a chain with empty `words` for the anchor itself."""
    sort_columns = "anchor", "path", "conv_id"
    partitioned = paths.repartitionByRange(
        *([settings.partitions] if settings.partitions else []), *sort_columns
    )
    levels = [
        _contract_partitions(
            partitioned.sortWithinPartitions(*sort_columns), whole=False
        )
    ]
    [max_partition_id] = levels[0].agg(coalesce(F.max("stretch"), lit(0))).first()
    while max_partition_id or len(levels) == 1:
        max_partition_id //= settings.fan_in
        target_partition = floor(col("stretch") / settings.fan_in).cast("int")
        open_nodes = (
            levels[-1]
            .where(isnull("node_key"))
            .repartitionById(max_partition_id + 1, target_partition)
        )
        levels.append(
            _contract_partitions(
                open_nodes.sortWithinPartitions("place"), whole=not max_partition_id
            )
        )
    chains = (
        reduce(DataFrame.union, levels)
        .where(isnotnull("node_key"))
        .drop("anchor", "path", "stretch", "place")
    )
    parents = (
        chains.where("n_orphans > 0")
        .select("node_key", "conv_id")
        .toDF("parent_key", "adopter")
    )
    chains = chains.drop("n_orphans").join(
        broadcast_if_small(parents), "parent_key", "left"
    )
    return chains.withColumn(
        "parent_conv_id", coalesce("parent_conv_id", "adopter")
    ).drop("adopter")


def _add_descendant_counts(paths: DataFrame, settings: PartitionSettings) -> DataFrame:
    """Add to each full path the counts of the descendant nodes whose smallest member is the path's conversation.

    This attributes each descendant to exactly one member of each of its ancestors.
    """
    continuation_paths = paths.where("start > 0")
    if continuation_paths.isEmpty():
        return paths
    anchors = _build_chains(continuation_paths, settings).where(size("words") == 0)
    parent_start = (col("start") - settings.path_turns).alias("start")
    descendant_counts = anchors.select(
        "conv_id",
        parent_start,
        struct("n_ends", *DESCENDANT_COUNT_COLUMNS).alias("below"),
    )
    with_counts = paths.join(
        broadcast_if_small(descendant_counts), ["conv_id", "start"], "left"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    path_counts = {
        name: coalesce(col("below")[name], name)
        for name in ("n_ends", *DESCENDANT_COUNT_COLUMNS)
    }
    subtree_totals = {
        name: F.sum(path_counts[name]).over(bottom_up_window)
        for name in ("n_leaves", "saved_tokens")
    }
    return materialize(
        with_counts.withColumns(path_counts | subtree_totals).drop("below"),
        "credited-paths",
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    settings: PartitionSettings = PartitionSettings(),
) -> PrefixTrie:
    """Build a trie from `turns` (`conv_id`, `turn`, `role`, `text`). `conversations` may list IDs with no turns.

    Two turns are equal if their role and full text match, treating nulls as empty strings. Turns are sorted by
    `turn`, nulls first, with ties broken by digest, so input row order never affects the result. Duplicate rows count
    as separate turns. Rows with a null `conv_id` and any extra columns are ignored. If there are no conversations,
    the trie is empty and has no root.
    """
    apply_defaults(turns.sparkSession)
    paths = _build_paths(_build_steps(turns, conversations), settings.path_turns)
    return PrefixTrie(
        _build_chains(_add_descendant_counts(paths, settings), settings), paths, turns
    )
