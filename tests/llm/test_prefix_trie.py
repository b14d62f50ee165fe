"""Tests for the conversation trie against a reference that enumerates all prefixes. Chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sparecast.llm import prefix_trie, queries
from sparecast.llm.prefix_trie import PartitionSettings
from sparecast.llm.trie_forest import STEP_BYTES, Node, contract
from sparecast.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.comparison import assert_rows_match
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.test_task_failures import failing_once

TURNS_DDL = "conv_id long, turn long, role string, text string"


def reference_trie_report(conversations):
    """Yield the expected `trie_report` rows from a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        node_counts = (
            len(conv_ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
        )
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        yield conv_ids[0], len(
            node
        ), parent_conv_id, *node_counts, saved_tokens, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def build_test_trie(
    spark, conversations, layout=PartitionSettings(), transform=with_clashing_columns
):
    rows = [
        (conv_id, 10 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return prefix_trie.build_trie(
        transform(spark.createDataFrame(rows[::-1], TURNS_DDL).coalesce(2)),
        ids_df,
        layout,
    )


def generate_conversations(seed, count):
    rng = random.Random(seed)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", "a b c")]
    conv_ids = rng.sample(range(-50_000, 50_000), count)
    return {
        conv_id: rng.choices(turns, [6, 1, 1], k=rng.randint(0, 8))
        for conv_id in conv_ids
    }


@pytest.mark.parametrize(
    "layout",
    [
        PartitionSettings(),
        PartitionSettings(fan_in=2, partitions=7),
        PartitionSettings(path_turns=2, fan_in=3, partitions=5),
        PartitionSettings(1),
    ],
)
def test_trie_matches_reference_regardless_of_partitioning(spark, layout):
    conversations = generate_conversations(layout.fan_in + layout.path_turns, 250)
    assert_rows_match(
        queries.trie_report(build_test_trie(spark, conversations, layout)),
        reference_trie_report(conversations),
    )


def test_trie_is_unaffected_by_batch_boundaries_and_task_retries(
    spark, session_conf, tiny_groups
):
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session_conf(MAX_BROADCAST_BYTES_KEY, 0)
    long_conversation = [("user", f"turn {index % 3}") for index in range(60)]
    conversations = generate_conversations(5, 100) | {
        10**12: long_conversation,
        10**12 + 1: long_conversation[:48],
        10**12 + 2: long_conversation[:50] + long_conversation[:4],
    }
    trie = build_test_trie(
        spark,
        conversations,
        PartitionSettings(path_turns=16, partitions=3),
        failing_once,
    )
    assert_rows_match(queries.trie_report(trie), reference_trie_report(conversations))


def test_partial_contraction_leaves_at_most_two_open_nodes_per_depth():
    rng = random.Random(3)
    paths = sorted(
        b"".join(bytes([rng.randrange(4)]) * STEP_BYTES for _ in range(5))
        for _ in range(5000)
    )
    nodes = [
        Node(0, b"", path, [1] * 5, index, 1, 1, 0, 0, 0)
        for index, path in enumerate(paths)
    ]
    _, open_nodes = contract(nodes, whole=False)
    assert len(open_nodes) <= 2 * 6
    assert sum(node.n_convs for node in open_nodes) == 5000


def test_null_strings_become_empty_null_turns_sort_first_and_duplicates_are_kept(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 7, "user", "hi"),
        (2, 7, "user", "hi"),
    ]
    rows += [
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
        (5, 0, "", long_text),
        (6, 0, "", long_text),
        (None, 0, "x", "y"),
    ]
    rows += [
        (7, 0, "", long_text + "!"),
        *((8, index, "user", text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        (row for row in rows if row[0]), key=lambda row: (row[1] is not None, row[1])
    ):
        conversations[conv_id].append((role or "", text or ""))
    assert_rows_match(
        queries.trie_report(
            prefix_trie.build_trie(spark.createDataFrame(rows, TURNS_DDL))
        ),
        reference_trie_report(conversations),
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS_DDL))
    assert_rows_match(trie.ends(), [(1, 1, 2), (2, 1, 2)])
    assert_rows_match(
        trie.nodes().select("depth", "n_convs", "n_ends"),
        [(0, 2, 0), (1, 2, 0), (2, 2, 2)],
    )


def test_empty_input_has_no_root_node(spark):
    assert queries.trie_report(build_test_trie(spark, {})).isEmpty()


def test_report_matches_reference_on_sample_conversations(spark, sample_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_rows_match(
        queries.conversation_prefixes(spark, sample_dir),
        reference_trie_report(conversations),
    )


@pytest.mark.parametrize(
    ("layout", "max_broadcast"),
    [(PartitionSettings(), 2**26), (PartitionSettings(path_turns=3, partitions=4), 0)],
)
def test_conversations_can_be_reconstructed_from_packed_turns(
    spark, session_conf, layout, max_broadcast
):
    session_conf(MAX_BROADCAST_BYTES_KEY, max_broadcast)
    conversations = generate_conversations(8, 150) | {
        10**12: [(None, text) for text in (*EDGE_CASE_TEXTS, generate_text(1, 100_000))]
    }
    expected = {
        conv_id: [(role or "", text or "") for role, text in turns]
        for conv_id, turns in conversations.items()
    }
    trie = build_test_trie(spark, conversations, layout)
    packed = trie.packed().collect()
    nodes = {(node.conv_id, node.depth): node for node in packed}

    def reconstruct_turns(conv_id, depth):
        node = nodes.get((conv_id, depth))
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert {
        terminal.member: reconstruct_turns(terminal.conv_id, terminal.depth)
        for terminal in trie.ends().collect()
    } == expected
    n_words = sum(
        len(split_words(text)) for turns in expected.values() for _, text in turns
    )
    saved_tokens = trie.nodes().filter("depth = 0").first().saved_tokens
    assert sum(len(split_words(node.text)) for node in packed) == n_words - saved_tokens


def test_conversations_without_turns_produce_no_packed_rows(spark):
    assert build_test_trie(spark, {1: []}).packed().isEmpty()
