"""Tests for spelling variant grouping against a brute-force pairwise reference, using synthetic words."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode

from sparecast.llm import spelling
from sparecast.llm.kd_tree import KdTree, SearchRadius
from sparecast.llm.spelling import CellSettings
from sparecast.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.comparison import assert_rows_match
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    inject_task_failures,
    with_clashing_columns,
)
from tests.test_task_failures import failing_once


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:k] + longer[k + 1 :] == shorter for k in range(len(longer))
    )


def reference_spelling_groups(counts, min_length=6, min_count=5):
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def create_word_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return with_clashing_columns(
        counts_df.select(
            explode(array_repeat("word", "n")).alias("word"), "n"
        ).repartition(3)
    )


@pytest.mark.parametrize(
    "reach", [SearchRadius(0, 0), SearchRadius(1, 0), SearchRadius(1, 1)]
)
@pytest.mark.parametrize("cover_space", [False, True])
def test_kd_tree_radius_search_matches_brute_force(reach, cover_space):
    points, queries = np.random.default_rng(1).poisson(0.7, (2, 400, 6)).astype(np.int8)
    deltas = queries[:, None] - points
    within_radius = (deltas.clip(0).sum(axis=2) <= reach.lost) & (
        (-deltas).clip(0).sum(axis=2) <= reach.gained
    )
    tree = KdTree.build(points, 4, cover_space)
    assert sorted(zip(*tree.points_within(queries, reach))) == list(
        zip(*np.nonzero(within_radius))
    )
    assert len(tree.leaves_within(queries, reach)[0]) < 0.2 * len(queries) * np.sum(
        tree.first_children == 0
    )


@pytest.mark.parametrize(
    "cells",
    [
        CellSettings(),
        CellSettings(max_letters=150),
        CellSettings(max_letters=150, max_sample=10),
    ],
)
def test_group_variants_matches_pairwise_reference(spark, cells):
    rng = random.Random(2)
    words = ("".join(rng.choices("abá𝔘", k=rng.randint(1, 7))) for _ in range(1200))
    counts = {word: rng.choice([1, 1, 2, 5, 5, 25, 125]) for word in words}
    variants_df = spelling.group_variants(
        create_word_occurrences_df(spark, counts),
        min_length=1,
        min_count=1,
        cells=cells,
    )
    assert_rows_match(variants_df, reference_spelling_groups(counts, 1, 1))


def test_splits_oversized_anagram_cell_without_losing_pairs(spark, session_conf):
    session_conf(MAX_BROADCAST_BYTES_KEY, 0)
    anagrams = (
        "".join(permutation)
        for letters in ("aabcde", "aabcdf", "aabcd")
        for permutation in itertools.permutations(letters)
    )
    counts = {word: 1 + 5 * word.startswith("b") for word in anagrams}
    occurrences_df = failing_once(
        create_word_occurrences_df(spark, counts).select("word")
    )
    assert_rows_match(
        spelling.group_variants(
            occurrences_df, 5, 1, cells=CellSettings(max_letters=300)
        ),
        reference_spelling_groups(counts, 5, 1),
    )


def test_group_variants_handles_chains_ties_thresholds_and_edge_cases(spark):
    chain_counts = {"chain" + "s" * (k + 1): 5 ** (k + 1) for k in range(6)}
    boundary_counts = {
        "tiedxx": 5,
        "tiedéx": 25,
        "tiedzx": 25,
        "almost": 5,
        "almosts": 24,
        "seldom": 4,
        "seldoms": 50,
    }
    edge_case_counts = {
        "ab" * 3000: 5,
        "ab" * 2999 + "b": 30,
        "ba" * 3000: 200,
        "nul\x00byte": 5,
        "nulbyte": 25,
    }
    counts = (
        chain_counts
        | boundary_counts
        | edge_case_counts
        | {None: 9, "": 9, "short": 99}
    )
    assert_rows_match(
        spelling.group_variants(create_word_occurrences_df(spark, counts)),
        reference_spelling_groups(counts),
    )


def test_group_variants_returns_no_rows_without_eligible_words(spark):
    assert spelling.group_variants(
        spelling.extract_words(create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    ).isEmpty()
    assert spelling.group_variants(
        spelling.extract_words(create_documents_df(spark, []))
    ).isEmpty()


def test_extract_words_returns_whole_tokens_and_lowercases_only_ascii(spark):
    words_df = spelling.extract_words(
        create_documents_df(
            spark, [(1, "ÉCOLE-Straße,ab3cd×e Ωmega"), (2, None), (None, "END")]
        ),
        3,
    )
    assert_rows_match(
        words_df, [(1, "École"), (1, "straße"), (1, "cd×e"), (1, "mega"), (None, "end")]
    )


@pytest.mark.parametrize("max_broadcast", [2**26, 0])
def test_normalise_spelling_replaces_whole_words_and_preserves_case_and_edge_case_rows(
    spark, session_conf, max_broadcast
):
    session_conf(MAX_BROADCAST_BYTES_KEY, max_broadcast)
    word_roots = [
        ("gaskit", "gasket"),
        ("gaskit", "gaskot"),
        ("gasket", "gasket"),
        ("düse", "düsen"),
        (None, "x"),
    ]
    variants_df = with_clashing_columns(
        spark.createDataFrame([*word_roots, ("a", None)], "word string, root string")
    )
    cases = [
        (
            1,
            "Gaskit,\tGASKIT gaskit's gaskits 7gaskit",
            "Gasket,\tGASKET gasket's gaskits 7gasket",
            4,
        )
    ] * 2
    cases += [
        (1, "a Düse 零件", "a Düsen 零件", 1),
        (None, "gaskit " * 200_000, "gasket " * 200_000, 200_000),
    ]
    cases += [(2, text, text, 0) for text in (*EDGE_CASE_TEXTS, "gasket")]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert_rows_match(
        spelling.normalise_spelling(documents_df, variants_df),
        [(doc_id, *expected) for doc_id, _, *expected in cases],
    )
    assert spelling.normalise_spelling(
        documents_df.limit(0), variants_df.limit(0)
    ).isEmpty()


def test_normalise_spelling_replaces_all_variants_with_their_root(spark):
    documents_df = create_documents_df(
        spark,
        enumerate(["bearing " * 125, "Bearng " * 25, "beerng " * 5, "housing " * 5]),
    )
    normalised_df = spelling.normalise_spelling(
        inject_task_failures(documents_df),
        spelling.group_variants(spelling.extract_words(documents_df)),
    )
    assert_rows_match(
        spelling.count_words(spelling.extract_words(normalised_df)),
        [("bearing", 155), ("housing", 5)],
    )
