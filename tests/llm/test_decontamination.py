"""Tests for the FM-index and benchmark decontamination against a brute-force search."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm.decontamination import decontaminate
from sparecast.llm.fm_index import FmIndex, suffix_array
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    remove_spans,
    create_documents_df,
    sort_rows,
    generate_unique_words,
    generate_text,
    sliding_windows,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_overlap_search(text, items, window):
    word_matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
    words = [match[0] for match in word_matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        if size := min(
            window, len(item_words := WORD_PATTERN.findall(ascii_lower(item_text)))
        ):
            item_ngrams = set(sliding_windows(item_words, size))
            for start in (
                start
                for start, ngram in enumerate(sliding_windows(words, size))
                if ngram in item_ngrams
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    starts, ends = (
        [
            position
            for position in sorted(hit_positions)
            if position + offset not in hit_positions
        ]
        for offset in (-1, 1)
    )
    spans = [
        (word_matches[first].start(), word_matches[last].end())
        for first, last in zip(starts, ends)
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        spans,
        remove_spans(text, spans),
    )


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(sequence, pattern):
    sequence = [*sequence, 3]
    terminated = [*sequence, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FmIndex(np.array(sequence), sample_step=5)
    [low], [high] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_overlap_requires_ten_words_and_ignores_case_and_punctuation(spark):
    contaminated_text = "Über: W0, w1; w2\nw3 w4-w5 w6 w7 w8 W9! rest"
    docs_df = create_documents_df(
        spark,
        [
            (1, contaminated_text),
            (2, generate_unique_words(3, 12)),
            (3, generate_unique_words(12, 15)),
        ],
        n_partitions=1,
    )
    cleaned = (
        decontaminate(
            docs_df, create_benchmark_df(spark, [(7, generate_unique_words(0, 15))])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_hit, row.item_ids) for row in cleaned] == [
        (10, ["7"]),
        (0, []),
        (0, []),
    ]
    assert (cleaned[0].spans, cleaned[0].text) == ([(6, 37)], "Über: ! rest")


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 500, "block_bytes": 100}])
def test_edge_case_documents_and_items_match_reference_search(spark, limits):
    items = [
        (9, generate_text(1, 12, 6)),
        (10, generate_text(1, 12, 6)),
        (10, generate_text(2, 30, 6)),
        (None, "漢字 é"),
        (3, "ONE one"),
    ]
    items += [(4, None), (5, "?!"), (6, "absent words")]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, 80, 6) for seed in range(20)),
                generate_text(50, 30_000, 40),
            ]
        )
    )
    rows += [rows[10], (None, rows[11][1])]
    cleaned = decontaminate(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        window=5,
        **limits,
    ).collect()
    actual = ((*row[:4], list(map(tuple, row.spans)), row.text) for row in cleaned)
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_overlap_search(text, items, 5)) for doc_id, text in rows
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert decontaminate(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    [row] = decontaminate(
        create_documents_df(spark, [(1, "a")]),
        create_benchmark_df(spark, []),
        carry=["score"],
    ).collect()
    assert tuple(row) == (1, "unrelated", 1, 0, [], [], "a")
