"""Tests for suffix automata and repeated passage removal against a brute-force n-gram reference."""

import random
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm import repeated_passages, suffix_automaton
from sparecast.llm.parcels import Route
from sparecast.llm.repeated_passages import remove_repeats
from sparecast.llm.words import TokenizedTexts
from sparecast.operators.joins import MAX_BROADCAST_BYTES_KEY
from sparecast.session import materialize
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    inject_task_failures,
    sort_rows,
    generate_unique_words,
    generate_text,
    sliding_windows,
    split_words,
)

LETTERS = st.text("abc", max_size=30)


def reference_passage_removal(rows, window_size):
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_window.update(
            dict.fromkeys(sliding_windows(split_words(text), window_size), doc_id)
        )
    for doc_id, text in rows:
        words = split_words(text)
        windows = enumerate(
            sliding_windows(words, window_size) if doc_id is not None else []
        )
        removed_indices = {
            start + offset
            for start, window in windows
            if first_doc_by_window[window] < doc_id
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


@given(
    st.lists(LETTERS, min_size=1, max_size=4),
    st.text("abcd", max_size=30),
    st.integers(0, 4),
)
@settings(deadline=None)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    references, text, doc_id
):
    passages = pa.table(
        {
            "doc_id": range(len(references)),
            "text": [" ".join(letters) for letters in references],
        }
    )
    automaton = suffix_automaton.SuffixAutomaton(suffix_automaton.build(passages))
    earlier_text = "|".join(references[:doc_id])
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        automaton.matching_statistics(
            TokenizedTexts(pa.array([" ".join(text)])), [doc_id]
        ).tolist()
        == expected
    )


def test_removes_repeats_of_at_least_13_words_from_later_document(spark):
    later_text = f"é\n{generate_unique_words(2, 15)}\tend".replace("w5 ", "w5 \n ")
    rows = [
        (9, later_text),
        (1, generate_unique_words(0, 20)),
        (5, generate_unique_words(0, 12)),
        (6, generate_unique_words(0, 20).upper()),
    ]
    cleaned = (
        remove_repeats(create_documents_df(spark, rows), carry=["version"])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in cleaned] == [0, 0, 0, 13]
    assert tuple(cleaned[-1]) == (
        9,
        "unrelated",
        15,
        13,
        [(2, len(later_text) - 4)],
        "é\n\tend",
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_remove_repeats_matches_brute_force_reference(
    spark, session_conf, monkeypatch, broadcast
):
    limits = {} if broadcast else {"shard_bytes": 20_000, "reference_bytes": 5000}
    if not broadcast:
        monkeypatch.setattr(repeated_passages, "Route", partial(Route, fan_out=3))
        session_conf(MAX_BROADCAST_BYTES_KEY, 0)
        session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    shared_text = generate_unique_words(0, 30)
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"new {long_text}",
        long_text[40_000:50_000],
        "la " * 500,
        "la " * 40,
        *[shared_text] * 20,
    ]
    texts += [
        f"{generate_text(seed, 60, 4)} {shared_text} {generate_text(seed + 50, 40)} {shared_text[:60]}"
        for seed in range(40)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[-1], (rows[-2][0], "short"), (rows[-3][0], long_text[:3000])]
    rows += [(None, shared_text), (None, generate_unique_words(50, 70))]
    rows += [
        (600, generate_unique_words(50, 70)),
        (600, generate_unique_words(50, 70)),
        (601, generate_unique_words(45, 60)),
    ]
    cleaned = remove_repeats(
        inject_task_failures(create_documents_df(spark, rows)), min_words=6, **limits
    ).collect()
    actual = ((*row[:3], split_words(row.text)) for row in cleaned)
    assert sort_rows(actual) == sort_rows(reference_passage_removal(rows, 6))


def test_streamed_volume_is_bounded_for_document_quoting_many_sources_twice(
    spark, monkeypatch
):
    materialized_dfs = {}

    def materialize_spy(df, name):
        return materialized_dfs.setdefault(name, materialize(df, name))

    monkeypatch.setattr(repeated_passages, "materialize", materialize_spy)
    sources = [generate_unique_words(13 * i, 13 * i + 13) for i in range(5000)]
    rows = list(enumerate([*sources, " and ".join(2 * sources)]))
    cleaned = remove_repeats(create_documents_df(spark, rows)).collect()
    assert sort_rows((*row[:3], split_words(row.text)) for row in cleaned) == sort_rows(
        reference_passage_removal(rows, 13)
    )
    [n_streamed_chars] = (
        materialized_dfs["passages"]
        .filter("NOT is_reference")
        .selectExpr("sum(length(text))")
        .first()
    )
    assert n_streamed_chars < 6 * len(rows[-1][1])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
