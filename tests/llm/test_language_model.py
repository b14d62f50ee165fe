"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
from collections import Counter
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparecast.llm import bloom, language_model
from sparecast.llm.language_model import ModelSettings
from sparecast.llm.parcels import Route
from sparecast.session import materialize, option_set
from tests.comparison import assert_rows_match
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    inject_task_failures,
    generate_text,
    sliding_windows,
    split_words,
)

START, END = object(), object()
TRAINING_ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 150, 300) for seed in range(20)),
            *["same same"] * 30,
        ]
    )
)
HELD_OUT_ROWS = [
    (100, generate_text(100, 20_000, 600)),
    (101, "Never seen"),
    (101, "Never seen"),
    (None, "one"),
]


def tokenize(text):
    return [START, *split_words(ascii_lower(text)), END]


def reference_scores(rows, settings):
    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for n in range(1, settings.order + 1)
        for ngram in sliding_windows(tokenize(text), n)
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def quantised_count(ngram):
        return counts[ngram] and 1.5 * 2 ** (counts[ngram].bit_length() - 1) - 0.5

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised_count(ngram) + 0.1) / smoothed_total
        weight = settings.trust / (quantised_count(ngram[:-1]) + settings.caution)
        return weight * quantised_count(ngram) + (
            1 - weight * quantised_count(ngram[:-1])
        ) * probability(ngram[1:])

    for doc_id, text in rows:
        tokens = tokenize(text)
        token_counts = [counts[token,] for token in tokens[1:]]
        ngrams = (
            tuple(tokens[max(0, end - settings.order) : end])
            for end in range(2, len(tokens) + 1)
        )
        unigram_log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), unigram_log_prob, sum(math.log10(probability(ngram)) for ngram in ngrams)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    levels = np.append(
        bloom.Quantiser(2).levels(rng.zipf(2, 20_000)), np.zeros(20_000, int)
    )
    cells = bloom.build(keys, levels, 10)
    estimated_levels = bloom.probe(
        cells, np.zeros(len(keys), int), np.full(len(keys), len(cells)), keys, 60
    )
    assert (estimated_levels >= levels).all()
    assert 0 < (estimated_levels > levels).mean() < 0.03


def test_scores_match_exact_quantised_counts_with_large_filter(spark):
    settings = ModelSettings(order=3, bits_per_event=4000, shard_bytes=2000)
    model = language_model.train(
        inject_task_failures(create_documents_df(spark, TRAINING_ROWS)), settings
    )
    assert model.n_shards > 3
    scores_df = language_model.score(
        create_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS), model
    )
    assert_rows_match(
        scores_df, reference_scores(TRAINING_ROWS + HELD_OUT_ROWS, settings)
    )


def test_scores_match_with_and_without_broadcast(spark):
    model = language_model.train(
        create_documents_df(spark, TRAINING_ROWS), ModelSettings(shard_bytes=1000)
    )
    docs_df = create_documents_df(
        spark, TRAINING_ROWS + HELD_OUT_ROWS + [(7, "a common line")] * 3000
    )
    assert_rows_match(
        language_model.score(docs_df, model, max_broadcast_bytes=0),
        language_model.score(docs_df, model),
    )


@pytest.mark.parametrize("shard_bytes", [3000, 2**20])
def test_scores_match_reference_with_multi_hop_routing_and_task_retries(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(language_model, "Route", partial(Route, fan_out=4))
    settings = ModelSettings(order=3, bits_per_event=4000, shard_bytes=shard_bytes)
    model = language_model.train(create_documents_df(spark, TRAINING_ROWS), settings)
    scores_df = language_model.score(
        inject_task_failures(create_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS)),
        model,
        max_broadcast_bytes=0,
    )
    assert_rows_match(
        scores_df, reference_scores(TRAINING_ROWS + HELD_OUT_ROWS, settings)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, -1])
def test_empty_model_gives_zero_log_prob_and_empty_input_returns_no_rows(
    spark, max_broadcast_bytes
):
    model = language_model.train(create_documents_df(spark, []))
    assert_rows_match(
        language_model.score(
            create_documents_df(spark, [(1, "a b")]), model, max_broadcast_bytes
        ),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert language_model.score(
        create_documents_df(spark, []), model, max_broadcast_bytes
    ).isEmpty()


def test_large_rows_are_stored_in_small_row_groups(spark):
    df = spark.range(40, numPartitions=1).selectExpr(
        "binary(repeat(sha2(string(id), 256), 16384)) AS cells"
    )
    with option_set(spark, "spark.sql.parquet.compression.codec", "none"):
        [path] = materialize(df, "cells", large_rows=True).inputFiles()
    metadata = pq.read_metadata(urlparse(path).path)
    assert metadata.num_rows == 40
    assert (
        max(
            metadata.row_group(index).num_rows
            for index in range(metadata.num_row_groups)
        )
        <= 10
    )
