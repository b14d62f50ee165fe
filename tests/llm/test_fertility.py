"""Tests for token metrics against direct tokenizer output, and for tolerance bands estimated from a corpus."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, when

from sparecast.llm import fertility
from sparecast.llm.fertility import ToleranceBand
from sparecast.llm.queries import read_table
from sparecast.llm.vocabularies import SPLIT_PATTERN
from tests.comparison import assert_rows_match
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_unique_words,
    generate_text,
    sliding_windows,
    split_words,
)

TO_GREEK = str.maketrans("bdklmnprstaeiou", "βδκλμνπρσταειου")


@pytest.fixture(scope="module")
def vocabularies():
    return fertility.load_standard_vocabularies()


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reference_metrics(text, vocabulary):
    words = split_words(text)
    tokens = vocabulary.encode(words).flatten().to_pylist()
    entropy = -sum(
        count / len(tokens) * math.log2(count / len(tokens))
        for count in Counter(tokens).values()
    )
    entropy_normalizer = math.log2(min(len(tokens), fertility.ENTROPY_TOKENS))
    return (
        sum(map(len, words)) / len(tokens),
        vocabulary.is_fallback[tokens].mean(),
        entropy / entropy_normalizer,
    )


def test_filter_matches_reference_bands_on_sample_documents(
    spark, vocabularies, larger_dir
):
    docs_df = read_table(spark, larger_dir, "documents")
    metrics_by_language = defaultdict(dict)
    expected_kept = {}
    for row in docs_df.collect():
        expected_kept[row.doc_id] = not reference_counts(row.text)[-1]
        if expected_kept[row.doc_id]:
            metrics_by_language[row.lang][row.doc_id] = [
                reference_metrics(row.text, vocabulary)
                for vocabulary in vocabularies.values()
            ]
    for metrics_by_doc in metrics_by_language.values():
        for band, values in zip(
            fertility.TOLERANCE_BANDS.values(),
            np.transpose(list(metrics_by_doc.values()), (2, 0, 1)),
        ):
            q1, median, q3 = np.quantile(
                np.floor(100 * values + 0.5) / 100, [0.25, 0.5, 0.75], axis=0
            )
            lower_margin, upper_margin = (
                np.maximum(band.spreads * (q3 - q1), min_margin or np.inf)
                for min_margin in (band.below, band.above)
            )
            for doc_id, in_band in zip(
                metrics_by_doc,
                (median - lower_margin <= values) & (values <= median + upper_margin),
            ):
                expected_kept[doc_id] &= all(in_band)
    assert 0 < sum(expected_kept.values()) < sum(map(len, metrics_by_language.values()))
    assert_rows_match(
        fertility.apply_rules(docs_df, vocabularies).select("doc_id", "kept"),
        expected_kept.items(),
    )


def test_base_counts_match_reference_at_rule_boundaries(spark, vocabularies):
    half_repeated = f"{generate_unique_words(0, 15)} {generate_unique_words(100, 130)} {generate_unique_words(0, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\na \n \n<b>#|",
        generate_unique_words(0, 49),
        generate_unique_words(0, 50),
        generate_text(1, 50_000),
    ]
    rows = [
        *enumerate([*texts, half_repeated, half_repeated.replace("w100 ", "")]),
        (None, "x"),
        (None, "x"),
    ]
    result_df = fertility.apply_rules(
        create_documents_df(spark, rows).withColumn("lang", lit(None)), vocabularies
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_rows_match(
        result_df.select("doc_id", *fertility.COUNT_COLUMNS, "base_failed"), expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_metrics_match_full_text_tokenization(spark, vocabularies):
    text = f"{generate_text(1, 300)} ᚠᚢᚦ naïve 漢字, it's 𝔘"
    docs_df = create_documents_df(
        spark, [(1, text), (2, None), (3, "λόγος 12345678 ab")]
    )
    latin_row, null_row, greek_row = (
        fertility.compute_metrics(docs_df, vocabularies).orderBy("doc_id").collect()
    )
    ranks = vocabularies["bytes"].ranks
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokens_by_vocabulary = {
        "pieces": vocabularies["pieces"].model.encode(text),
        "bytes": encoding.encode(f" {text}"),
    }
    for name, tokens in tokens_by_vocabulary.items():
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert latin_row[f"{name}_chars_per_token"] == pytest.approx(
            len(text.replace(" ", "")) / len(tokens)
        )
        assert (
            0
            < latin_row[f"{name}_fallback_share"]
            == pytest.approx(vocabularies[name].is_fallback[tokens].mean())
        )
        assert latin_row[f"{name}_entropy"] == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities) / 8
        )
        assert null_row[f"{name}_entropy"] is None
    assert (latin_row.script, null_row.script, greek_row.script) == (
        "Latin",
        "None",
        "Greek",
    )


def test_tolerance_bands_apply_per_language(spark, vocabularies):
    clean_texts = [
        generate_text(seed, 200).translate(TO_GREEK if seed % 2 else {})
        for seed in range(80)
    ]
    # Simulate mojibake by inserting rare characters between the words of a synthetic text.
    garbled_text = generate_text(99, 200).replace(" ", "⺀⺁⺂ ")
    lang = (
        when(col("doc_id") < 4, None).when(col("doc_id") % 2 == 1, "el").otherwise("xx")
    )
    docs_df = create_documents_df(
        spark, enumerate([*clean_texts, garbled_text])
    ).withColumn("lang", lang)
    result_df = fertility.apply_rules(docs_df, vocabularies)
    [rejected] = result_df.filter("NOT kept").collect()
    assert (rejected.doc_id, rejected.base_failed) == (80, False)
    assert {"pieces_fallback_share", "bytes_chars_per_token"} <= set(rejected.reasons)


def test_bands_widen_with_iqr_and_require_min_documents(spark):
    rows = (
        [("Latin", "a", value) for value in (1.0, 2.0, 3.0)]
        + [("Greek", "b", 5.0)] * 2
        + [("Greek", None, 5.0)]
    )
    metrics_df = spark.createDataFrame(rows, "script string, lang string, m double")
    bands_df = fertility.estimate_bands(
        metrics_df, {"m": ToleranceBand(0.5, None, (0, 0), spreads=2)}, min_documents=3
    )
    expected = [
        ("Latin", "a", [0, math.inf]),
        ("Latin", None, [0, math.inf]),
        ("Greek", None, [4.5, math.inf]),
    ]
    assert_rows_match(bands_df.select("script", "lang", "limits.m"), expected)


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert fertility.apply_rules(
        create_documents_df(spark, []).withColumn("lang", lit("en")), vocabularies
    ).isEmpty()
