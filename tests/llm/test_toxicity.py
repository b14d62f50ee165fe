"""Tests for the toxicity classifier against a dense reference and held-out labels. All texts are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sparecast.llm import arrays, queries, toxicity
from sparecast.llm.toxicity import TrainingSettings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    inject_task_failures,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["wazzock", "nüpftig", "гадюка"]


def reference_buckets(text, ngram_sizes=TrainingSettings().sizes):
    code_points = [max(ord(character), 32) for character in f" {(text or '').lower()} "]
    buckets = set()
    for size in ngram_sizes:
        for start in range(len(code_points) - size + 1):
            ngram_hash = 0
            for code_point in code_points[start : start + size]:
                ngram_hash = (
                    (ngram_hash + code_point) * int(arrays.HASH_MULTIPLIER) % 2**64
                )
            buckets.add(ngram_hash >> 64 - toxicity.BUCKET_BITS)
    return buckets


def create_labels_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def examples():
    """Return texts and noisy labels: every 5th text contains an insult and every 23rd label is flipped."""
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 12)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {generate_text(-n, 6)}"
        for n in range(300)
    ]
    return texts, np.array([(n % 5 == 0) != (n % 23 == 1) for n in range(300)])


@pytest.fixture(scope="module")
def model(spark, examples):
    texts, is_toxic = examples
    labels_df = create_labels_df(spark, list(enumerate(map(int, is_toxic))))
    return toxicity.fit_model(
        inject_task_failures(create_documents_df(spark, enumerate(texts))), labels_df
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in toxicity.score(create_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


def test_ngram_buckets_match_reference_regardless_of_slice_length(monkeypatch):
    texts = [*EDGE_CASE_TEXTS, "İSTANBUL ß", generate_text(1, 40)]
    expected = [
        (row_index, bucket)
        for row_index, text in enumerate(texts)
        for bucket in sorted(reference_buckets(text))
    ]
    for slice_length in (2**18, 7):
        monkeypatch.setattr(toxicity, "SLICE_LENGTH", slice_length)
        assert (
            list(
                zip(
                    *toxicity.extract_ngram_buckets(
                        pa.array(texts), TrainingSettings().sizes
                    )
                )
            )
            == expected
        )


def test_ratios_weights_and_scores_match_dense_reference(spark, examples, model):
    (texts, is_toxic), settings = examples, TrainingSettings()
    bucket_sets = [reference_buckets(text) for text in texts]
    buckets = np.array(sorted(set().union(*bucket_sets)))
    presence = np.array(
        [np.isin(buckets, list(bucket_set)) for bucket_set in bucket_sets]
    )
    doc_freqs = np.array(
        [presence[~is_toxic].sum(axis=0), presence[is_toxic].sum(axis=0)]
    )
    smoothed_probs = (doc_freqs + settings.smoothing) / (
        doc_freqs + settings.smoothing
    ).sum(axis=1, keepdims=True)
    observed = np.array([doc_freqs, np.bincount(is_toxic)[:, None] - doc_freqs])
    expected = observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / len(texts)
    g_statistics = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    log_ratios = np.log(smoothed_probs[1] / smoothed_probs[0])
    is_selected = (g_statistics >= settings.min_evidence) & (
        abs(log_ratios) >= settings.min_ratio
    )
    assert model.buckets.tolist() == buckets[is_selected].tolist()
    assert model.ratios == pytest.approx(log_ratios[is_selected])

    features = np.column_stack(
        [presence[:, is_selected] * model.ratios, np.ones(len(texts))]
    )
    weights = np.zeros(features.shape[1])
    penalty = np.diag([settings.penalty] * is_selected.sum() + [0])
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (fitted * (1 - fitted)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (fitted - is_toxic) + penalty @ weights
        )
    assert score_texts(spark, model, texts) == pytest.approx(fitted, abs=0.01)


def test_detects_insults_when_misspelled_or_at_end_of_long_text(spark, model):
    long_text = generate_text(999, 150_000)
    toxic_scores = score_texts(
        spark,
        model,
        ["you WAZZOCKS!", "so\nnüpftiger", "Гадюка", f"{long_text} wazzock"],
    )
    assert (
        min(toxic_scores)
        > 0.7
        > 0.3
        > max(score_texts(spark, model, [long_text, generate_text(998, 20)]))
    )


def test_scores_every_edge_case_and_duplicate_row(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "wazzock"), (None, "wazzock")]
    scored_df = toxicity.score(
        create_documents_df(spark, rows), model, carry=["script", "score"]
    )
    assert scored_df.columns == ["doc_id", "text", "script", "score", "toxic"]
    assert (
        sorted(row.toxic for row in scored_df.collect())
        == [False] * len(EDGE_CASE_TEXTS) + [True] * 2
    )
    baseline_scores = score_texts(spark, model, [None, ""])
    assert baseline_scores == pytest.approx([1 / (1 + math.exp(-model.intercept))] * 2)
    assert (
        toxicity.score(
            create_documents_df(spark, [(1, "")]), model, threshold=baseline_scores[0]
        )
        .first()
        .toxic
    )
    assert toxicity.score(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1 / 2),
        ([(1, None), (2, 7), (99, 1), (None, 1)], 1 / 2),
        ([(1, 0), (2, 0), (3, 0), (4, 0)], 1 / 4),
        ([(1, 0), (2, 1)], 2 / 3),
        ([(1, 0), (1, 0), (2, 1), (3, 1)], 1 / 2),
    ],
)
def test_fit_deduplicates_texts_and_falls_back_to_class_prior_with_few_examples(
    spark, labels, expected
):
    documents_df = create_documents_df(
        spark, [(1, "a copy"), (2, "a copy"), (3, None), (4, "")]
    )
    model = toxicity.fit_model(documents_df, create_labels_df(spark, labels))
    assert score_texts(spark, model, ["anything"]) == pytest.approx([expected])


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    scores = queries.toxicity_scores(spark, larger_dir).toPandas().sort_values("doc_id")
    labels = queries.read_table(spark, larger_dir, "labels").toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert scores.predicted.tolist() == (scores.score >= 0.7).tolist()
    held_out = scores[scores.held_out].merge(labels)
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.6
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.03

    labels.toxic ^= labels.doc_id.isin(held_out.doc_id)
    labels.to_parquet(tmp_path / "labels.parquet")
    queries.read_table(spark, larger_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_scores = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert retrained_scores.score.tolist() == pytest.approx(
        scores.score.tolist(), abs=0.01
    )


def test_new_session_loads_latest_saved_model_and_reproduces_scores(
    spark, examples, model, tmp_path
):
    with pytest.raises(FileNotFoundError):
        toxicity.load_model(spark, str(tmp_path))
    untrained_model = toxicity.fit_model(
        create_documents_df(spark, []),
        create_labels_df(spark, []),
        TrainingSettings(sizes=(2,)),
    )
    texts = [*examples[0][:20], *EDGE_CASE_TEXTS]
    for saved_model in (model, untrained_model):
        toxicity.save_model(spark, saved_model, str(tmp_path))
        new_session = spark.newSession()
        loaded_model = toxicity.load_model(new_session, str(tmp_path))
        assert loaded_model.sizes == saved_model.sizes
        assert score_texts(new_session, loaded_model, texts) == score_texts(
            spark, saved_model, texts
        )
