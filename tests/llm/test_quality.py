"""Tests for the ordinal regression quality model and its accuracy on held-out documents."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sparecast.llm import ordinal, quality
from sparecast.llm.queries import read_table
from sparecast.llm.words import hash_strings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
)


def graded_text(seed):
    """Generate synthetic text of grade `seed % 4`, with one spam word for each grade below 3."""
    spam_suffix = ["", " buy!!!", " buy!!! casino", " buy!!! casino lottery"][
        3 - seed % 4
    ]
    return generate_text(seed, 80) + spam_suffix


def plain_features(text):
    def hash_to_bucket(term, seed=0):
        return int(hash_strings(pa.array([term]), seed)[0] % quality.N_BUCKETS)

    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    n_words = max(len(words), 1)
    bigrams = list(pairwise(words))
    features = Counter(
        {
            *map(hash_to_bucket, words),
            *(hash_to_bucket(word[: quality.STEM_LENGTH], 1) for word in words),
        }
    )
    for punctuation, count in Counter(
        re.findall(f"[{re.escape(string.punctuation)}]+", text or "")
    ).items():
        features[hash_to_bucket(punctuation)] += quality.SHARE_SCALE * math.sqrt(
            min(count / n_words, 1)
        )
    features[0] += quality.SHARE_SCALE * (len(bigrams) - len(set(bigrams))) / n_words
    features[1] += (
        quality.SHARE_SCALE
        * sum(first == second for first, second in bigrams)
        / n_words
    )
    return features


def test_features_fit_and_predictions_match_dense_reference(spark):
    texts = [*map(graded_text, range(160)), "so so so... good good", *EDGE_CASE_TEXTS]
    settings = quality.TrainingSettings()
    docs_df = create_documents_df(spark, enumerate(texts))
    grades = np.arange(len(texts)) % 4
    model = quality.fit_model(
        docs_df,
        spark.createDataFrame(enumerate(grades.tolist()), "doc_id long, grade int"),
        4,
    )
    features = list(map(plain_features, texts))
    buckets = np.array(sorted(set().union(*features)))
    dense = np.array(
        [[doc_features[bucket] for bucket in buckets] for doc_features in features]
    )
    feature_scores = abs((grades - grades.mean()) @ dense) / np.sqrt(
        (len(texts) * dense.var(axis=0) + 2) * grades.var()
    )
    assert (
        model.buckets.tolist()
        == buckets[feature_scores >= settings.min_evidence].tolist()
    )
    dense = dense[:, feature_scores >= settings.min_evidence]

    def tail_probabilities(weights):
        return 1 / (1 + np.exp(model.thresholds - (dense @ weights)[:, None]))

    def loss(weights):
        likelihoods = -np.diff(tail_probabilities(weights), prepend=1, append=0)[
            np.arange(len(texts)), grades
        ]
        return (
            settings.l1 * abs(weights).sum()
            + settings.l2 * (weights**2).sum() / 2
            - np.log(likelihoods).sum()
        )

    perturbations = 0.1 * np.concatenate(
        [np.eye(len(model.weights)), -np.eye(len(model.weights))]
    )
    assert (
        loss(model.weights)
        < min(loss(model.weights + delta) for delta in perturbations) + 0.01
    )
    predictions = quality.grade_documents(docs_df, model).orderBy("doc_id").toPandas()
    assert predictions.expected_grade.tolist() == pytest.approx(
        tail_probabilities(model.weights).sum(axis=1)
    )
    assert predictions.tail_probability.tolist() == pytest.approx(
        tail_probabilities(model.weights)[:, -1]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    grades = np.arange(12) % 4
    point = rng.normal(size=15)

    def loss(params):
        tail_probs = ordinal.tail_probabilities(
            params[:12], ordinal.thresholds_from_steps(params[12:])
        )
        return -np.log(
            -np.diff(tail_probs, prepend=1, append=0)[np.arange(12), grades]
        ).sum()

    expected = [
        (loss(point + delta) - loss(point - delta)) / 2e-6
        for delta in 1e-6 * np.eye(15)
    ]
    assert np.concatenate(
        ordinal.compute_gradients(point[:12], point[12:], grades)
    ) == pytest.approx(expected, abs=1e-5)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    values = rng.normal(size=(5000, 3))
    grades = np.searchsorted(thresholds, values @ weights + rng.logistic(size=5000))
    features = ordinal.SparseMatrix(
        5000, *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    fitted_params = ordinal.fit(features, 3, grades, 4, l1=0, l2=0, iterations=300)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_predicts_held_out_grades_despite_invalid_and_conflicting_ratings(spark):
    rows = [(seed, graded_text(seed)) for seed in range(500)]
    rows += [
        rows[0],
        (None, "no id"),
        (500, generate_text(1, 50_000)),
        *enumerate(EDGE_CASE_TEXTS, 501),
    ]
    ratings = [(seed, seed % 4) for seed in range(400)]
    ratings += [(0, 3), (400, None), (401, 9), (None, 1), (9999, 2), (501, 0)]
    training_dfs = create_documents_df(spark, rows), spark.createDataFrame(
        ratings, "doc_id long, grade int"
    )
    model = quality.fit_model(
        *training_dfs, 4, quality.TrainingSettings(max_examples=300)
    )
    assert (np.diff(model.thresholds) > 0).all()
    predictions = quality.grade_documents(
        create_documents_df(spark, rows), model, min_grade=2
    ).toPandas()
    assert len(predictions) == len(rows)
    held_out = predictions[predictions.doc_id.between(400, 499)]
    assert (held_out.expected_grade.round() == held_out.doc_id % 4).all()
    assert (held_out.kept == (held_out.doc_id % 4 >= 2)).all()
    assert (
        predictions[predictions.doc_id.isin([501, 502])][
            ["score", "kept"]
        ].values.tolist()
        == [[0, False]] * 2
    )


def test_separates_clean_from_low_quality_and_toxic_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = quality.fit_model(
        docs_df,
        quality.ratings_from_labels(labels_df.where(~is_held_out)),
        quality.LABEL_GRADES,
    )
    predictions = (
        quality.grade_documents(docs_df.where(is_held_out), model)
        .join(labels_df, "doc_id")
        .drop("text")
        .toPandas()
    )
    assert (
        predictions[(predictions.quality == 1) & (predictions.toxic == 0)].kept.mean()
        > 0.98
    )
    assert predictions[predictions.quality == 0].kept.mean() < 0.1
    assert predictions[predictions.toxic == 1].kept.mean() < 0.2


def test_learns_rare_spam_feature_alongside_many_frequent_features(spark):
    # Synthetic data: 1500 tokens identify one type of spam, and a single word identifies a rarer type.
    spam_tokens = " ".join(f"x{index}" for index in range(1500))
    examples = (
        [(f"plain words {spam_tokens}", 0)] * 40
        + [("plain words casino", 0)] * 20
        + [("plain words", 1)] * 140
    )
    docs_df = create_documents_df(spark, enumerate(text for text, _ in examples))
    ratings_df = spark.createDataFrame(
        list(enumerate(grade for _, grade in examples)), "doc_id long, grade int"
    )
    predictions_df = quality.grade_documents(
        docs_df, quality.fit_model(docs_df, ratings_df, 2)
    ).orderBy("doc_id")
    assert [row.kept for row in predictions_df.collect()] == [
        grade == 1 for _, grade in examples
    ]


def test_grade_distribution_is_uniform_without_ratings(spark):
    model = quality.fit_model(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, grade int"),
        3,
    )
    [row] = quality.grade_documents(
        create_documents_df(spark, [(1, "text")]), model
    ).collect()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1, 1 / 3), abs=0.01
    )
    assert (
        quality.grade_documents(
            create_documents_df(spark, [(1, "text")]),
            model,
            min_probability=row.tail_probability,
        )
        .first()
        .kept
    )
    assert quality.grade_documents(create_documents_df(spark, []), model).isEmpty()
