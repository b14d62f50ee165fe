"""Document quality grading using ordinal regression on hashed text features.

All grades share one weight vector and differ only in their ordered thresholds. Each document therefore has a single
score, which determines its expected grade and its probability of meeting the minimum grade required for a corpus.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    try_divide,
    var_pop,
    xxhash64,
)

from sparecast.llm import arrays, ordinal
from sparecast.llm.corpus import annotate, select_texts
from sparecast.llm.ordinal import SparseMatrix
from sparecast.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, hash_strings
from sparecast.operators.joins import materialize_lookup
from sparecast.session import materialize

N_BUCKETS = 2**22
STEM_LENGTH = 5
LABEL_GRADES = 3
PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))

# Document-level ratios are more informative than a single word's presence, so scale them up to regularise them less.
SHARE_SCALE = 5.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training a quality model.

    Training uses at most `max_examples` rated documents, sampled by a hash of their IDs. Spark selects every feature
    whose correlation with the grade is at least `min_evidence` standard errors from zero, and the `l1` penalty
    determines which of them get a non-zero weight.
    """

    max_examples: int = 20_000
    min_evidence: float = 3.0
    l1: float = 1.0
    l2: float = 0.02
    iterations: int = 300


@dataclass(frozen=True)
class QualityModel:
    """Fitted `weights` for the selected hash `buckets`, and the ordered `thresholds` between grades 0, 1 and so on."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % N_BUCKETS).astype(np.int64)


def extract_hashed_features(texts: pa.Array) -> SparseMatrix:
    """Extract word and stem presence, punctuation sequence frequencies and repetition ratios for each text."""
    words = TokenizedTexts(texts, ALPHANUMERIC_MASK, fold_case=True)
    punctuation_tokens = TokenizedTexts(texts, PUNCTUATION)
    n_words = np.maximum(words.counts, 1)
    row_keys = np.arange(len(texts)) << 32

    word_keys, _ = arrays.count_values(words.rows << 32 | words.ids)
    forms = words.vocabulary, pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH)
    form_buckets = (
        _hashes_to_buckets(hash_strings(form, seed))[word_keys & 0xFFFFFFFF]
        for seed, form in enumerate(forms)
    )
    presence_keys, _ = arrays.count_values(
        np.concatenate([word_keys >> 32 << 32 | buckets for buckets in form_buckets])
    )

    punctuation_keys, counts = arrays.count_values(
        punctuation_tokens.rows << 32 | _hashes_to_buckets(punctuation_tokens.hashes)
    )
    punctuation_ratios = np.sqrt(
        np.minimum(counts / n_words[punctuation_keys >> 32], 1)
    )

    starts, bigram_hashes = words.windows(2)
    bigram_keys, bigram_counts = arrays.count_values(
        words.rows[starts] << 32 | (bigram_hashes >> 32).astype(np.int64)
    )
    repeated_bigram_ratios = (
        np.bincount(bigram_keys >> 32, bigram_counts - 1, len(texts)) / n_words
    )
    adjacent_repeat_ratios = (
        np.bincount(
            words.rows[starts], words.ids[starts] == words.ids[starts + 1], len(texts)
        )
        / n_words
    )

    entry_keys = np.concatenate(
        [presence_keys, punctuation_keys, row_keys, row_keys | 1]
    )
    ratios = np.concatenate(
        [punctuation_ratios, repeated_bigram_ratios, adjacent_repeat_ratios]
    )
    values = np.concatenate([np.ones(len(presence_keys)), SHARE_SCALE * ratios])
    return SparseMatrix(len(texts), entry_keys >> 32, entry_keys & 0xFFFFFFFF, values)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Convert binary labels to ratings with `LABEL_GRADES` grades: one point for `quality`, one for not being `toxic`."""
    return labels.select("doc_id", (col("quality") + 1 - col("toxic")).alias("grade"))


def _select_examples(
    documents: DataFrame, ratings: DataFrame, n_grades: int, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `grade` and `text` for the rated documents sampled for training."""
    texts = select_texts(documents)
    grades = (
        ratings.filter(col("grade").isin(*range(n_grades)))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sampled_grades = (
        grades.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    rated_texts = texts.join(
        materialize_lookup(sampled_grades, "rated-sample"), "doc_id"
    )
    return materialize(
        rated_texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text")),
        "rated-texts",
    )


def _extract_feature_lists(
    examples: DataFrame, only: np.ndarray | None = None
) -> DataFrame:
    """Replace each example's text with `buckets` and `values` arrays, restricted to the buckets in `only` if given."""

    def featurize_chunk(chunk: pa.RecordBatch) -> list[pa.ListArray]:
        features = extract_hashed_features(chunk["text"])
        indices = np.argsort(features.rows, kind="stable")
        if only is not None:
            indices = indices[np.isin(features.columns[indices], only)]
        offsets = arrays.offsets_from_parent_indices(features.rows[indices], len(chunk))
        return [
            arrays.to_list_array(features.columns[indices], offsets),
            arrays.to_list_array(features.values[indices], offsets),
        ]

    return annotate(
        examples,
        featurize_chunk,
        "buckets array<int>, values array<float>",
        drops=["text"],
    )


def _select_significant_buckets(
    examples: DataFrame, training: TrainingSettings
) -> np.ndarray:
    """Return the sorted buckets whose score test statistic against the grade is at least `training.min_evidence`."""
    n_examples, mean, variance = examples.agg(
        count("*"), avg("grade"), var_pop("grade")
    ).first()
    entries = _extract_feature_lists(examples).select(
        "grade", inline(arrays_zip("buckets", "values"))
    )
    value = col("values")
    # A pseudocount of 2 prevents a feature that occurs in only one document from appearing significant.
    sum_of_squares = F.sum(value * value) - F.sum(value) ** 2 / max(n_examples, 1) + 2
    z_score = try_divide(
        F.abs(F.sum(value * (col("grade") - lit(mean)))),
        sqrt(sum_of_squares * lit(variance)),
    )
    bucket_scores = entries.groupBy("buckets").agg(
        F.round(z_score, 6).alias("evidence")
    )
    significant_buckets = bucket_scores.filter(
        col("evidence") >= training.min_evidence
    ).select("buckets")
    return np.sort(significant_buckets.toArrow()["buckets"].to_numpy()).astype(np.int64)


def _build_design_matrix(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the examples' feature matrix over `buckets`, using the smallest dtypes that fit, and their grades."""
    sample = _extract_feature_lists(examples, only=buckets).toArrow()
    lengths = pc.list_value_length(sample["buckets"]).to_numpy()
    grades = np.array(sample["grade"])
    rows = np.repeat(
        np.arange(len(sample), dtype=np.min_scalar_type(len(sample))), lengths
    )
    columns = np.empty(len(rows), np.min_scalar_type(len(buckets)))
    values = np.empty(len(rows), np.float32)
    offset = 0
    for batch in sample.to_batches(max_chunksize=500):
        batch_buckets = batch["buckets"].flatten()
        columns[offset : offset + len(batch_buckets)] = np.searchsorted(
            buckets, batch_buckets
        )
        values[offset : offset + len(batch_buckets)] = batch["values"].flatten()
        offset += len(batch_buckets)
    return SparseMatrix(len(sample), rows, columns, values), grades


def fit_model(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    training: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Fit a model to `ratings` (`doc_id`, `grade` from 0 to `n_grades` - 1) for a subset of `documents`.

    Ratings that are null, out of range or have no matching document are ignored. Duplicate IDs resolve to the lowest
    rating and the lexicographically smallest text. With no ratings, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("a rating scale needs at least two grades")
    examples = _select_examples(documents, ratings, n_grades, training.max_examples)
    buckets = _select_significant_buckets(examples, training)
    features, grades = _build_design_matrix(examples, buckets)
    pa.default_memory_pool().release_unused()
    fitted_params = ordinal.fit(
        features,
        len(buckets),
        grades,
        n_grades,
        training.l1,
        training.l2,
        training.iterations,
    )
    return QualityModel(buckets, *fitted_params)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Grade each row of `documents` without a shuffle.

    Returns `doc_id`, `text`, the passthrough columns in `carry`, `score`, `expected_grade`, `tail_probability` and
    `kept`. `tail_probability` is the probability of `min_grade` or better (default: the highest grade), and `kept`
    indicates whether it is at least `min_probability`.

    Null and empty texts score 0 and are not kept. Texts are never truncated, and duplicate rows and null IDs are
    graded like any other row.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")

    def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        weights = np.zeros(N_BUCKETS)
        weights[model.buckets] = model.weights
        scores = extract_hashed_features(chunk["text"]).times(weights)
        tail_probs = ordinal.tail_probabilities(scores, model.thresholds)
        return [scores, tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]]

    graded = annotate(
        select_texts(documents, carry),
        score_chunk,
        "score double, expected_grade double, tail_probability double",
    )
    has_text = coalesce(col("text") != "", lit(False))
    return graded.withColumn(
        "kept", has_text & (col("tail_probability") >= min_probability)
    )
