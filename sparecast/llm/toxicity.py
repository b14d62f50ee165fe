"""Toxicity scores from a linear classifier over character n-grams with naive Bayes features (Wang and Manning 2012).

An n-gram's feature is 0 if it is absent from the text, and otherwise its log-count ratio: how much more likely it is
in toxic texts than in clean ones. Logistic regression then learns a weight for each ratio. Both counting and
regression run as Spark jobs over all labelled texts, and the model has at most `N_BUCKETS` weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, log, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparecast.llm import arrays
from sparecast.llm.corpus import annotate, make_batch_builder, iter_chunks, select_texts
from sparecast.operators.joins import materialize_lookup
from sparecast.session import checkpoint_rows, materialize
from sparecast.sources.tables import ParquetTable

BUCKET_BITS = 22
N_BUCKETS = 2**BUCKET_BITS

# Number of n-grams of one size hashed at a time, regardless of text length.
SLICE_LENGTH = 2**18

# Each regression iteration is a job over all examples, whose sparse feature vectors are cheap to scan.
EXAMPLES_PER_TASK = 20_000

# Type tag of a sparse vector in MLlib's VectorUDT.
SPARSE_VECTOR_TYPE = 0

# A saved model has one row per bucket, plus a row with a null bucket for the intercept and the n-gram sizes.
_WEIGHTS_SCHEMA = "bucket int, ratio double, weight double"
_MODEL_SCHEMA = f"{_WEIGHTS_SCHEMA}, sizes array<int>"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting a toxicity model.

    `smoothing` is added to both class counts of an n-gram. Its ratio is treated as 0 unless the likelihood-ratio
    statistic of its counts reaches `min_evidence` (p = 0.0001 by default). On very large datasets even tiny
    differences are significant, so the absolute ratio must also be at least `min_ratio`. `penalty` is the L2
    regularization strength: it scales half the squared weights relative to the loss summed over all examples.
    """

    sizes: tuple[int, ...] = (3, 4, 5, 6)
    smoothing: float = 1.0
    min_evidence: float = 15.14
    min_ratio: float = 1.0
    penalty: float = 1.0
    iterations: int = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Log-count `ratios` and regression `weights` for the selected hash `buckets` of n-grams of the given `sizes`."""

    sizes: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def extract_ngram_buckets(
    texts: pa.Array, sizes: Sequence[int], only: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row indices and hash buckets of the n-grams in `texts`, sorted and deduplicated per text.

    If `only` is given, other buckets are dropped. Texts are lowercased and padded with a space on each side, and line
    breaks and other control characters are treated as spaces.
    """
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    code_points, offsets = arrays.decode_code_points(
        [f" {content.decode(errors='replace').lower()} " for content in contents]
    )
    parent_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    bucket_mask = np.full(N_BUCKETS, only is None)
    if only is not None:
        bucket_mask[only] = True
    packed_keys = np.empty(0, np.int64)
    for start in range(0, len(code_points), SLICE_LENGTH):
        window = slice(start, start + SLICE_LENGTH + max(sizes) - 1)
        characters = np.maximum(code_points[window], ord(" "))
        rows = parent_indices[window]
        hashes = np.zeros(len(characters) + 1, np.uint64)
        key_arrays = [packed_keys]
        for size in range(1, max(sizes) + 1):
            hashes = (hashes[:-1] + characters[size - 1 :]) * arrays.HASH_MULTIPLIER
            if size in sizes:
                buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
                ngram_starts = np.flatnonzero(
                    bucket_mask[buckets] & (rows[: len(buckets)] == rows[size - 1 :])
                )
                key_arrays.append(
                    rows[ngram_starts].astype(np.int64) << BUCKET_BITS
                    | buckets[ngram_starts]
                )
        packed_keys, _ = arrays.count_values(np.concatenate(key_arrays))
    return packed_keys >> BUCKET_BITS, packed_keys & (N_BUCKETS - 1)


def _select_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct labelled `text`, marked `toxic` if at least half of its labels are toxic."""
    votes = labels.select("doc_id", col("toxic").try_cast("double")).where(
        col("toxic").isin(0, 1)
    )
    votes = votes.groupBy("doc_id").agg(F.sum(2 * col("toxic") - 1).alias("lead"))
    labelled = (
        select_texts(documents)
        .join(materialize_lookup(votes, "toxicity-labels"), "doc_id")
        .fillna("", ["text"])
    )
    return materialize(
        labelled.groupBy("text").agg((F.sum("lead") >= 0).alias("toxic")),
        "labelled-texts",
    )


def _count_texts_by_bucket(examples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Count the toxic and clean examples per `bucket`. Tasks pre-aggregate, so each emits a bucket only once."""
    schema = "bucket int, n_clean long, n_toxic long"
    build_batch = make_batch_builder(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_BUCKETS), np.int32)
        for chunk in iter_chunks(batches, SLICE_LENGTH):
            rows, buckets = extract_ngram_buckets(chunk["text"], sizes)
            classes = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            np.add.at(counts.ravel(), classes * N_BUCKETS + buckets, np.int32(1))
        nonempty_buckets = np.flatnonzero(counts.any(axis=0))
        yield build_batch(nonempty_buckets, *counts[:, nonempty_buckets])

    totals = (F.sum(name).alias(name) for name in ("n_clean", "n_toxic"))
    return materialize(
        examples.mapInArrow(count_partition, schema).groupBy("bucket").agg(*totals),
        "ngram-counts",
    )


def _g_statistic(n_clean: int, n_toxic: int) -> Column:
    """Return the G-test statistic for a bucket having the same frequency in both classes, given the class sizes."""

    def log_likelihood(n_present: Column, n_examples: int) -> Column:
        counts = n_present, n_examples - n_present
        return sum(
            when(count > 0, count * log(count / n_examples)).otherwise(0)
            for count in counts
        )

    clean, toxic = col("n_clean"), col("n_toxic")
    per_class_log_likelihood = log_likelihood(clean, n_clean) + log_likelihood(
        toxic, n_toxic
    )
    return 2 * (
        per_class_log_likelihood - log_likelihood(clean + toxic, n_clean + n_toxic)
    )


def _compute_log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int, settings: TrainingSettings
) -> tuple[np.ndarray, ...]:
    """Return the sorted buckets that pass feature selection, and their log-count ratios."""
    counts = _count_texts_by_bucket(examples, settings.sizes)
    clean = col("n_clean") + settings.smoothing
    toxic = col("n_toxic") + settings.smoothing
    [normalizer] = counts.agg(F.sum(clean) / F.sum(toxic)).first()
    ratio = log(toxic / clean * lit(normalizer))
    is_informative = (_g_statistic(n_clean, n_toxic) >= settings.min_evidence) & (
        F.abs(ratio) >= settings.min_ratio
    )
    ratios = (
        counts.where(is_informative).select("bucket", ratio).toArrow().sort_by("bucket")
    )
    return tuple(column.to_numpy() for column in ratios.columns)


def _build_feature_vectors(
    examples: DataFrame, sizes: Sequence[int], buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's `label` and a sparse `features` vector with the ratios of the `buckets` it contains."""
    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SLICE_LENGTH):
            rows, matched_buckets = extract_ngram_buckets(
                chunk["text"], sizes, only=buckets
            )
            indices = np.searchsorted(buckets, matched_buckets).astype(np.int32)
            offsets = arrays.offsets_from_parent_indices(rows, len(chunk))
            type_tags = np.full(len(chunk), SPARSE_VECTOR_TYPE, np.int8)
            lengths = np.full(len(chunk), len(buckets), np.int32)
            fields = (
                type_tags,
                lengths,
                arrays.to_list_array(indices, offsets),
                arrays.to_list_array(ratios[indices], offsets),
            )
            vectors = pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )
            yield pa.record_batch([chunk["toxic"], vectors], schema.names).cast(
                arrow_schema
            )

    return checkpoint_rows(examples.mapInArrow(vectorize, schema))


def fit_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a model on the full text of all `documents` that have `labels` (`doc_id`, and `toxic` as 0 or 1).

    Invalid labels and labels without a matching document are ignored. Texts are deduplicated so that a frequently
    copied insult does not bias its harmless words. Duplicates are labelled by majority vote, with ties counted as
    toxic. Null texts are treated as empty. If a class has no examples or no n-gram is informative, the model scores
    every text as the smoothed fraction of toxic examples, which is 0.5 if there are no examples at all.
    """
    examples = _select_examples(documents, labels)
    n_clean, n_toxic = examples.agg(count_if(~col("toxic")), count_if("toxic")).first()
    buckets = np.empty(0, np.int32)
    ratios = np.empty(0)
    if n_clean and n_toxic:
        buckets, ratios = _compute_log_count_ratios(
            examples, n_clean, n_toxic, settings
        )
    if not len(buckets):
        return ToxicityModel(
            settings.sizes,
            buckets,
            ratios,
            np.empty(0),
            math.log((n_toxic + 1) / (n_clean + 1)),
        )
    n_examples = n_clean + n_toxic
    regression = LogisticRegression(
        maxIter=settings.iterations,
        regParam=settings.penalty / n_examples,
        # Standardizing the features would undo their scaling by the ratios.
        standardization=False,
    )
    vectors = _build_feature_vectors(examples, settings.sizes, buckets, ratios)
    lr_model = regression.fit(
        vectors.coalesce(math.ceil(n_examples / EXAMPLES_PER_TASK))
    )
    return ToxicityModel(
        settings.sizes,
        buckets,
        ratios,
        lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Overwrite the Parquet table at `path` with `model`. A failed save leaves the previous model intact."""
    weights = spark.createDataFrame(
        pa.table(
            make_batch_builder(_WEIGHTS_SCHEMA)(
                model.buckets, model.ratios, model.weights
            )
        )
    )
    intercept = spark.createDataFrame(
        [(None, None, model.intercept, list(model.sizes))], _MODEL_SCHEMA
    )
    ParquetTable(spark, path, _MODEL_SCHEMA).replace(
        weights.unionByName(intercept, allowMissingColumns=True).repartition(1)
    )


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the model last saved at `path`. It reproduces the original scores without labels or refitting."""
    model_df = ParquetTable(spark, path, _MODEL_SCHEMA).read()
    intercept = model_df.where(isnull("bucket")).first()
    if intercept is None:
        raise FileNotFoundError(f"no toxicity model was saved in {path}")
    weights = (
        model_df.where(isnotnull("bucket")).drop("sizes").toArrow().sort_by("bucket")
    )
    return ToxicityModel(
        tuple(intercept.sizes),
        *(column.to_numpy() for column in weights.columns),
        intercept.weight,
    )


def score(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score each row of `documents` by its text alone, without a shuffle.

    The result has `doc_id`, `text`, the passthrough columns in `carry`, a `score` from 0 to 1, and a `toxic` flag
    (`score >= threshold`). A null or empty text has no n-grams and is scored from the intercept alone. Texts are
    never truncated, and duplicate rows and rows with null IDs are scored like any other.
    """
    sizes = model.sizes
    buckets = model.buckets
    contributions = model.ratios * model.weights
    intercept = model.intercept

    def predict_probabilities(chunk: pa.RecordBatch) -> list[np.ndarray]:
        rows, matched_buckets = extract_ngram_buckets(
            chunk["text"], sizes, only=buckets
        )
        margins = intercept + np.bincount(
            rows, contributions[np.searchsorted(buckets, matched_buckets)], len(chunk)
        )
        return [0.5 + 0.5 * np.tanh(0.5 * margins)]

    scored = annotate(
        select_texts(documents, carry), predict_probabilities, "score double"
    )
    return scored.withColumn("toxic", col("score") >= threshold)
