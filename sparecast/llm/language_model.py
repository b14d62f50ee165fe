"""Document scoring with an n-gram model whose counts are stored in log-frequency Bloom filters.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A to Z and appending an end-of-text token. Every
n-gram in the training texts is counted by its 64-bit hash. The model is sharded by hash range, with one filter per
shard, so it grows with the corpus. It is broadcast if its measured size is within the threshold; otherwise the
probes are shuffled to the shards. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, sequence

from sparecast.llm import arrays, bloom
from sparecast.llm.corpus import (
    annotate,
    make_batch_builder,
    iter_chunks,
    compute_shard_count,
    select_texts,
)
from sparecast.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    Route,
    make_records,
    assign_shards,
)
from sparecast.llm.words import TokenizedTexts, hash_windows
from sparecast.operators.joins import materialize_lookup_if_nonempty
from sparecast.session import materialize

# Tokens have even keys. Longer n-grams have odd keys, as does the start-of-text marker, which is only used as context.
START_KEY, END_KEY = np.uint64(1), np.uint64(2)

# Pseudocount added to every token so that out-of-vocabulary tokens have a non-zero probability.
ADDITIVE_SMOOTHING = 0.1

# Maximum number of probes a task handles per byte of text that a shard covers.
PROBES_PER_TEXT_BYTE = 3 / 8

COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])

# `home` is the ID of the source text chunk and `place` is the n-gram's index within it, so responses can omit the hash.
PROBE_DTYPE = np.dtype([("key", "u8"), ("home", "i8"), ("place", "i4")])
RESPONSE_DTYPE = np.dtype(
    [("home", "i8"), ("place", "i4"), ("level", "i4"), ("count", "i8")]
)

CHUNKS_SCHEMA = "shard long, home long, rows binary"
SHARDS_SCHEMA = "shard long, cells binary, tokens binary, counts binary, n_tokens long, n_distinct long, n_bytes long"
SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Maps sorted, distinct keys to their Bloom filter levels and, for tokens, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram `order`, count storage and smoothing.

    Counts are quantised to powers of `base`. With 10 `bits_per_event`, about 2% are overestimated by one level. A
    context seen c times has the interpolation weight `trust` * c / (c + `caution`), and the remaining weight goes to
    the next shorter context. One shard is created per `shard_bytes` of training text.
    """

    order: int = 2
    base: float = 2.0
    bits_per_event: int = 10
    trust: float = 0.6
    caution: float = 5.0
    shard_bytes: int = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A `SHARDS_SCHEMA` table with a Bloom filter and exact token counts per shard, plus totals across all shards."""

    shards: DataFrame
    settings: ModelSettings
    n_shards: int
    n_tokens: int
    n_distinct: int
    n_bytes: int


class Ngrams:
    """The n-grams of a chunk of texts. `keys[n - 1]` holds those of order n, and `ends[n - 1]` their end positions."""

    def __init__(self, texts: pa.Array, order: int):
        words = TokenizedTexts(texts, fold_case=True)
        self.bounds = arrays.offsets_from_lengths(words.counts + 2)
        self.rows = arrays.parent_indices_from_offsets(self.bounds)
        tokens = np.full(self.bounds[-1], END_KEY)
        tokens[self.bounds[:-1]] = START_KEY
        tokens[np.arange(len(words)) + 2 * words.rows + 1] = words.hashes & ~np.uint64(
            1
        )
        positions = np.arange(len(tokens)) - self.bounds[self.rows]
        self.ends = [np.flatnonzero(positions >= n - 1) for n in range(1, order + 1)]
        higher_order_keys = (
            hash_windows(tokens, n)[self.ends[n - 1] - n + 1] | 1
            for n in range(2, order + 1)
        )
        self.keys = [tokens, *higher_order_keys]

    def counts(self) -> np.ndarray:
        """Return a `COUNT_DTYPE` record for each distinct n-gram."""
        keys, counts = arrays.count_values(np.concatenate(self.keys))
        return make_records(COUNT_DTYPE, key=keys, count=counts)


def _sum_counts_by_key(counts: np.ndarray) -> np.ndarray:
    counts = counts.take(np.argsort(counts["key"]))
    offsets = arrays.find_run_offsets(counts["key"])
    return make_records(
        COUNT_DTYPE,
        key=counts["key"][offsets[:-1]],
        count=arrays.list_sums(counts["count"], offsets),
    )


def train(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model by counting all n-grams in `documents`.

    A null or empty text counts as a single end-of-text token. Rows are not deduplicated.
    """
    texts = select_texts(documents).select("text")
    n_shards = compute_shard_count(texts, settings.shard_bytes)
    route = Route(
        COUNT_DTYPE,
        n_shards,
        lambda counts: assign_shards(counts["key"], n_shards),
        combine=_sum_counts_by_key,
    )
    build_batch = make_batch_builder(SHARDS_SCHEMA)

    def build_shard(packed_counts: pa.Table) -> pa.Table:
        counts = _sum_counts_by_key(route.unpack(packed_counts))
        levels = bloom.Quantiser(settings.base).levels(counts["count"])
        cells = bloom.build(counts["key"], levels, settings.bits_per_event)
        tokens = counts[counts["key"] & 1 == 0]
        buffers = [array.tobytes() for array in (cells, tokens["key"], tokens["count"])]
        row = (
            packed_counts["shard"][0].as_py(),
            *buffers,
            tokens["count"].sum(),
            len(tokens),
            sum(map(len, buffers)),
        )
        return pa.table(build_batch(*([value] for value in row)))

    grouped_counts = route.send(
        texts, lambda chunk: Ngrams(chunk["text"], settings.order).counts()
    )
    shards = materialize(
        grouped_counts.applyInArrow(build_shard, SHARDS_SCHEMA),
        "language-model",
        large_rows=True,
    )
    totals = shards.agg(
        F.sum("n_tokens"), F.sum("n_distinct"), F.sum("n_bytes")
    ).first()
    return LanguageModel(shards, settings, n_shards, *(total or 0 for total in totals))


def _concat_shards(
    rows: Iterable[Mapping], shard_range: range
) -> dict[str, np.ndarray]:
    """Concatenate the arrays of the shards in `shard_range`. `rows` must be sorted by shard, but may omit shards."""
    buffers = {"cells": bytearray(), "tokens": bytearray(), "counts": bytearray()}
    n_cells = np.zeros(len(shard_range), np.int64)
    for row in rows:
        n_cells[row["shard"] - shard_range.start] = len(row["cells"]) // 8
        for name, buffer in buffers.items():
            buffer += row[name]
    shard_data = {
        name: np.frombuffer(buffer, np.uint64) for name, buffer in buffers.items()
    }
    counts = shard_data["counts"].astype(
        np.min_scalar_type(shard_data["counts"].max(initial=0))
    )
    return shard_data | {"counts": counts, "n_cells": n_cells}


@dataclass(frozen=True)
class Scorer:
    """The scoring logic and model metadata that a task needs in addition to the shards."""

    settings: ModelSettings
    n_shards: int
    smoothed_total: float

    def look_up(
        self, shard_data: Mapping[str, np.ndarray], first_shard: int, keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the levels and exact counts of `keys` from `_concat_shards` output that starts at `first_shard`."""
        shards = assign_shards(keys, self.n_shards) - first_shard
        starts = arrays.offsets_from_lengths(shard_data["n_cells"])[shards]
        sizes = shard_data["n_cells"][shards]
        levels = bloom.probe(
            shard_data["cells"],
            starts,
            sizes,
            keys,
            bloom.Quantiser(self.settings.base).top_level,
        )
        counts = np.zeros(len(keys), np.int64)
        token_idx = np.flatnonzero(keys & 1 == 0)
        if len(shard_data["tokens"]):
            vocab_idx = np.searchsorted(shard_data["tokens"][:-1], keys[token_idx])
            counts[token_idx] = shard_data["counts"][vocab_idx] * (
                shard_data["tokens"][vocab_idx] == keys[token_idx]
            )
        return levels, counts

    def scores(self, ngrams: Ngrams, lookup: Lookup) -> list[np.ndarray]:
        """Compute the `SCORES_SCHEMA` columns for each text."""
        settings = self.settings
        n_tokens = np.diff(ngrams.bounds) - 1
        typical_counts = bloom.Quantiser(settings.base).typical_counts

        def get_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            levels, exact_counts = lookup(unique_keys)
            return typical_counts[levels][inverse], exact_counts[inverse]

        counts, exact_counts = get_counts(ngrams.keys[0])
        probs = np.minimum((counts + ADDITIVE_SMOOTHING) / self.smoothed_total, 1)
        for keys, ends in zip(ngrams.keys[1:], ngrams.ends[1:]):
            context_counts = counts[ends - 1]
            # An n-gram cannot be more frequent than its prefix or suffix, which rules out many Bloom filter errors.
            counts[ends] = np.minimum(
                get_counts(keys)[0], np.minimum(context_counts, counts[ends])
            )
            weight_per_count = settings.trust / (context_counts + settings.caution)
            probs[ends] = (
                weight_per_count * counts[ends]
                + (1 - weight_per_count * context_counts) * probs[ends]
            )

        is_token = ngrams.keys[0] != START_KEY
        log_probs = (
            np.log10(p)
            for p in ((exact_counts + ADDITIVE_SMOOTHING) / self.smoothed_total, probs)
        )
        text_scores = (
            np.bincount(ngrams.rows, log_p * is_token, len(n_tokens))
            for log_p in log_probs
        )
        return [
            n_tokens,
            arrays.list_sums(exact_counts > 0, ngrams.bounds),
            *text_scores,
        ]


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, scorer: Scorer
) -> DataFrame:
    shard_data = _concat_shards(
        model.shards.orderBy("shard").toLocalIterator(), range(model.n_shards)
    )
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(shard_data)

    def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        ngrams = Ngrams(chunk["text"], scorer.settings.order)
        return scorer.scores(
            ngrams, lambda keys: scorer.look_up(broadcast_shards.value, 0, keys)
        )

    return annotate(texts, score_chunk, SCORES_SCHEMA, drops=["text"])


def _materialize_chunks(
    texts: DataFrame, response_route: Route, chunk_bytes: int
) -> DataFrame:
    """Materialize `texts` as compressed `CHUNKS_SCHEMA` rows, so chunk boundaries are stable across task retries."""
    build_batch = make_batch_builder(CHUNKS_SCHEMA)

    def pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            iter_chunks(batches, chunk_bytes), TaskContext.get().partitionId() << 32
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write_batch(chunk)
            yield build_batch(
                response_route.address(make_records(RESPONSE_DTYPE, home=[chunk_id])),
                [chunk_id],
                [sink.getvalue().to_pybytes()],
            )

    return materialize(
        texts.mapInArrow(pack_chunks, CHUNKS_SCHEMA), "homes", large_rows=True
    )


def _unpack_chunks(
    chunks: pa.Table | pa.RecordBatch, order: int
) -> Iterator[tuple[int, pa.Array, Ngrams]]:
    """Yield the chunk ID, document IDs and n-grams of each chunk."""
    for chunk_id, payload in zip(chunks["home"].to_pylist(), chunks["rows"]):
        chunk = pa.ipc.open_stream(payload.as_py()).read_next_batch()
        yield chunk_id, chunk["doc_id"], Ngrams(chunk["text"], order)


def _generate_probes(
    chunk_batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    """Yield one `PROBE_DTYPE` array per chunk, with a record for each distinct n-gram."""
    for batch in chunk_batches:
        for chunk_id, _, ngrams in _unpack_chunks(batch, order):
            keys = ngrams.counts()["key"]
            yield make_records(
                PROBE_DTYPE, key=keys, home=chunk_id, place=np.arange(len(keys))
            )


def _route_by_chunk(dtype: np.dtype, n_groups: int) -> Route:
    return Route(
        dtype,
        n_groups,
        lambda records: assign_shards(arrays.mix64(records["home"]), n_groups),
    )


def _find_skewed_shards(
    chunks: DataFrame, probe_route: Route, settings: ModelSettings
) -> DataFrame | None:
    """Return each `shard` with too many probes for one task and the `n_parts` it needs, or None if there is no skew."""
    schema = "shard long, n_probes long"
    build_batch = make_batch_builder(schema)

    def count_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(*arrays.count_values(probe_route.address(probes)))
            for probes in _generate_probes(batches, settings.order)
        )

    n_parts = ceil(
        F.sum("n_probes") / (PROBES_PER_TEXT_BYTE * settings.shard_bytes)
    ).alias("n_parts")
    parts_per_shard = (
        chunks.mapInArrow(count_probes, schema).groupBy("shard").agg(n_parts)
    )
    return materialize_lookup_if_nonempty(
        parts_per_shard.where("n_parts > 1"), "busy-shards"
    )


def _cogroup_with_salting(
    packed_probes: DataFrame, shards: DataFrame, skewed_shards: DataFrame | None
) -> PandasCogroupedOps:
    """Cogroup probes with their shards, salting the probes of `skewed_shards` and replicating those shards per salt.

    Skew arises because every chunk probes the common n-grams. The salt is derived from the chunk ID, so it is
    deterministic even if a retried relay task packs the probes differently.
    """
    if skewed_shards is None:
        return packed_probes.groupBy("shard").cogroup(shards.groupBy("shard"))
    schema = "shard long, part long, parcel binary"
    build_batch = make_batch_builder(schema)

    def salt_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unskewed = batch.filter(batch["n_parts"].is_null())
            skewed = batch.drop_null()
            yield build_batch(
                unskewed["shard"], np.zeros(len(unskewed), np.int64), unskewed["parcel"]
            )
            for i, (shard, n_parts) in enumerate(
                zip(skewed["shard"].to_pylist(), skewed["n_parts"].to_pylist())
            ):
                route = _route_by_chunk(PROBE_DTYPE, n_parts)
                for salted_batch in route.pack(
                    route.unpack(skewed[i : i + 1]), width=1
                ).to_batches():
                    yield build_batch(
                        np.full(len(salted_batch), shard), *salted_batch.columns
                    )

    salts = explode(sequence(lit(0), coalesce("n_parts", lit(1)) - 1))
    replicated_shards = (
        shards.join(skewed_shards, "shard", "left")
        .withColumn("part", salts)
        .drop("n_parts")
    )
    salted_probes = packed_probes.join(skewed_shards, "shard", "left").mapInArrow(
        salt_probes, schema
    )
    return salted_probes.groupBy("shard", "part").cogroup(
        replicated_shards.groupBy("shard", "part")
    )


def _probe_shards(
    chunks: DataFrame, response_route: Route, shards: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return a `RESPONSE_DTYPE` record for each distinct n-gram of each chunk, packed for `response_route`.

    The probes are larger than the texts, so they are recomputed after skew detection rather than persisted. Each
    shuffle hop keeps a copy of them on disk, so the chunks are processed in as many rounds as there are hops.
    """
    probe_route = Route(
        PROBE_DTYPE,
        scorer.n_shards,
        lambda probes: assign_shards(probes["key"], scorer.n_shards),
    )

    def pack_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes in _generate_probes(batches, scorer.settings.order):
            yield from probe_route.pack(probes).to_batches()

    def probe_shard(
        key: tuple[pa.Scalar], packed_probes: pa.Table, shard_rows: pa.Table
    ) -> pa.Table:
        shard = key[0].as_py()
        probes = probe_route.unpack(packed_probes)
        levels, counts = scorer.look_up(
            _concat_shards(shard_rows.to_pylist(), range(shard, shard + 1)),
            shard,
            probes["key"],
        )
        return response_route.pack(
            make_records(
                RESPONSE_DTYPE,
                home=probes["home"],
                place=probes["place"],
                level=levels,
                count=counts,
            )
        )

    skewed_shards = _find_skewed_shards(chunks, probe_route, scorer.settings)
    n_rounds = len(probe_route.widths)

    def run_round(round_idx: int) -> DataFrame:
        probes = probe_route.relayed(
            chunks.where(col("shard") % n_rounds == round_idx).mapInArrow(
                pack_probes, PACKED_RECORDS_SCHEMA
            )
        )
        return materialize(
            _cogroup_with_salting(probes, shards, skewed_shards).applyInArrow(
                probe_shard, PACKED_RECORDS_SCHEMA
            ),
            "answers",
            large_rows=True,
        )

    return reduce(DataFrame.union, map(run_round, range(n_rounds)))


def _make_response_lookup(ngrams: Ngrams, responses: np.ndarray) -> Lookup:
    """Build a `Lookup` from the probe responses for one chunk's `ngrams`."""
    probed_keys, responses = ngrams.counts()["key"].copy(), responses.take(
        np.argsort(responses["place"], kind="stable")
    )

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matches = responses.take(np.searchsorted(probed_keys, keys))
        return matches["level"], matches["count"]

    return lookup


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, scorer: Scorer
) -> DataFrame:
    """Score `texts` in chunks of bounded size, probing the shards once per distinct n-gram in each chunk."""
    response_route = _route_by_chunk(
        RESPONSE_DTYPE, compute_shard_count(texts, scorer.settings.shard_bytes)
    )
    chunks = _materialize_chunks(texts, response_route, scorer.settings.shard_bytes)
    output_schema = f"doc_id long, {SCORES_SCHEMA}"
    build_batch = make_batch_builder(output_schema)

    def score_chunks(packed_responses: pa.Table, chunk_rows: pa.Table) -> pa.Table:
        responses = response_route.unpack(packed_responses)
        return pa.Table.from_batches(
            build_batch(
                doc_ids,
                *scorer.scores(
                    ngrams,
                    _make_response_lookup(
                        ngrams, responses.compress(responses["home"] == chunk_id)
                    ),
                ),
            )
            for chunk_id, doc_ids, ngrams in _unpack_chunks(
                chunk_rows, scorer.settings.order
            )
        )

    grouped_responses = response_route.deliver(
        _probe_shards(chunks, response_route, model.shards, scorer)
    )
    return grouped_responses.cogroup(chunks.groupBy("shard")).applyInArrow(
        score_chunks, output_schema
    )


def score(
    documents: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 192 * 2**20
) -> DataFrame:
    """Score each row of `documents`, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the text's log10 probability under the interpolated model, with all counts read from the filters.
    `base_score` is a unigram baseline computed from exact token counts, and `n_known` counts in-vocabulary tokens.

    A null or empty text counts as a single end-of-text token, and texts are never truncated. Duplicate rows and null
    IDs are scored like any other row. There is no ranking, so no tie-breaking is needed. A model trained on an empty
    corpus assigns probability 1 to every token.
    """
    scorer = Scorer(
        model.settings,
        model.n_shards,
        model.n_tokens + ADDITIVE_SMOOTHING * (model.n_distinct + 1),
    )
    strategy = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return strategy(select_texts(documents), model, scorer)
