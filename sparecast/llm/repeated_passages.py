"""Passage deduplication against earlier documents, using matching statistics over suffix automata.

Streaming every document through every shard's automaton would take quadratic time. Instead, documents are split into
fixed-size sections, and window fingerprints select the candidate sections to compare. Earlier sections form the
reference shards, and each later section is streamed in full through its candidate automata. Fingerprints carry no
word offsets, so the automata determine the match boundaries from the actual words.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sparecast.llm import arrays, suffix_automaton
from sparecast.llm.corpus import (
    CHUNK_BYTES,
    SPANS_TYPE,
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
from sparecast.llm.words import TokenizedTexts
from sparecast.operators.joins import is_small, materialize_lookup
from sparecast.session import materialize, get_task_count

# An occurrence of a window that starts in the given `section` of a document.
OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8"), ("section", "i4")])

# A section sharing a fingerprint with a `chapter` of document `source`. If `source` equals `doc_id`, it is a reference.
CANDIDATE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("section", "i4"), ("source", "i8"), ("chapter", "i4")]
)

# A section is matched against at most one automaton per window, which keeps the work linear in the text size.
WINDOWS_PER_SECTION = 64

# Long source documents are split across reference shards by chapter.
SECTIONS_PER_CHAPTER = 128

CANDIDATES_SCHEMA = "doc_id long, leads array<struct<origin: long, is_reference: boolean, start: int, end: int>>"
PASSAGES_SCHEMA = "doc_id long, version long, origin long, is_reference boolean, start int, text string"
MATCHES_SCHEMA = "doc_id long, version long, start int, end int"


def _split_by_recurrence(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split occurrences into those with unique keys and the rest, sorting the latter by key, document and section."""
    order = np.argsort(sightings["key"])
    key_counts = np.diff(arrays.find_run_offsets(sightings["key"][order]))
    is_recurring = np.empty(len(sightings), bool)
    is_recurring[order] = np.repeat(key_counts > 1, key_counts)
    recurring = sightings.compress(is_recurring)
    recurring_order = np.lexsort(
        (recurring["section"], recurring["doc_id"], recurring["key"])
    )
    return sightings.compress(~is_recurring), recurring.take(recurring_order)


def _deduplicate_occurrences(sightings: np.ndarray) -> np.ndarray:
    """Deduplicate occurrences, keeping only those of the earliest document under each original key.

    Any earlier document is a valid source, so later documents are grouped with the earliest under a key salted with
    its ID. This runs per chunk and again at each relay stage, which avoids skew even if a passage is in every document.
    """
    unique, recurring = _split_by_recurrence(sightings)
    recurring = recurring.take(
        arrays.find_run_offsets(*(recurring[name] for name in OCCURRENCE_DTYPE.names))[
            :-1
        ]
    )
    run_offsets = arrays.find_run_offsets(recurring["key"])
    earliest_ids = np.repeat(
        recurring["doc_id"][run_offsets[:-1]], np.diff(run_offsets)
    )
    is_later = recurring["doc_id"] > earliest_ids
    is_salted = is_later.copy()
    is_salted[run_offsets[:-1]] = is_later[run_offsets[1:] - 1]
    salted = recurring.compress(is_salted)
    salted["key"] = arrays.mix64(
        salted["key"] + earliest_ids[is_salted].astype(np.uint64)
    )
    return np.concatenate([unique, recurring.compress(~is_later), salted])


def _extract_occurrences(chunk: pa.RecordBatch, min_words: int) -> np.ndarray:
    words = TokenizedTexts(chunk["text"])
    window_starts, keys = words.windows(min_words)
    rows = words.rows[window_starts]
    sections = (window_starts - words.bounds[rows]) // WINDOWS_PER_SECTION
    return _deduplicate_occurrences(
        make_records(
            OCCURRENCE_DTYPE,
            key=keys,
            doc_id=chunk["doc_id"].to_numpy()[rows],
            section=sections,
        )
    )


def _generate_candidates(sightings: np.ndarray) -> np.ndarray:
    """Pair later occurrences with the earliest document sharing their key, and emit its first occurrence as a reference."""
    _, recurring = _split_by_recurrence(sightings)
    run_offsets = arrays.find_run_offsets(recurring["key"])
    sources = recurring.take(np.repeat(run_offsets[:-1], np.diff(run_offsets)))
    is_candidate = recurring["doc_id"] > sources["doc_id"]
    is_candidate[run_offsets[:-1]] = is_candidate[run_offsets[1:] - 1]
    section_fields = {"doc_id": recurring["doc_id"], "section": recurring["section"]}
    candidates = make_records(
        CANDIDATE_DTYPE,
        **section_fields,
        source=sources["doc_id"],
        chapter=sources["section"] // SECTIONS_PER_CHAPTER,
    )
    return candidates.compress(is_candidate)


def _group_candidates_by_document(
    candidates: np.ndarray, min_words: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Build the `CANDIDATES_SCHEMA` columns, merging adjacent sections with the same origin into word ranges."""
    candidates = candidates.take(
        np.lexsort((candidates["chapter"], candidates["source"], candidates["doc_id"]))
    )
    run_offsets = arrays.find_run_offsets(
        candidates["doc_id"], candidates["source"], candidates["chapter"]
    )
    starts = candidates["section"] * WINDOWS_PER_SECTION
    run_indices, starts, ends = arrays.merge_ranges_by_group(
        arrays.parent_indices_from_offsets(run_offsets),
        starts,
        starts + WINDOWS_PER_SECTION + min_words - 1,
    )
    merged = candidates.take(run_offsets[run_indices])
    origins = (
        arrays.mix64(merged["source"]) + merged["chapter"].astype(np.uint64)
    ).astype(np.int64)
    fields = [origins, merged["source"] == merged["doc_id"], starts, ends]
    ranges = pa.StructArray.from_arrays(
        fields, ["origin", "is_reference", "start", "end"]
    )
    doc_offsets = arrays.find_run_offsets(merged["doc_id"])
    return merged["doc_id"][doc_offsets[:-1]], arrays.to_list_array(ranges, doc_offsets)


def _find_candidates(texts: DataFrame, min_words: int, shard_bytes: int) -> DataFrame:
    n_shards = compute_shard_count(texts, shard_bytes)
    key_route = Route(
        OCCURRENCE_DTYPE,
        n_shards,
        lambda sightings: assign_shards(sightings["key"], n_shards),
        combine=_deduplicate_occurrences,
    )
    document_route = Route(
        CANDIDATE_DTYPE,
        n_shards,
        lambda candidates: assign_shards(arrays.mix64(candidates["doc_id"]), n_shards),
    )
    build_batch = make_batch_builder(CANDIDATES_SCHEMA)

    def generate_shard_candidates(packed_records: pa.Table) -> pa.Table:
        return document_route.pack(
            _generate_candidates(key_route.unpack(packed_records))
        )

    def group_shard_candidates(packed_records: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(
                *_group_candidates_by_document(
                    document_route.unpack(packed_records), min_words
                )
            )
        )

    # Salting depends on chunk boundaries, so sort to ensure that a retried task produces the same chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    candidates = key_route.send(
        sorted_texts, lambda chunk: _extract_occurrences(chunk, min_words)
    ).applyInArrow(generate_shard_candidates, PACKED_RECORDS_SCHEMA)
    return document_route.deliver(candidates).applyInArrow(
        group_shard_candidates, CANDIDATES_SCHEMA
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    build_batch = make_batch_builder(PASSAGES_SCHEMA)

    def slice_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"])
            ranges = chunk["leads"].flatten()
            rows, starts, ends = arrays.flatten_spans(chunk["leads"])
            # Clip the ranges: the last section may be short, or a candidate may come from a longer text with the same ID.
            ends = np.minimum(ends, words.counts[rows])
            in_bounds = starts < ends
            ranges = ranges.filter(in_bounds)
            rows = rows[in_bounds]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            key_cols = chunk["doc_id"].take(rows), chunk["version"].take(rows)
            candidate_cols = ranges.field("origin"), ranges.field("is_reference")
            yield build_batch(
                *key_cols, *candidate_cols, starts, words.passages(rows, starts, ends)
            )

    return texts.join(materialize_lookup(candidates, "leads"), "doc_id").mapInArrow(
        slice_passages, PASSAGES_SCHEMA
    )


def _build_automata(references: DataFrame) -> DataFrame:
    def build_shard_automaton(passages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": passages["shard"][:1],
                "automaton": [suffix_automaton.build(passages)],
            }
        )

    distinct_references = references.select("shard", "doc_id", "text").distinct()
    shards = distinct_references.repartition(
        get_task_count(references.sparkSession), "shard"
    ).groupBy("shard")
    return materialize(
        shards.applyInArrow(build_shard_automaton, "shard long, automaton binary"),
        "automata",
    )


def _matches(passages: DataFrame, min_words: int, reference_bytes: int) -> DataFrame:
    """Find the maximal spans of at least `min_words` words that candidate passages share with earlier documents.

    The candidates for each automaton are split into parts of bounded size. Automata are broadcast if their measured
    size allows; otherwise each is shuffled to the parts that need it.
    """
    build_batch = make_batch_builder(MATCHES_SCHEMA)

    def match_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, automaton_bytes in (
            row
            for batch in batches
            for row in zip(batch["passages"], batch["automaton"])
        ):
            doc_ids, versions, offsets, texts = part.values.flatten()
            words = TokenizedTexts(texts)
            lengths = suffix_automaton.SuffixAutomaton(
                automaton_bytes.as_py()
            ).matching_statistics(words, doc_ids.to_pylist())
            last_indices = np.flatnonzero(lengths >= min_words)
            ends = (
                last_indices
                + 1
                + (offsets.to_numpy() - words.bounds[:-1])[words.rows[last_indices]]
            )
            rows, starts, ends = arrays.merge_ranges_by_group(
                words.rows[last_indices], ends - lengths[last_indices], ends
            )
            yield build_batch(doc_ids.take(rows), versions.take(rows), starts, ends)

    n_shards = compute_shard_count(passages.filter("is_reference"), reference_bytes)
    passages = passages.withColumn("shard", pmod("origin", lit(n_shards)))
    candidates = passages.filter(~col("is_reference"))
    part_counts = candidates.groupBy("shard").agg(
        ceil(F.sum(octet_length("text")) / CHUNK_BYTES).alias("n_parts")
    )
    part_counts = materialize_lookup(part_counts, "demand")
    parts = candidates.join(part_counts, "shard").withColumn(
        "part", pmod(xxhash64("doc_id", "start"), "n_parts")
    )
    parts = parts.repartition(
        get_task_count(passages.sparkSession), "shard", "part"
    ).groupBy("shard", "part")
    parts = parts.agg(
        collect_set(struct("doc_id", "version", "start", "text")).alias("passages")
    )
    automata = _build_automata(passages.filter("is_reference")).join(
        part_counts, "shard"
    )
    part_ids = explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
    automata = automata.select("shard", part_ids, "automaton")
    # Parts cannot be skewed, so avoid the second shuffle that `broadcast_if_small` would add for large automata.
    automata = automata.hint("broadcast" if is_small(automata) else "merge")
    return parts.join(automata, ["shard", "part"]).mapInArrow(
        match_passages, MATCHES_SCHEMA
    )


def _remove_matched_spans(chunk: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(chunk["text"])
    rows, starts, ends = merged = arrays.merge_ranges_by_group(
        *arrays.flatten_spans(chunk["_matches"])
    )
    n_removed = arrays.list_sums(
        ends - starts, arrays.offsets_from_parent_indices(rows, len(chunk))
    )
    return (
        words.counts,
        n_removed,
        words.character_spans(*merged),
        words.without(*merged),
    )


def remove_repeats(
    documents: DataFrame,
    min_words: int = 13,
    carry: Sequence[str] = (),
    shard_bytes: int = 4 * 2**20,
    reference_bytes: int = 2**19,
) -> DataFrame:
    """Remove sequences of at least `min_words` words that also occur in a document with a smaller ID.

    Words are split on ASCII whitespace and compared exactly, against the original input rather than the deduplicated
    text. Returns one row per input row: `doc_id`, the passthrough columns in `carry`, `n_words`, `n_removed`, the
    removed `spans` in code points, and the remaining `text`. A task compares fingerprints for `shard_bytes` of text at
    a time, and each automaton indexes about `reference_bytes`; neither affects the result. A 64-bit fingerprint
    collision can cause one window to be missed, but never causes a false removal.

    Null and empty texts have no words and are unchanged. Long texts are compared in full, in linear time. Duplicate
    passages within a document, or between rows with the same ID, are preserved. Rows with a null ID have no ordering,
    so they are neither modified nor used as a source.
    """
    texts = select_texts(documents, carry)
    # The version is a text hash that distinguishes rows with the same ID.
    versioned_texts = texts.select(
        "doc_id", xxhash64("text").alias("version"), "text"
    ).filter(col("doc_id").isNotNull())
    candidates = _find_candidates(
        versioned_texts.drop("version"), min_words, shard_bytes
    )
    matches = _matches(
        materialize(_extract_passages(versioned_texts, candidates), "passages"),
        min_words,
        reference_bytes,
    )
    matches = matches.groupBy("doc_id", "version").agg(
        collect_set(struct("start", "end"))
    )
    matches = materialize_lookup(
        matches.toDF("doc_id", "_version", "_matches"), "matches"
    )
    texts_with_matches = texts.withColumn("_version", xxhash64("text")).join(
        matches, ["doc_id", "_version"], "left"
    )
    output_schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, text string"
    return annotate(
        texts_with_matches,
        _remove_matched_spans,
        output_schema,
        drops=["_version", "_matches"],
    )
