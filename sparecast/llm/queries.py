"""Predefined report queries that run the corpus operators on the tables in a data directory.

Texts, token lists and spans are reported as digests, so the results of two runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sort_array,
    transform,
    trim,
    xxhash64,
)

from sparecast.llm import (
    byte_bpe,
    decontamination,
    fertility,
    language_model,
    licences,
    near_duplicates,
    personal_data,
    prefix_trie,
    quality,
    repeated_passages,
    spelling,
    toxicity,
)
from sparecast.llm.corpus import make_batch_builder
from sparecast.llm.minhash import SimilaritySettings
from sparecast.llm.vocabularies import MULTILINGUAL_RANKS_FILE, resolve_vocabulary_path

# Independent DuckDB SQL implementations of some of the queries, used as references in the tests.
SQL_FOLDER = Path(__file__).parent / "sql"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def _compute_member_digests(
    members: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Group by the integer `keys` and compute the `_list_digest` of each group's sorted `member` IDs as `output_col`.

    Supports groups of any size: IDs are first concatenated into segments by ID range, then hashed incrementally.
    """
    segment = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    ).alias("piece")
    segments = members.groupBy(*keys, shiftright("member", 14).alias("range")).agg(
        segment
    )
    schema = "".join(f"{key} long, " for key in keys) + f"{output_col} string"
    build_batch = make_batch_builder(schema)

    def iter_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(group)[-1].encode())
            for row in group:
                digest.update(f",{row[-1]}".encode())
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_digests(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while batch_rows := list(islice(results, 10_000)):
            yield build_batch(*zip(*batch_rows))

    return (
        segments.repartition(*keys)
        .sortWithinPartitions(*keys, "range")
        .drop("range")
        .mapInArrow(hash_partition, schema)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus, with a holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = language_model.train(documents.filter(~held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matching benchmark items for each document."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.decontaminate(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, token metrics, and whether it passes the quality rules."""
    results = fertility.apply_rules(
        read_table(spark, data_dir, "documents"), fertility.load_standard_vocabularies()
    )
    leading_cols = ["doc_id", *fertility.COUNT_COLUMNS, "base_failed", "kept"]
    results = results.withColumn("reasons", array_join("reasons", ","))
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest ID in each document's connected component, linking texts that share 80% of their 4-word shingles."""
    return near_duplicates.group_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=4)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of the PII and of the terms that reveal it."""

    def format_spans(kind: str) -> Column:
        findings = F.filter("findings", lambda finding: finding.kind == kind)
        return transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )

    pattern_spans = concat(*map(format_spans, personal_data.PII_KINDS))
    return personal_data.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_KINDS
        ),
        _list_digest(pattern_spans).alias("base_sha256"),
        concat_ws(",", pattern_spans, format_spans(personal_data.TERM_KIND)).alias(
            "spans"
        ),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return each document's removed word count and a digest of the rest."""
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    cleaned = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is kept as likely to be both high quality and non-toxic."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_model(
        documents, quality.ratings_from_labels(labels), quality.LABEL_GRADES
    )
    return quality.grade_documents(documents, model).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's multilingual byte-level BPE token count and digests of the token IDs, bytes and offsets."""
    codec = byte_bpe.Codec(resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE))
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), codec, offsets=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids")).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        xxhash64("offsets").alias("offsets_hash"),
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest of each document's canonical form and the licences matching its full text or a passage."""
    matches = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return matches.withColumn("licence_ids", array_join("licence_ids", ","))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score under a model trained on two thirds of the labels, with a holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = toxicity.score(
        documents, toxicity.fit_model(documents, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant spelling, if any, and the root of each word with at least six letters and five occurrences."""
    return spelling.group_variants(
        spelling.extract_words(read_table(spark, data_dir, "documents"), min_length=6)
    )


def trie_report(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the IDs of the conversations that end at it."""
    node_keys = ["conv_id", "depth"]
    nodes = (
        trie.nodes()
        .drop("n_ends")
        .join(
            _compute_member_digests(trie.ends(), node_keys, "ends_sha256"),
            node_keys,
            "left",
        )
    )
    return nodes.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix: the conversations sharing it, its branching and the words saved by sharing."""
    return trie_report(
        prefix_trie.build_trie(read_table(spark, data_dir, "conversations"))
    )
