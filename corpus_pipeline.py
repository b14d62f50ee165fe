"""Convert raw documents to token IDs: quality filtering, near-deduplication, decontamination, PII masking, encoding.

    python corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. All stages except the last return the `documents` schema; extra input columns are dropped regardless
of their names. `lang`, `source` and `n_chars` are nullable, texts are never truncated, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, nvl, sha2, size, when

from sparecast.llm import (
    byte_bpe,
    decontamination,
    near_duplicates,
    personal_data,
    quality,
)
from sparecast.llm.queries import read_table
from sparecast.llm.vocabularies import MULTILINGUAL_RANKS_FILE, resolve_vocabulary_path
from sparecast.session import build_session, materialize, scratch_scope

ATTRIBUTES = ("lang", "source", "n_chars")


def _to_documents(df: DataFrame, edits_col: str) -> DataFrame:
    """Select the `documents` columns, recomputing `n_chars` where the `edits_col` array is non-empty."""
    n_chars = when(size(edits_col) > 0, length("text")).otherwise(col("n_chars"))
    return df.withColumn("n_chars", n_chars).select("doc_id", "text", *ATTRIBUTES)


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a probability of at least 0.5 of being both well written and non-toxic.

    The model is trained on the labelled documents in `sf_dir`. Null and empty texts are dropped. Duplicate rows are
    either all kept or all dropped.
    """
    ratings = quality.ratings_from_labels(read_table(spark, sf_dir, "labels"))
    model = quality.fit_model(
        read_table(spark, sf_dir, "documents"), ratings, quality.LABEL_GRADES
    )
    return (
        quality.grade_documents(docs, model, carry=ATTRIBUTES)
        .filter("kept")
        .select("doc_id", "text", *ATTRIBUTES)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest ID in each group.

    Rows with the same ID are reduced to one. Texts without words and rows with a null ID are all kept.
    """
    return near_duplicates.drop_duplicates(docs, carry=ATTRIBUTES)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop fully contaminated documents.

    Texts without words, duplicate rows and rows with a null ID are kept.
    """
    cleaned = decontamination.decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), carry=ATTRIBUTES
    )
    return _to_documents(cleaned.filter("n_hit = 0 OR n_hit < n_words"), "spans")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it. All rows are kept, including null texts and duplicates."""
    return _to_documents(personal_data.sanitise(docs, carry=ATTRIBUTES), "findings")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`, and flag whether the round trip is `lossless`.

    All rows are kept. A null text is encoded as an empty string, with no tokens.
    """
    codec = byte_bpe.Codec(resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE))
    docs = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        sha2(nvl("text", lit("")), 256).alias("text_sha256"),
    )
    return byte_bpe.round_trip(
        docs, codec, carry=("lang", "source", "text_sha256")
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded_bytes", 256) == col("text_sha256")).alias("lossless"),
    )


STAGES = [
    ("quality classifier", select_by_quality),
    ("near-dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage.__name__)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
