"""End-to-end corpus pipeline tests. All documents, including the email address and insults, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sparecast.llm import byte_bpe
from sparecast.llm.queries import read_table
from sparecast.llm.vocabularies import MULTILINGUAL_RANKS_FILE, resolve_vocabulary_path
from sparecast.session import materialize
from tests.comparison import assert_rows_match
from tests.llm.made_up import (
    generate_unique_words,
    generate_text,
    with_clashing_columns,
)

LAYOUTS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_data_dir(directory, **tables):
    for name, schema in LAYOUTS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), directory / f"{name}.parquet"
        )
    return str(directory)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = generate_unique_words(0, 12)
    clean_docs = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)} | {
        None: generate_text(900, 100),
        99: generate_text(99, 30_000),
    }
    low_quality_docs = {
        doc_id: generate_text(doc_id, 100).replace(" ", "### ")
        for doc_id in range(100, 121)
    }
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 100)} you nitwit" for doc_id in range(200, 221)
    }
    edge_case_docs = {
        300: f"{clean_docs[0]} again",
        301: f"{generate_text(301, 100)} {benchmark_text}",
        302: benchmark_text,
        303: None,
        304: "",
    }
    edge_case_docs |= {
        doc_id: f"Quillon {generate_text(doc_id, 100, 40)} jo@example.org"
        for doc_id in (305, 306)
    }
    rows = [
        *(clean_docs | low_quality_docs | toxic_docs | edge_case_docs).items(),
        (1, clean_docs[1]),
    ]
    labels_by_id_range = {
        range(50): (1, 0),
        range(100, 120): (0, 0),
        range(200, 220): (1, 1),
    }
    labels = [
        (doc_id, *flags)
        for doc_ids, flags in labels_by_id_range.items()
        for doc_id in doc_ids
    ]
    data_dir = write_data_dir(
        tmp_path,
        documents=rows,
        labels=[*labels, (55, None, None)],
        benchmark=[(1, benchmark_text)],
    )

    docs_df, ids_after_stage = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs_df = materialize(
            stage(spark, with_clashing_columns(docs_df), data_dir), "stage"
        )
        ids_after_stage.append(
            {row.doc_id for row in docs_df.select("doc_id").collect()} - set(clean_docs)
        )
    assert ids_after_stage == [
        {300, 301, 302, 305, 306},
        {301, 302, 305, 306},
        *[{301, 305, 306}] * 3,
    ]

    decoded = byte_bpe.decode(
        docs_df, byte_bpe.Codec(resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE))
    ).collect()
    expected = (
        clean_docs
        | {301: f"{generate_text(301, 100)} "}
        | {
            doc_id: f" {generate_text(doc_id, 100, 40)} [EMAIL]"
            for doc_id in (305, 306)
        }
    )
    assert {row.doc_id: row.decoded_text for row in decoded} == expected
    assert [row.lossless for row in decoded] == [True] * len(expected)


LONG = generate_text(7, 100_000)
ITEM = generate_unique_words(0, 12)
BLANK_ROWS = [(1, None, None, None, None), (2, "", "en", "web", 0)]
REPEATED_ROW = (3, generate_text(3, 50), "en", None, -1)
NAMELESS_ROW = (None, generate_text(4, 50), None, "web", None)


def make_long_row(text, n_chars=None):
    return 5, text, "en", "books", n_chars or len(text)


LONG_ROW = make_long_row(f"{LONG} {ITEM} 𝔘 jo@example.org", n_chars=1)
EDGE_CASE_ROWS = [*BLANK_ROWS, REPEATED_ROW, REPEATED_ROW, NAMELESS_ROW, LONG_ROW]


def run_stage(spark, directory, stage, rows):
    training_rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(20)]
    labels = [(doc_id, 1, 0) for doc_id in range(20)]
    data_dir = write_data_dir(
        directory, documents=training_rows, labels=labels, benchmark=[(1, ITEM)]
    )
    docs_df = spark.createDataFrame(
        rows, read_table(spark, data_dir, "documents").schema
    )
    return stage(spark, with_clashing_columns(docs_df), data_dir)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.select_by_quality, EDGE_CASE_ROWS[2:]),
        (corpus_pipeline.drop_near_duplicates, [*BLANK_ROWS, *EDGE_CASE_ROWS[3:]]),
        (
            corpus_pipeline.cut_benchmark_passages,
            [*EDGE_CASE_ROWS[:-1], make_long_row(f"{LONG}  𝔘 jo@example.org")],
        ),
        (
            corpus_pipeline.mask_personal_data,
            [*EDGE_CASE_ROWS[:-1], make_long_row(f"{LONG} {ITEM} 𝔘 [EMAIL]")],
        ),
    ],
)
def test_single_stage_handles_blank_duplicate_and_long_rows(
    spark, tmp_path, stage, expected
):
    assert_rows_match(run_stage(spark, tmp_path, stage, EDGE_CASE_ROWS), expected)


def test_encoding_stage_preserves_blank_duplicate_and_long_rows(spark, tmp_path):
    encoded_df = run_stage(
        spark, tmp_path, corpus_pipeline.encode_tokens, EDGE_CASE_ROWS
    )
    actual_df = encoded_df.selectExpr(
        "doc_id", "lang", "source", "n_tokens > 0", "lossless"
    )
    assert_rows_match(
        actual_df,
        [
            (doc_id, lang, source, bool(text), True)
            for doc_id, text, lang, source, _ in EDGE_CASE_ROWS
        ],
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).isEmpty()
