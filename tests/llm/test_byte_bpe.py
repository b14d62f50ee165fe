"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparecast.llm import byte_bpe
from sparecast.llm.vocabularies import (
    MULTILINGUAL_RANKS_FILE,
    SPLIT_PATTERN,
    TokenCache,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
)

EDGE_CASE_CHARS = (
    " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200bàaaes't1٣.=漢𝔘\x00"
)
UNICODE_CHARS = st.characters(codec="utf-8", max_codepoint=0x2FFF)
TEXTS = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=40) | st.text(UNICODE_CHARS), min_size=1
)


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE))


@pytest.fixture(scope="module")
def encoding():
    ranks = read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE))
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_cached_segment_encoding_matches_tiktoken(codec, encoding, texts):
    cache = TokenCache(codec.encode_segments, limit=300)
    for batch in (texts, texts[::-1]):
        assert codec.encode(pa.array(batch), cache).to_pylist() == [
            encoding.encode_ordinary(text) for text in batch
        ]


def test_round_trip_preserves_all_rows(spark, codec, encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  =====  12345",
        generate_text(1, 300_000),
        "a" * 20_000 + " " * 5000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, rows), codec), codec
    )
    texts = ((doc_id, text or "") for doc_id, text in rows)
    expected = [
        (doc_id, encoding.encode_ordinary(text), text.encode(), text)
        for doc_id, text in texts
    ]
    assert sort_rows(decoded_df.collect()) == sort_rows(expected)
    round_trip_df = byte_bpe.round_trip(create_documents_df(spark, rows), codec)
    assert sort_rows(round_trip_df.collect()) == sort_rows(row[:3] for row in expected)


def test_offsets_match_hf_tokenizers_and_cover_split_characters(spark, codec):
    texts = ["plain words", None, "é 𝔘𝔘  ᚠ漢字\n\nx"]
    encoded = (
        byte_bpe.encode(
            create_documents_df(spark, enumerate(texts), 1), codec, offsets=True
        )
        .orderBy("doc_id")
        .collect()
    )
    tokenizer = Tokenizer.from_str(codec.definition)
    assert [row.offsets for row in encoded] == [
        tokenizer.encode(text or "").offsets for text in texts
    ]
    assert encoded[2].offsets.count((3, 4)) > 1


def test_partial_characters_and_unknown_ids_decode_to_replacement_character(
    spark, codec, encoding
):
    token_ids = encoding.encode_ordinary("a𝔘")
    token_lists = [token_ids, token_ids[:-1], [-1, None, 10**6], None]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_lists)), "n int, token_ids array<int>"
    )
    decoded = byte_bpe.decode(tokens_df, codec).orderBy("n").collect()
    assert [row.decoded_text for row in decoded] == ["a𝔘", "a\ufffd", "\ufffd" * 3, ""]
    assert "a𝔘".encode().startswith(decoded[1].decoded_bytes)


def test_empty_input_returns_no_rows(spark, codec):
    assert byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, []), codec), codec
    ).isEmpty()
