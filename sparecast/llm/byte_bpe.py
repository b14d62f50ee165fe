"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches.

The library works on characters, so every byte is mapped to one printable character. Natural text is dominated by a few
frequent words, so texts are split at boundaries that no token can cross, and each distinct segment is encoded once.
"""

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from sparecast.llm import arrays
from sparecast.llm.corpus import SPANS_TYPE, annotate, select_texts
from sparecast.llm.vocabularies import SPLIT_PATTERN, TokenCache, read_ranks

# Code points of non-ASCII whitespace.
NON_ASCII_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

SEGMENTS_PER_CALL = 1024
BYTES_PER_CHUNK = 2**20
TOKENS_PER_CHUNK = 2**18


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if it is visible in Latin-1, otherwise the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def tokenizer_from_ranks(path: Path | str) -> Tokenizer:
    """Build a tokenizer from a rank file. Adjacent tokens merge if their concatenation is a token, lowest rank first."""
    byte_to_char = bytes_to_unicode()
    ranks = {
        token.decode("latin-1").translate(byte_to_char): rank
        for token, rank in read_ranks(path).items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def find_segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where ASCII whitespace follows non-whitespace. The split pattern never matches or looks across them."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    preceding_bytes = sum(
        data.take(after_non_ascii - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    encoded_spaces = [int.from_bytes(chr(space).encode()) for space in NON_ASCII_SPACES]
    is_boundary[
        after_non_ascii[
            np.isin(preceding_bytes, encoded_spaces)
            | np.isin(preceding_bytes & 0xFFFF, encoded_spaces)
        ]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Codec:
    """Encodes and decodes columns using a rank file. The tokenizer is serialised as JSON and rebuilt in each task."""

    def __init__(self, rank_file: Path | str):
        tokenizer = tokenizer_from_ranks(rank_file)
        self.definition = tokenizer.to_str()
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        tokens = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in tokenizer.get_vocab().items()
        }
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        self.token_bytes = pa.array(
            [tokens.get(rank, unknown_token) for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode_segments(self, segments: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each segment."""
        ids = []
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = segments[start : start + SEGMENTS_PER_CALL]
            ids += self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(ids, np.int32)
        byte_offsets = arrays.offsets_from_lengths(
            [len(segment.encode()) for segment in segments]
        )
        return arrays.to_list_array(
            ids,
            np.searchsorted(
                arrays.offsets_from_lengths(self.token_lengths[ids]), byte_offsets
            ),
        )

    def encode(self, texts: pa.Array, cache: TokenCache) -> pa.ListArray:
        """Return the token IDs of each text, using a `cache` that wraps `encode_segments`."""
        data, text_offsets = arrays.flatten_bytes(texts)
        segment_offsets = find_segment_offsets(data, text_offsets)
        segments = (
            arrays.to_binary_array(data, segment_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, list_offsets = arrays.flatten_lists(
            cache(segments.dictionary).take(segments.indices)
        )
        return arrays.to_list_array(
            ids, list_offsets[np.searchsorted(segment_offsets, text_offsets)]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of token IDs to bytes."""
        ids, list_offsets = arrays.flatten_lists(token_ids)
        unknown_id = len(self.token_bytes) - 1
        ids = ids.fill_null(unknown_id).to_numpy()
        data, token_offsets = arrays.flatten_bytes(
            self.token_bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        return arrays.to_binary_array(data, token_offsets[list_offsets])

    def offsets(self, texts: pa.Array, token_ids: pa.ListArray) -> pa.ListArray:
        """Return each token's code point span. A character split across tokens is included in all of their spans."""
        data, text_offsets = arrays.flatten_bytes(texts)
        ids, list_offsets = arrays.flatten_lists(token_ids)
        char_offsets = arrays.offsets_from_lengths(arrays.is_code_point_start(data))
        token_offsets = arrays.offsets_from_lengths(self.token_lengths[ids.to_numpy()])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
        return arrays.to_span_lists(
            char_offsets[token_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[token_offsets[1:]] - text_starts,
            list_offsets,
        )


def encode(
    documents: DataFrame, codec: Codec, offsets: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenise `documents` without a shuffle, returning `doc_id`, the `carry` columns and `token_ids` for each row.

    If `offsets` is set, a column of that name holds each token's code point span. No special tokens are added. Null
    and empty texts have no tokens, long texts are never truncated, and duplicate rows are preserved. When two merges
    have the same rank, the leftmost is applied first.
    """
    cache = TokenCache(codec.encode_segments)

    def encode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        token_ids = codec.encode(chunk["text"], cache)
        return (
            [token_ids, codec.offsets(chunk["text"], token_ids)]
            if offsets
            else [token_ids]
        )

    added_ddl = "token_ids array<int>" + (f", offsets {SPANS_TYPE}" if offsets else "")
    return annotate(
        select_texts(documents, carry),
        encode_chunk,
        added_ddl,
        drops=["text"],
        limit=BYTES_PER_CHUNK,
    )


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode the `token_ids` column, adding `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. Incomplete
    characters, unknown IDs and null IDs become U+FFFD in the text. A null list is treated as empty.
    """

    def decode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        return [codec.decode(chunk["token_ids"])]

    decoded_df = annotate(
        encoded_df,
        decode_chunk,
        "decoded_bytes binary",
        limit=TOKENS_PER_CHUNK,
        by="token_ids",
    )
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def round_trip(
    documents: DataFrame, codec: Codec, offsets: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the output of `encode` plus the `decoded_bytes` of `decode`, using one Python worker per task, not two."""
    cache = TokenCache(codec.encode_segments)

    def round_trip_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        token_ids = codec.encode(chunk["text"], cache)
        return [
            token_ids,
            codec.decode(token_ids),
            *([codec.offsets(chunk["text"], token_ids)] if offsets else []),
        ]

    added_ddl = "token_ids array<int>, decoded_bytes binary" + (
        f", offsets {SPANS_TYPE}" if offsets else ""
    )
    return annotate(
        select_texts(documents, carry),
        round_trip_chunk,
        added_ddl,
        drops=["text"],
        limit=BYTES_PER_CHUNK,
    )
