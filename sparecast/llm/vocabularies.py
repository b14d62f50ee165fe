"""Published tokenizer vocabularies, and a cache that encodes each distinct word once."""

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Pre-tokenization pattern that the byte-level vocabularies were trained with. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS = pa.list_(pa.int32())
MAX_CACHE_BYTES = 16 * 2**20


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenCache:
    """Cache of the tokens that `encode` returns for each string, cleared once it exceeds `limit` bytes."""

    def __init__(
        self,
        encode: Callable[[Sequence[str]], pa.ListArray],
        limit: int = MAX_CACHE_BYTES,
    ):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.strings, self.tokens = pa.array([], pa.large_string()), pa.array(
            [], TOKEN_IDS
        )

    def __call__(self, distinct_strings: pa.LargeStringArray) -> pa.ListArray:
        """Return the tokens for each of `distinct_strings`, encoding only the cache misses."""
        if self.strings.nbytes + self.tokens.nbytes > self.limit:
            self._forget()
        indices = (
            pc.index_in(distinct_strings, self.strings).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        if is_miss.any():
            misses = distinct_strings.filter(is_miss)
            indices[is_miss] = range(len(self.strings), len(self.strings) + len(misses))
            self.strings = pa.concat_arrays([self.strings, misses])
            self.tokens = pa.concat_arrays(
                [
                    self.tokens,
                    self.encode(misses.to_numpy(zero_copy_only=False).tolist()),
                ]
            )
        return self.tokens.take(indices)
