"""Vectorised tokenization and hashing for batches of texts, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sparecast.llm import arrays

# Lookup tables marking which UTF-8 byte values are part of a word.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return arrays.mix64(
        np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
        + np.uint64(seed)
    )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` consecutive hashes."""
    n_windows = max(0, len(hashes) - size + 1)
    combined = np.full(n_windows, size, np.uint64)
    for offset in range(size):
        combined *= arrays.HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return arrays.mix64(combined)


class TokenizedTexts:
    """The words of `texts` as a flat sequence, where text i spans the word indices `[bounds[i], bounds[i + 1])`.

    A word is a maximal run of bytes marked in `word_mask`. Null texts have no words. With `fold_case`, ASCII
    letters are lowercased before words are compared.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_mask: bytes = NON_WHITESPACE_MASK,
        fold_case: bool = False,
    ):
        self.texts, self.fold_case = texts, fold_case
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_bounds = arrays.flatten_bytes(terminated_texts)
        is_word_byte = np.frombuffer(self.data.tobytes().translate(word_mask), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_bounds) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words_and_separators = arrays.to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        words = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).view(pa.large_string())
        return (pc.ascii_lower(words) if self.fold_case else words).dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeStringArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's 64-bit hash."""
        return hash_strings(self.vocabulary)[self.ids]

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return arrays.parent_indices_from_offsets(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of `size` words that lies within a single text."""
        hashes = hash_windows(self.hashes, size)
        start_indices = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[size - 1 :]
        )
        return start_indices, hashes[start_indices]

    def _byte_ranges(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.starts[self.bounds[rows] + starts],
            self.ends[self.bounds[rows] + ends - 1],
        )

    def passages(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the text of each word range. Word offsets are relative to the texts indexed by `rows`."""
        substrings = [
            self.data[start:end].tobytes()
            for start, end in zip(*self._byte_ranges(rows, starts, ends))
        ]
        return pa.array(substrings, pa.string())

    def character_spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to a list of code point spans per text."""
        continuation_offsets = np.flatnonzero(~arrays.is_code_point_start(self.data))
        byte_offsets = (self.text_bounds[rows], *self._byte_ranges(rows, starts, ends))
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in byte_offsets
        )
        return arrays.to_span_lists(
            starts - text_starts,
            ends - text_starts,
            arrays.offsets_from_parent_indices(rows, len(self.texts)),
        )

    def without(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with disjoint word ranges removed. Surrounding separators are kept so words don't merge."""
        starts, ends = self._byte_ranges(rows, starts, ends)
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[self.text_bounds[1:] - 1] = False
        keep_mask[arrays.concat_ranges(starts, ends)] = False
        n_removed_bytes = np.bincount(rows, ends - starts, len(self.texts)).astype(
            np.int64
        )
        remaining = arrays.to_binary_array(
            self.data[keep_mask],
            arrays.offsets_from_lengths(
                np.diff(self.text_bounds) - 1 - n_removed_bytes
            ),
        )
        return pc.if_else(
            self.texts.is_valid(), remaining.view(pa.large_string()), None
        )
