"""Find word pairs at edit distance one in a vocabulary that fits in a single task.

Words of equal length are stored as rows of a code point matrix. A substitution decrements one letter count and
increments another, while a deletion only decrements one, so matching words have count vectors within an L1 distance
of two. A k-d tree finds the candidates within that distance, which are then verified by comparing letter order.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from sparecast.llm import arrays
from sparecast.llm.kd_tree import MAX_COUNT, KdTree, SearchRadius

# Consecutive code points, such as a to z, map to distinct dimensions. Collisions can only reduce distances.
N_DIMENSIONS = 32

LEAF_SIZE = 6
QUERY_BATCH_SIZE = 2048

# Search radius for words of the same length as the query (substitution) and one letter shorter (deletion).
SEARCH_RADIUS_BY_LENGTH_DIFF = {
    0: SearchRadius(lost=1, gained=1),
    1: SearchRadius(lost=1, gained=0),
}


def group_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and code point matrix for each distinct word length."""
    code_points, offsets = arrays.decode_code_points(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, code_points[offsets[indices, None] + np.arange(length)]


def count_letters(words: np.ndarray) -> np.ndarray:
    """Return each word's letter count vector, with counts capped at `MAX_COUNT`."""
    flat_indices = np.arange(len(words))[:, None] * N_DIMENSIONS + words % N_DIMENSIONS
    counts = np.bincount(
        flat_indices.ravel(), minlength=len(words) * N_DIMENSIONS
    ).reshape(-1, N_DIMENSIONS)
    return np.minimum(counts, MAX_COUNT).astype(np.int8)


def _deduplicate_count_vectors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count vectors and each word's index into them. Anagrams share a vector."""
    vectors, vector_ids = np.unique(
        count_letters(words).view(f"V{N_DIMENSIONS}").ravel(), return_inverse=True
    )
    return vectors.view(np.int8).reshape(-1, N_DIMENSIONS), vector_ids


def _hash_halves(words: np.ndarray, length: int) -> list[np.ndarray]:
    """Hash each word's prefix and suffix, which together cover `length` letters."""
    halves = words[:, : length // 2], words[:, ::-1][:, : length - length // 2]
    return [half @ arrays.mix64(np.arange(1, half.shape[1] + 1)) for half in halves]


def _common_prefix_length(words: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(
        words[:, : shorter.shape[1]] == shorter, axis=1
    ).sum(axis=1)


class WordIndex:
    """An index of equal-length words, backed by a k-d tree of their distinct letter count vectors.

    A single edit leaves either the first or the second half of a word unchanged. The anagrams at each tree point are
    therefore sorted by the hash of each half, and a query is only compared with those that match on one of them.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.length = words, words.shape[1]
        vectors, point_ids = _deduplicate_count_vectors(words)
        self.tree = KdTree.build(vectors, LEAF_SIZE)
        keys_by_half = [
            self._keys(point_ids, hashes) for hashes in _hash_halves(words, self.length)
        ]
        self.by_half = [(np.sort(keys), np.argsort(keys)) for keys in keys_by_half]

    @staticmethod
    def _keys(point_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return point_ids.astype(np.uint64) << 32 | hashes >> 32

    def one_edit_from(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and word indices of pairs one edit apart. Queries must be as long as the words or one longer."""
        radius = SEARCH_RADIUS_BY_LENGTH_DIFF[queries.shape[1] - self.length]
        half_hashes = _hash_halves(queries, self.length)
        vectors, vector_ids = _deduplicate_count_vectors(queries)
        order_by_vector = np.argsort(vector_ids)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = order_by_vector[start : start + QUERY_BATCH_SIZE]
            run_offsets = arrays.find_run_offsets(vector_ids[batch])
            run_ids, point_ids = self.tree.points_within(
                vectors[vector_ids[batch[run_offsets[:-1]]]], radius
            )
            starts = run_offsets[run_ids]
            ends = run_offsets[run_ids + 1]
            query_ids = batch[arrays.concat_ranges(starts, ends)]
            point_ids = np.repeat(point_ids, ends - starts)
            for half, (keys, word_ids) in enumerate(self.by_half):
                lookup_keys = self._keys(point_ids, half_hashes[half][query_ids])
                starts = np.searchsorted(keys, lookup_keys)
                ends = np.searchsorted(keys, lookup_keys, side="right")
                left = np.repeat(query_ids, ends - starts)
                right = word_ids[arrays.concat_ranges(starts, ends)]
                is_match = self._in_order(
                    queries[left], self.words[right], by_first_half=half == 0
                )
                yield left[is_match], right[is_match]

    def _in_order(
        self, queries: np.ndarray, words: np.ndarray, by_first_half: bool
    ) -> np.ndarray:
        """Return a mask of pairs exactly one edit apart. Pairs matching on both halves count only for the first."""
        prefix_len = _common_prefix_length(queries, words)
        suffix_len = _common_prefix_length(queries[:, ::-1], words[:, ::-1])
        is_one_edit = (
            prefix_len + suffix_len >= self.length
            if queries.shape[1] > self.length
            else prefix_len + suffix_len == self.length - 1
        )
        return is_one_edit & ((prefix_len >= self.length // 2) == by_first_half)
