"""Word shingle sets, their b-bit MinHash signatures (Li and Koenig 2010), and pairwise similarity predicates."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from sparecast.llm import arrays
from sparecast.llm.words import TokenizedTexts, hash_windows

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts with a Jaccard similarity of at least `percent` over `shingle_words`-word shingles.

    A signature has `n_chunks` chunks of `chunk_size` symbols, each the lowest `bits` (8 or 16) of one MinHash value.
    By the pigeonhole principle, two signatures that differ in at most `max_distance` symbols have a chunk that differs
    in at most `chunk_errors`. With the defaults, the false negative rate is 3 in 10^7 at exactly 80% similarity, and
    about 1 in 10^11 at 85%. A lower `percent` requires a higher `chunk_errors` or a smaller `chunk_size`.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 16
    n_chunks: int = 25
    chunk_size: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (8, 16) or not 0 <= self.chunk_errors < self.chunk_size:
            raise ValueError(
                "symbols have 8 or 16 bits, and a chunk must be longer than its allowed errors"
            )

    @property
    def n_symbols(self) -> int:
        """The length of a signature."""
        return self.n_chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a pair of signatures is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        words = TokenizedTexts(texts, fold_case=True)
        hashes = hash_windows(words.hashes, self.shingle_words)
        shingle_size = self.shingle_words
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                sets.append(
                    arrays.count_values(hashes[start : end - shingle_size + 1])[0]
                )
            else:
                sets.append(hash_windows(words.hashes[start:end], max(end - start, 1)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. An empty set has an all-zero signature."""
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = arrays.offsets_from_lengths(sizes)[:-1][sizes > 0]
        # The shingle hashes are already well mixed, so multiplying by odd numbers is enough to permute them.
        multipliers = (
            arrays.mix64(np.arange(1, self.n_symbols + 1)).astype(np.uint32) | 1
        )
        min_hashes = np.zeros((len(sets), self.n_symbols), f"uint{self.bits}")
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(multipliers):
            min_hashes[sizes > 0, i] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return min_hashes

    def sketches(self, chunk: pa.RecordBatch) -> list[list]:
        """Return the shingle count, 128-bit shingle set digest and signature of each text."""
        sets = self.shingle_sets(chunk["text"])
        signatures = [signature.tobytes() for signature in self.signatures(sets)]
        return [
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            signatures,
        ]

    def _within_distance(self, signatures: np.ndarray) -> PairFilter:
        return (
            lambda left, right: (signatures[left] != signatures[right]).sum(axis=1)
            <= self.max_distance
        )

    def signature_test(self, signatures: pa.Array) -> PairFilter:
        """Return a predicate that checks whether pairs of signatures are within `max_distance`."""
        data, _ = arrays.flatten_bytes(signatures)
        return self._within_distance(
            data.view(f"uint{self.bits}").reshape(-1, self.n_symbols)
        )

    def text_test(self, texts: pa.Array) -> PairFilter:
        """Return a predicate that filters text pairs by `max_distance`, then verifies exact Jaccard similarity."""
        sets = self.shingle_sets(texts)
        is_candidate = self._within_distance(self.signatures(sets))

        def is_similar(set_a: np.ndarray, set_b: np.ndarray) -> bool:
            overlap = (
                np.count_nonzero(
                    set_a.take(set_a.searchsorted(set_b), mode="clip") == set_b
                )
                if len(set_a)
                else 0
            )
            return overlap > 0 and 100 * overlap >= self.percent * (
                len(set_a) + len(set_b) - overlap
            )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = is_candidate(left, right)
            is_match[is_match] = [
                is_similar(sets[i], sets[j])
                for i, j in zip(left[is_match], right[is_match])
            ]
            return is_match

        return verify_pairs
