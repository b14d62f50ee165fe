"""An FM-index (Ferragina and Manzini 2000) over the word IDs of one shard, with vectorised multi-phrase search."""

import numpy as np

from sparecast.llm import arrays

SAMPLE_STEP = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = starts = starts[key_order]
        run_offsets = arrays.find_run_offsets(keys[key_order])
        run_lengths = np.diff(run_offsets)
        ranks[starts] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length = 2 * prefix_length
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.cells = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self.ones_before_cell = arrays.offsets_from_lengths(
            np.bitwise_count(self.cells)
        )
        self.n_zeros = len(bits) - self.ones_before_cell[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.cells[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before_cell[positions >> 6] + np.bitwise_count(
            self.cells[positions >> 6] & lower_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions into the zeros or the ones, as selected by `bits`, after a stable partition with zeros first."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per tree level (the wavelet matrix layout).

    Partitioning by the least significant bit first is a radix sort, so the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length())):
            is_one = symbols & (1 << bit) != 0
            self.levels.append(BitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the number of smaller symbols in the sequence plus each symbol's rank at its position."""
        for bit, level in enumerate(self.levels):
            positions = level.descend(positions, symbols >> bit & 1)
        return positions

    def own_sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping (`sorted_place`) of the symbols stored at `positions`."""
        for level in self.levels:
            positions = level.descend(positions, level[positions])
        return positions


class FmIndex:
    """Finds phrases in a sequence of positive symbols, storing its Burrows-Wheeler transform instead of the sequence."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_starts = suffix_array(symbols)
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffix_starts - 1])
        is_sampled = suffix_starts % sample_step == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_starts[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range that matches each phrase `symbols[start:end]`, using backward search.

        A negative value represents a symbol that is absent from the indexed sequence.
        """
        ranges = np.tile([[0], [self.size]], len(starts))
        active = np.arange(len(starts))
        offset_from_end = 1
        while len(active):
            symbol = symbols[ends[active] - offset_from_end]
            ranges[:, active] = np.where(
                symbol < 0, 0, self.transform.sorted_place(symbol, ranges[:, active])
            )
            active = active[
                (ranges[0, active] < ranges[1, active])
                & (ends[active] - offset_from_end > starts[active])
            ]
            offset_from_end += 1
        return ranges

    def locate(self, suffix_indices: np.ndarray) -> np.ndarray:
        """Convert suffix array indices to sequence positions by following the LF mapping back to a sampled position."""
        positions = np.empty(len(suffix_indices), np.int64)
        active, steps = np.arange(len(suffix_indices)), 0
        while len(active):
            is_sampled = self.sampled[suffix_indices]
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(suffix_indices[is_sampled])] + steps
            )
            active = active[~is_sampled]
            suffix_indices = self.transform.own_sorted_place(
                suffix_indices[~is_sampled]
            )
            steps += 1
        return positions
