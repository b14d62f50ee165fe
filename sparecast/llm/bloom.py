"""A log-frequency Bloom filter (Talbot and Osborne 2007).

A key whose count is quantised to level q is inserted as the events (key, 1) to (key, q). A lookup probes successive
levels until an event is missing, so a level can be overestimated but never underestimated. All bits of an event are
stored in one 64-bit block, so a probe costs one memory access.
"""

import numpy as np

from sparecast.llm import arrays

BITS_SET_PER_EVENT = 5


class Quantiser:
    """Quantises counts on a log scale: zero maps to level 0, and each further factor of `base` adds one level."""

    def __init__(self, base: float):
        self.least_counts = np.unique(
            np.ceil(base ** np.arange(np.log(2.0**62) / np.log(base)))
        )
        self.typical_counts = np.append(
            0, (self.least_counts[:-1] + self.least_counts[1:] - 1) / 2
        )
        self.top_level = len(self.typical_counts) - 1

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantisation level of each count."""
        return np.searchsorted(self.least_counts, counts, "right")


def _hash_events(
    keys: np.ndarray, level: int, n_blocks: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask of each (key, level) event."""
    hashes = arrays.mix64(keys ^ arrays.mix64(np.array([level])))
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return ((hashes >> 32) * np.uint64(n_blocks) >> 32).astype(np.int64), masks


def build(keys: np.ndarray, levels: np.ndarray, bits_per_event: int) -> np.ndarray:
    """Build a filter's blocks, sized by the number of events to keep the false positive rate constant."""
    blocks = np.zeros(int(levels.sum()) * bits_per_event // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_hash_events(keys, level, len(blocks)))
    return blocks


def probe(
    blocks: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    max_level: int,
) -> np.ndarray:
    """Look up the level of each key in its own filter, whose range of `blocks` is given by `starts` and `sizes`."""
    levels = np.zeros(len(keys), np.int64)
    active = np.flatnonzero(sizes)
    for level in range(1, max_level + 1):
        block_indices, masks = _hash_events(keys[active], level, sizes[active])
        active = active[blocks[starts[active] + block_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels
