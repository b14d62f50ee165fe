"""K-d trees (Bentley 1975) over vectors of small counts, with batched radius queries."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from sparecast.llm import arrays

MAX_COUNT = np.iinfo(np.int8).max


class SearchRadius(NamedTuple):
    """An L1 radius, split into a query's maximum total decrease (`lost`) and increase (`gained`). Each is 0 or 1."""

    lost: int
    gained: int

    def touches(
        self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return whether each query is within this radius of the bounding box at the same index."""
        return (_sum_positive_gaps(queries - highs) <= self.lost) & (
            _sum_positive_gaps(lows - queries) <= self.gained
        )


def _sum_positive_gaps(gaps: np.ndarray) -> np.ndarray:
    """Sum each row's positive gaps. Gaps are clipped to 2, which exceeds any radius, so the sum fits in a byte."""
    return np.einsum("ij->i", np.clip(gaps, 0, 2, out=gaps))


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree. Node i spans `lows[i]` to `highs[i]` and holds the points `order[starts[i]:ends[i]]`.

    Its children are `first_children[i]` and the next node. Leaves store 0, the root's index, as a sentinel.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    first_children: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int, cover_space: bool = False
    ) -> Self:
        """Build a tree by splitting each node at the mean of its highest-variance axis.

        Splitting stops when a node has at most `leaf_size` points or all of its points are equal. Bounding boxes fit
        their points tightly. With `cover_space`, the leaves partition the entire vector space instead.
        """
        order = np.arange(len(points))
        n_axes = points.shape[1]
        pending = [
            (
                0,
                len(points),
                np.zeros(n_axes, np.int8),
                np.full(n_axes, MAX_COUNT, np.int8),
            )
        ]
        nodes = []
        for start, end, low, high in pending:
            node_points = points[order[start:end]]
            if not cover_space:
                low = node_points.min(axis=0)
                high = node_points.max(axis=0)
            if (
                len(node_points) <= leaf_size
                or not (variances := node_points.var(axis=0)).any()
            ):
                nodes.append((start, end, low, high, 0))
                continue
            axis = variances.argmax()
            split_value = int(node_points[:, axis].mean())
            is_above = node_points[:, axis] > split_value
            order[start:end] = order[start:end][np.argsort(is_above, kind="stable")]
            middle = end - np.count_nonzero(is_above)
            left_high = high.copy()
            right_low = low.copy()
            left_high[axis], right_low[axis] = split_value, split_value + 1
            nodes.append((start, end, low, high, len(pending)))
            pending += [(start, middle, low, left_high), (middle, end, right_low, high)]
        return cls(points, order, *map(np.array, zip(*nodes)))

    def leaves_within(
        self, queries: np.ndarray, radius: SearchRadius
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and leaf indices of all pairs within `radius`, pruning subtrees that are out of range."""
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            in_range = radius.touches(
                queries.take(query_ids, 0),
                self.lows.take(nodes, 0),
                self.highs.take(nodes, 0),
            )
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            children = self.first_children[nodes]
            is_internal = children > 0
            matches.append((query_ids[~is_internal], nodes[~is_internal]))
            query_ids = np.repeat(query_ids[is_internal], 2)
            nodes = (children[is_internal, None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))

    def points_within(
        self, queries: np.ndarray, radius: SearchRadius
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of all pairs within `radius`."""
        query_ids, leaves = self.leaves_within(queries, radius)
        starts = self.starts[leaves]
        ends = self.ends[leaves]
        query_ids = np.repeat(query_ids, ends - starts)
        point_ids = self.order[arrays.concat_ranges(starts, ends)]
        points = self.points.take(point_ids, 0)
        in_range = radius.touches(queries.take(query_ids, 0), points, points)
        return query_ids[in_range], point_ids[in_range]
