"""Connected components of an edge list, using union-find within batches and pointer jumping between iterations."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from sparecast.llm import arrays
from sparecast.operators.joins import broadcast_if_small
from sparecast.session import materialize

EDGES_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorised union-find over the nodes in `ids`. Nodes are referenced by their index in `ids`."""

    def __init__(self, ids: np.ndarray):
        self.nodes, self.node_at = np.unique(ids, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that are not yet connected."""
        return self.roots[self.node_at[left]] != self.roots[self.node_at[right]]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges and compress paths so that every node points to the smallest node in its component."""
        while (is_disconnected := self.apart(left, right)).any():
            left = left[is_disconnected]
            right = right[is_disconnected]
            endpoint_roots = (
                self.roots[self.node_at[left]],
                self.roots[self.node_at[right]],
            )
            np.minimum.at(
                self.roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return a minimal equivalent edge list (`EDGES_SCHEMA`): one edge from each non-root node to its root."""
        children = np.flatnonzero(self.roots != np.arange(len(self.nodes)))
        return pa.record_batch(
            {"node": self.nodes[children], "parent": self.nodes[self.roots[children]]}
        )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Adjust batch boundaries so that consecutive rows with the same `key` are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = int(arrays.find_run_offsets(batch[key].to_numpy())[-2])
        pending = [batch[last_run_start:]]
        if last_run_start:
            yield batch[:last_run_start]
    yield from pending


def _build_local_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in align_batches_by_key(batches, "node"):
        forest = UnionFind(np.concatenate([edges["node"], edges["parent"]]))
        forest.connect(*np.arange(2 * len(edges)).reshape(2, -1))
        yield forest.links()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the smallest reachable node, as `root`, for each `node` with a neighbour in `edges` (`node`, `parent`).

    The first iteration partitions by both endpoints, which reduces the edges of high-degree nodes. Later iterations
    partition by the larger endpoint. This avoids skew, as the edges of a large component point to its smallest node.
    """
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = edges.distinct()
    while True:
        forest = materialize(
            edges.sortWithinPartitions("node").mapInArrow(
                _build_local_forests, EDGES_SCHEMA
            ),
            "forest",
        )
        endpoints = forest.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        roots = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("rival")
        )
        roots = materialize(roots, "roots")
        unconverged_df = roots.filter(col("root") != col("rival")).select(
            col("node").alias("parent"), "root"
        )
        if unconverged_df.isEmpty():
            return roots.drop("rival")
        joined_df = forest.join(broadcast_if_small(unconverged_df), "parent", "left")
        edges = (
            joined_df.select("node", coalesce("root", "parent").alias("parent"))
            .distinct()
            .repartition("node")
        )
