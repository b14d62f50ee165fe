"""Build a partial prefix trie from a contiguous range of sorted paths, using union-find.

Adjacent paths are connected by an edge whose depth is the length of their longest common prefix. Edges are processed
deepest first, each merging two components under the node at its depth, so every node is complete before its parent is
needed. Only nodes along the first and last paths may have members outside the range. These stay open: their closed
subtrees are contracted into their counts, and they are emitted as paths to be merged with the adjacent ranges.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

# Size of the digest that represents each step of a path.
STEP_BYTES = 16

COUNT_COLUMNS = (
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_orphans",
)

# Schema shared by open `Node`s and closed chains. Closed chains have a `node_key` instead of a `path`.
FOREST_SCHEMA = (
    "start long, anchor binary, path binary, words array<int>, conv_id long, "
    + "".join(f"{name} long, " for name in COUNT_COLUMNS)
    + "depth long, node_key binary, parent_key binary, parent_conv_id long"
)


@dataclass(slots=True)
class Node:
    """Partial aggregate for the trie node at the end of `path`, which begins at `anchor` at depth `start`.

    `words` holds the word count of each step. `n_leaves` and `saved_tokens` cover the subtrees of the closed children,
    whose chains stay in `waiting` until the node's minimum `conv_id` is known. `n_orphans` counts the chains emitted
    without that ID, which must look up the node by its key.
    """

    start: int
    anchor: bytes
    path: bytes
    words: list[int]
    conv_id: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    n_orphans: int = 0
    waiting: list[dict] = field(default_factory=list)

    def key(self) -> bytes:
        """Return a digest of the anchor and path that identifies this node."""
        return hashlib.sha256(self.anchor + self.path).digest()[:STEP_BYTES]

    def row(self, *extra_fields: str) -> dict:
        """Return `start`, the minimum `conv_id`, the counts and any `extra_fields` as a dict."""
        return {
            name: getattr(self, name)
            for name in ("start", "conv_id", *COUNT_COLUMNS, *extra_fields)
        }

    def absorb(self, other: "Node") -> None:
        """Merge another partial aggregate of the same node into this one."""
        self.conv_id = min(self.conv_id, other.conv_id)
        for name in COUNT_COLUMNS:
            setattr(self, name, getattr(self, name) + getattr(other, name))
        self.waiting += other.waiting

    def close(self, depth: int) -> dict:
        """Finalize the chain of this node and its ancestors below the first `depth` steps, which share its members."""
        for chain in self.waiting:
            chain["parent_conv_id"] = self.conv_id
        if self.n_ends and not self.n_children:
            self.n_leaves = 1
        chain_fields = {
            "depth": self.start + len(self.words),
            "words": self.words[depth:],
            "node_key": self.key(),
        }
        return self.row() | chain_fields

    def rise_to(self, depth: int) -> Iterator[dict]:
        """Truncate this node in place to its ancestor `depth` steps from the anchor, yielding any chain this closes."""
        if len(self.words) > depth:
            chain = self.close(depth)
            self.saved_tokens += (self.n_convs - 1) * sum(chain["words"])
            self.path, self.words = self.path[: depth * STEP_BYTES], self.words[:depth]
            self.n_ends, self.n_children, self.n_orphans, self.waiting = (
                0,
                1,
                0,
                [chain],
            )
            chain["parent_key"] = self.key()
            yield chain


NODE_COLUMNS = ("start", "anchor", "path", "words", "conv_id", *COUNT_COLUMNS)


def common_prefix_length(first: Node, second: Node) -> int:
    """Return the length in steps of the longest common prefix of two paths, or -1 if their anchors differ."""
    if first.anchor != second.anchor:
        return -1
    n_bytes = min(len(first.path), len(second.path))
    diff_bits = int.from_bytes(first.path[:n_bytes]) ^ int.from_bytes(
        second.path[:n_bytes]
    )
    return (8 * n_bytes - diff_bits.bit_length()) // (8 * STEP_BYTES)


def contract(nodes: list[Node], whole: bool) -> tuple[list[dict], list[Node]]:
    """Contract a sorted range of `nodes`, returning the closed chains and, in order, the nodes that stay open.

    At most two nodes stay open per depth, and none if `whole` is true, meaning that the range covers all paths.
    """
    parents, chains = list(range(len(nodes))), []
    # `open_indices` holds the boundary nodes of open components; `top_by_root` maps each component to its shallowest.
    top_by_root = {} if whole or not nodes else {0: 0, len(nodes) - 1: len(nodes) - 1}
    open_indices = set(top_by_root)

    def find(index: int) -> int:
        while parents[index] != index:
            parents[index] = index = parents[parents[index]]
        return index

    depths = [common_prefix_length(*pair) for pair in pairwise(nodes)]
    for edge in sorted(
        (edge for edge, depth in enumerate(depths) if depth >= 0),
        key=lambda edge: -depths[edge],
    ):
        depth, root, other_root = depths[edge], find(edge), find(edge + 1)
        if other_root in top_by_root:
            root, other_root = other_root, root
        if other_root in top_by_root:
            continue
        parents[other_root] = root
        chains += nodes[other_root].rise_to(depth)
        if root not in top_by_root:
            chains += nodes[root].rise_to(depth)
            nodes[root].absorb(nodes[other_root])
        elif len(nodes[top_by_root[root]].words) == depth:
            nodes[top_by_root[root]].absorb(nodes[other_root])
        else:
            top_by_root[root] = other_root
            open_indices.add(other_root)
    for index, node in enumerate(nodes):
        if parents[index] == index and index not in top_by_root:
            chains += [*node.rise_to(0), node.close(0)]
    open_nodes = [nodes[index] for index in sorted(open_indices)]
    for node in open_nodes:
        node.n_orphans, node.waiting = node.n_orphans + len(node.waiting), []
    return chains, open_nodes
