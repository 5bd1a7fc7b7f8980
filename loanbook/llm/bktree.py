"""BK-trees over 64-bit fingerprints, stored as two flat arrays that fit in a Spark row.

Each edge is labelled with the Hamming distance between parent and child (Burkhard and Keller,
1973). Every node in the subtree under edge ``e`` is at distance ``e`` from the parent, so a query
at distance ``d`` from the parent can only match under edges ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanbook.llm.batches import expand_ranges

NUM_DISTANCES = 65
VISITS_PER_STEP = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """A set of BK-trees, one for each distinct value of ``fingerprint & mask``.

    ``nodes`` stores all nodes in level order, starting with the roots. ``edges`` stores
    ``parent * NUM_DISTANCES + distance`` for each non-root node, and is therefore sorted.
    """

    mask: int
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, mask: int, fingerprints: np.ndarray) -> "Forest":
        """Build all trees level by level. The order of ``fingerprints`` has no effect."""
        remaining = np.unique(fingerprints)
        subtree_keys = remaining & mask
        nodes, edges = [remaining[:0]], [remaining[:0]]
        num_nodes = 0
        while len(remaining):
            unique_keys, first_idx, parent_idx = np.unique(
                subtree_keys, return_index=True, return_inverse=True
            )
            nodes.append(remaining[first_idx])
            if num_nodes:
                edges.append(unique_keys)
            distance = hamming_distance(remaining, nodes[-1][parent_idx])
            subtree_keys = ((num_nodes + parent_idx) * NUM_DISTANCES + distance)[
                distance > 0
            ]
            remaining = remaining[distance > 0]
            num_nodes += len(first_idx)
        return cls(mask, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of query-node pairs with equal masked bits and distance within ``radius``.

        Matches are yielded in batches of bounded size, regardless of tree density.
        """
        roots = self.nodes[: len(self.nodes) - len(self.edges)] & self.mask
        keys = queries & self.mask
        stack = [
            expand_ranges(roots.searchsorted(keys), roots.searchsorted(keys, "right"))
        ]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > VISITS_PER_STEP:
                stack += zip(np.array_split(query_idx, 2), np.array_split(node_idx, 2))
            elif len(query_idx):
                distance = hamming_distance(queries[query_idx], self.nodes[node_idx])
                yield query_idx[distance <= radius], node_idx[distance <= radius]
                min_edge = node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
                max_edge = node_idx * NUM_DISTANCES + np.minimum(
                    distance + radius, NUM_DISTANCES - 1
                )
                pair_idx, edge_idx = expand_ranges(
                    self.edges.searchsorted(min_edge),
                    self.edges.searchsorted(max_edge, "right"),
                )
                stack.append((query_idx[pair_idx], len(roots) + edge_idx))
