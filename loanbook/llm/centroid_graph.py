"""The in-memory part of the vector index: balanced centroids and a graph for searching them.

Vectors are L2-normalised, and distances are squared Euclidean: ``2 - 2 * cosine``.
"""

import numpy as np

NUM_NEIGHBOURS = 16
BEAM_WIDTH = 16
SPLIT_ITERATIONS = 6
# Added to distances so that distance ratios stay defined when a vector equals a centroid.
MIN_DISTANCE = 1e-5


def fit_balanced_centroids(sample: np.ndarray, num_lists: int, seed: int) -> np.ndarray:
    """Return up to ``num_lists`` distinct centroids of equal-sized clusters of ``sample``.

    Uses bisecting k-means, with each split point chosen to balance the cluster sizes. Adjacent
    centroids in the result therefore tend to be close in the vector space.
    """
    rng = np.random.default_rng(seed)
    centroids = {}
    stack = [(sample, min(num_lists, len(sample)))]
    while stack:
        points, num_clusters = stack.pop()
        if num_clusters == 1:
            mean = points.mean(axis=0)
            centroid = (
                mean / np.linalg.norm(mean) if np.abs(mean).max() > 1e-6 else points[0]
            )
            centroids.setdefault(centroid.round(4).tobytes(), centroid)
            continue
        split_idx = len(points) * (num_clusters // 2) // num_clusters
        direction = rng.normal(size=points.shape[1]).astype(points.dtype)
        for _ in range(SPLIT_ITERATIONS):
            low, high = np.split(
                points[np.argsort(points @ direction, kind="stable")], [split_idx]
            )
            direction = high.mean(axis=0) - low.mean(axis=0)
        stack += [(high, num_clusters - num_clusters // 2), (low, num_clusters // 2)]
    return np.stack(list(centroids.values()))


class CentroidGraph:
    """A nearest-neighbour graph of centroids, with skip links at index offsets 1, 2, 4, ...

    The skip links keep the graph connected and let a search traverse it in a few hops.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        num_centroids = len(centroids)
        centroid_ids = np.arange(num_centroids)[:, None]
        k = min(NUM_NEIGHBOURS + 1, num_centroids)
        knn_links = [
            np.argpartition(-chunk @ centroids.T, k - 1, axis=1)[:, :k].copy()
            for chunk in np.array_split(centroids, num_centroids // 256 + 1)
        ]
        skip_links = (
            centroid_ids + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        links = np.sort(np.hstack([np.vstack(knn_links), skip_links]), axis=1)
        # Replace duplicate links with self-loops, which searches never follow.
        self._links = np.where(
            np.diff(links, axis=1, prepend=-1) > 0, links, centroid_ids
        )
        self._entries = np.unique(
            np.linspace(0, num_centroids - 1, BEAM_WIDTH).astype(int)
        )

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``BEAM_WIDTH`` nearest centroids found by best-first search, and distances."""
        beam = np.tile(self._entries, (len(vectors), 1))
        distances = self._distances(vectors, beam)
        unexplored = np.ones(beam.shape, bool)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, self._entries] = True
        while len(rows := np.flatnonzero(unexplored.any(axis=1))):
            best = np.where(unexplored[rows], distances[rows], np.inf).argmin(axis=1)
            unexplored[rows, best] = False
            neighbours = self._links[beam[rows, best]]
            is_new = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            new_distances = np.where(
                is_new, self._distances(vectors[rows], neighbours), np.inf
            )
            order = np.argsort(
                np.hstack([distances[rows], new_distances]), axis=1, kind="stable"
            )
            for state, new_values in (
                (beam, neighbours),
                (distances, new_distances),
                (unexplored, is_new),
            ):
                merged = np.hstack([state[rows], new_values])
                state[rows] = np.take_along_axis(
                    merged, order[:, : beam.shape[1]], axis=1
                )
        return beam, distances

    def assign(
        self, vectors: np.ndarray, ratio: float, replicas: int
    ) -> list[np.ndarray]:
        """Assign each vector to its nearest posting list, replicating those on cluster boundaries.

        An additional centroid must be within ``ratio`` times the nearest distance. It must also be
        closer to the vector than to any selected centroid, or a search would probe both anyway.
        """
        beam, distances = self.nearest(vectors)
        is_selected = distances <= ratio * distances[:, :1]
        for rank in range(1, beam.shape[1]):
            centroid_distances = self._distances(
                self.centroids[beam[:, rank]], beam[:, :rank]
            )
            is_redundant = (
                is_selected[:, :rank] & (centroid_distances < distances[:, [rank]])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_redundant & (
                is_selected[:, :rank].sum(axis=1) < replicas
            )
        return [list_ids[mask] for list_ids, mask in zip(beam, is_selected)]

    def select(self, vectors: np.ndarray, ratio: float) -> list[np.ndarray]:
        """Return the posting lists within ``ratio`` times each vector's nearest distance.

        The number of lists is uncapped: a breadth-first search runs until no new centroids qualify.
        """
        selected = []
        for vector, beam, distances in zip(vectors, *self.nearest(vectors)):
            max_distance = ratio * distances[0]
            visited = np.zeros(len(self.centroids), bool)
            visited[beam] = True
            frontiers = [beam[distances <= max_distance]]
            while len(frontiers[-1]):
                neighbours = np.unique(self._links[frontiers[-1]])
                neighbours = neighbours[~visited[neighbours]]
                visited[neighbours] = True
                frontiers.append(
                    neighbours[self._distances(vector, neighbours) <= max_distance]
                )
            selected.append(np.concatenate(frontiers))
        return selected

    def _distances(self, vectors: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        cosines = np.einsum("...d,...cd->...c", vectors, self.centroids[centroid_ids])
        return np.maximum(2 - 2 * cosines, 0) + MIN_DISTANCE
