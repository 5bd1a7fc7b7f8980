"""Inverted index that uses block-max WAND to find all items meeting a score threshold.

Follows Ding and Suel (2011), with block boundaries aligned on the same item ids across all posting
lists (Dimopoulos, Nepomnyachiy and Suel, 2013). The threshold is fixed, so each (query, item range)
pair can be traversed independently. Each traversal is called a lane, and vectorised NumPy
operations advance the cursors of thousands of lanes at once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from loanbook.llm.batches import expand_ranges, find_run_starts

BLOCK_ITEMS = 4
LANES_PER_STEP = 1 << 14
SCORE_EPSILON = 1e-9


class BlockMaxIndex:
    """Index of ``(term, item, weight)`` postings. Term and item ids must be contiguous from 0."""

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray
    ) -> None:
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._weights = weights[order]
        self._ranges = int(items.max()) // BLOCK_ITEMS + 1
        self._keys = terms * (self._ranges * BLOCK_ITEMS) + self._items
        starts = find_run_starts(self._keys // BLOCK_ITEMS)
        self._block_starts = np.append(starts, len(terms))
        self._block_range = self._items[starts] // BLOCK_ITEMS
        self._block_max = np.maximum.reduceat(self._weights, starts)
        self._term_blocks = np.append(find_run_starts(terms[starts]), len(starts))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(query, item, score)`` with a score of at least ``threshold``.

        ``queries`` and ``terms`` list each query's distinct terms, sorted by query. A score is the
        sum of the item's weights for those terms. ``threshold`` must be positive.
        """
        batch_ids = queries // max(1, LANES_PER_STEP // self._ranges)
        for start, stop in pairwise([*find_run_starts(batch_ids), len(queries)]):
            first_query = queries[start]
            query_terms = terms[start:stop]
            term_index, block = expand_ranges(
                self._term_blocks[query_terms], self._term_blocks[query_terms + 1]
            )
            lane = ((queries[start:stop] - first_query) * self._ranges)[
                term_index
            ] + self._block_range[block]
            # Prune lanes whose block maxima cannot reach the threshold, without reading postings.
            is_candidate = (
                np.bincount(lane, self._block_max[block]) >= threshold - SCORE_EPSILON
            )[lane]
            for hit_lane, item, score in self._walk(
                lane[is_candidate], block[is_candidate], threshold - SCORE_EPSILON
            ):
                yield int(first_query) + hit_lane // self._ranges, item, score

    def _walk(
        self, lane: np.ndarray, block: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on all lanes at once, one cursor per block, yielding ``(lane, item, score)``."""
        sentinel = self._ranges * BLOCK_ITEMS
        cursor = self._block_starts[block]
        while len(lane):
            order = np.argsort(lane * sentinel + self._items[cursor], kind="stable")
            lane = lane[order]
            block = block[order]
            cursor = cursor[order]
            item = self._items[cursor]
            upper_bound = self._block_max[block]
            lane_starts = find_run_starts(lane)
            lane_sizes = np.diff(lane_starts, append=len(lane))

            # The pivot is the first item whose cumulative upper bound reaches the threshold.
            cumulative_bound = np.cumsum(upper_bound)
            cumulative_bound -= np.repeat(
                cumulative_bound[lane_starts] - upper_bound[lane_starts], lane_sizes
            )
            pivot = np.minimum.reduceat(
                np.where(cumulative_bound >= threshold, item, sentinel), lane_starts
            )
            aligned = item[lane_starts] == pivot
            on_pivot = item == np.repeat(pivot, lane_sizes)
            score = np.add.reduceat(self._weights[cursor] * on_pivot, lane_starts)
            hit = aligned & (score >= threshold)
            yield from zip(
                lane[lane_starts[hit]].tolist(),
                pivot[hit].tolist(),
                score[hit].tolist(),
            )

            # Advance cursors past the pivot if it was scored; otherwise seek to it.
            target = np.repeat(pivot + aligned, lane_sizes)
            needs_seek = (item < target) & (target < sentinel)
            skip = (target - item)[needs_seek]
            cursor[needs_seek] = self._keys.searchsorted(
                self._keys[cursor[needs_seek]] + skip
            )
            active = (target < sentinel) & (cursor < self._block_starts[block + 1])
            lane = lane[active]
            block = block[active]
            cursor = cursor[active]
