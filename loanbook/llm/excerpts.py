"""An index for finding exact word-sequence matches of item excerpts in a text."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanbook.llm.batches import expand_ranges

HASH_MULTIPLIER = 0x5851F42D4C957F2D


class ExcerptIndex:
    """A rolling-hash index of variable-length excerpts, given as ``(item, word_ids)`` pairs."""

    def __init__(self, excerpts: Iterable[tuple[int, tuple[int, ...]]]) -> None:
        by_width = defaultdict(list)
        for item, word_ids in excerpts:
            by_width[len(word_ids)] += item, *word_ids
        self._tables = {}
        for width, flat_rows in by_width.items():
            rows = np.array(flat_rows, np.int32).reshape(-1, 1 + width)
            hashes = np.zeros(len(rows), np.int64)
            for column in rows.T[1:]:
                hashes = hashes * HASH_MULTIPLIER + column
            order = np.argsort(hashes)
            self._tables[width] = hashes[order], rows[order, 0], rows[order, 1:]

    def search(
        self, word_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(passage, item)`` for each excerpt fully contained in a passage.

        Passages are ranges of ``word_ids``. Both ``starts`` and ``stops`` must be sorted ascending.
        """
        window_hashes = np.zeros(len(word_ids) + 1, np.int64)
        for width in range(1, max(self._tables, default=0) + 1):
            window_hashes = window_hashes[:-1] * HASH_MULTIPLIER + word_ids[width - 1 :]
            if width not in self._tables:
                continue
            hashes, items, excerpt_words = self._tables[width]
            offsets = np.flatnonzero(pc.is_in(pa.array(window_hashes), pa.array(hashes)))
            bounds = (hashes.searchsorted(window_hashes[offsets], side) for side in ("left", "right"))
            hit_idx, excerpt_idx = expand_ranges(*bounds)
            is_match = (word_ids[offsets[hit_idx, None] + np.arange(width)] == excerpt_words[excerpt_idx]).all(axis=1)
            match_offsets, match_items = offsets[hit_idx[is_match]], items[excerpt_idx[is_match]]
            lo, hi = stops.searchsorted(match_offsets + width), starts.searchsorted(match_offsets, "right")
            match_idx, passage_idx = expand_ranges(lo, np.maximum(lo, hi))
            yield from zip(passage_idx.tolist(), match_items[match_idx].tolist())
