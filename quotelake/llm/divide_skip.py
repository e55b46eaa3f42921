"""T-occurrence search: find the records that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). The lists are split by length. The short ones are merged with a heap that skips records which cannot reach the
threshold, and the remaining candidates are looked up in the long lists by binary search.

Each posting list entry is a bitmask for a page of 64 records, so a single heap step or probe handles up to 64
near-duplicates at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from math import log2

import numpy as np

from quotelake.llm.arrays import offsets_to_row_indices

_PAGE_SIZE = 64
# The paper's coefficient for the cost of a probe relative to a merge step.
_PROBE_COST = 0.0085


class InvertedIndex:
    """An inverted index over zero-indexed records, given as a ragged array of each record's distinct tokens."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        page, bit = np.divmod(offsets_to_row_indices(offsets), _PAGE_SIZE)
        self._page_count = len(offsets) // _PAGE_SIZE + 1
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._entries, entry_indices = np.unique(
            list_ids * self._page_count + page, return_inverse=True
        )
        self._masks = np.zeros(len(self._entries), "<u8")
        np.add.at(self._masks, entry_indices, np.uint64(1) << bit.astype(np.uint64))
        self._pages = (self._entries % self._page_count).tolist()

    def search(
        self, tokens: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``eligible`` records containing at least ``threshold`` of ``tokens``, and their overlap counts."""
        overlaps = np.zeros(len(eligible), np.int64)
        list_ids = _find_sorted_positions(self._tokens, tokens)
        if len(list_ids) >= threshold:
            list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
            n_long = min(
                threshold - 1,
                int(threshold / (_PROBE_COST * log2(self._lengths[list_ids[0]]) + 1)),
            )
            long_ids = np.sort(list_ids[:n_long])
            short_ids = list_ids[n_long:]
            min_count = threshold - n_long
            for page, entries in self._merge_skip(
                short_ids, min_count, first_page=int(eligible.argmax()) // _PAGE_SIZE
            ):
                records = np.flatnonzero(
                    eligible[page * _PAGE_SIZE : (page + 1) * _PAGE_SIZE]
                )
                counts = self._count(entries)
                if len(candidates := records[counts[records] >= min_count]):
                    counts += self._count(
                        _find_sorted_positions(
                            self._entries, long_ids * self._page_count + page
                        )
                    )
                    overlaps[page * _PAGE_SIZE + candidates] = counts[candidates]
        matches = np.flatnonzero(overlaps >= threshold)
        return matches, overlaps[matches]

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, first_page: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page from ``first_page`` on that appears in at least ``min_count`` lists, with its entries."""
        starts, ends = np.searchsorted(
            self._entries, np.stack([list_ids, list_ids + 1]) * self._page_count
        ).tolist()
        heap, popped, target_page = (
            [],
            [(0, start, end) for start, end in zip(starts, ends)],
            first_page,
        )
        while True:
            for _, entry, end in popped:
                if (entry := bisect_left(self._pages, target_page, entry, end)) < end:
                    heappush(heap, (self._pages[entry], entry, end))
            if len(heap) < min_count:
                return
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heappop(heap))
            if len(popped) >= min_count:
                yield page, [entry for _, entry, _ in popped]
                target_page = page + 1
            else:
                # Skip to the min_count-th smallest list head; no earlier page can appear in enough lists.
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                target_page = heap[0][0]

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        """Count how many of ``entries`` contain each record of their page."""
        bits = np.unpackbits(self._masks[entries].view(np.uint8), bitorder="little")
        return bits.reshape(-1, _PAGE_SIZE).sum(axis=0, dtype=np.int32)


def _find_sorted_positions(
    sorted_values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the positions of ``targets`` in ``sorted_values`` by binary search, omitting those not found."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return positions[sorted_values[positions] == targets]
