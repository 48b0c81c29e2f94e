"""T-occurrence search over the inverted index of one block of sets.

Implements DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (ICDE 2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from kpiloom.llm.arrays import lengths_to_offsets, run_start_mask

# Cost of probing a posting list relative to merging it (the paper's coefficient for long lists).
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of set ids. Input sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        self._offsets = lengths_to_offsets(self.sizes)
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        is_first = run_start_mask(elements[order])
        list_ids = np.cumsum(is_first) - 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self._starts = np.append(np.flatnonzero(is_first), len(elements))
        self._lengths = np.diff(self._starts)
        self._holders = memoryview(set_ids)
        self._postings = list_ids * len(sets) + set_ids
        self._list_of = np.empty_like(list_ids)
        self._list_of[order] = list_ids
        # Only elements that occur in more than one set can contribute to an overlap.
        is_shared = self._lengths[self._list_of] > 1
        self.shared = np.add.reduceat(is_shared, self._offsets[:-1], dtype=np.int64)

    def search(
        self, query_id: int, min_overlap: int, candidates: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and exact overlap of each candidate set that reaches ``min_overlap``.

        Short posting lists are merged; long ones are only probed by binary search. A set with too
        few hits in the short lists cannot reach ``min_overlap`` and is skipped. The caller may
        clear entries of the ``candidates`` mask between results.
        """
        list_ids = self._list_of[self._offsets[query_id] : self._offsets[query_id + 1]]
        list_ids = list_ids[
            np.argsort(-self._lengths[list_ids])[: self.shared[query_id]]
        ]
        if len(list_ids) < min_overlap:
            return
        num_long = int(
            min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        long_keys = np.sort(list_ids[:num_long]) * len(self.sizes)
        short_lists = list_ids[num_long:]
        for set_id, overlap in self._merge_skip(
            short_lists, min_overlap - num_long, candidates
        ):
            positions = self._postings.searchsorted(long_keys + set_id)
            overlap += np.count_nonzero(
                self._postings.take(positions, mode="clip") == long_keys + set_id
            )
            if overlap >= min_overlap:
                yield set_id, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, candidates: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge posting lists, skipping sets that cannot occur in ``min_count`` of them."""
        set_ids, heap = self._holders, []
        cursors = list(
            zip(self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist())
        )
        target_id = candidates.find(1)
        while target_id >= 0:
            for pos, stop in cursors:
                pos = bisect_left(set_ids, target_id, pos, stop)
                if pos < stop:
                    heappush(heap, (set_ids[pos], pos, stop))
            if len(heap) < min_count:
                return
            min_id, cursors = heap[0][0], []
            while heap and heap[0][0] == min_id:
                cursors.append(heappop(heap)[1:])
            if len(cursors) >= min_count:
                if candidates[min_id]:
                    yield min_id, len(cursors)
                target_id = candidates.find(1, min_id + 1)
            else:
                cursors += [
                    heappop(heap)[1:] for _ in range(min_count - 1 - len(cursors))
                ]
                target_id = candidates.find(1, heap[0][0])


def merge_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum label of each set's connected component.

    Two sets are connected if they share a label or their Jaccard similarity reaches ``threshold``.
    Candidates that already have the query's label are skipped, so a cluster of near-duplicates
    costs about one search instead of one per member. Sets with the fewest unshared elements are
    queried first.
    """
    index, labels = InvertedIndex(sets), labels.copy()
    numerator, denominator = threshold.as_integer_ratio()
    pending = index.shared * denominator >= index.sizes * numerator
    for query_id in np.argsort(index.sizes - index.shared).tolist():
        if not pending[query_id]:
            continue
        pending[query_id] = False
        min_overlaps = -(
            -(index.sizes + index.sizes[query_id])
            * numerator
            // (numerator + denominator)
        )
        can_match = np.minimum(index.shared, index.shared[query_id]) >= min_overlaps
        candidates = bytearray(pending & can_match & (labels != labels[query_id]))
        if 1 not in candidates:
            continue
        is_candidate = np.frombuffer(candidates, bool)
        for set_id, overlap in index.search(
            query_id, int(min_overlaps[is_candidate].min()), candidates
        ):
            if overlap >= min_overlaps[set_id]:
                in_component = (labels == labels[query_id]) | (labels == labels[set_id])
                labels[in_component] = min(labels[query_id], labels[set_id])
                is_candidate[in_component] = False
    return labels
