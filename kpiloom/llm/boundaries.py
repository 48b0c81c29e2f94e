"""A Roaring bitmap of offsets that supports select (n-th member) queries without decompression.

The layout follows Lemire et al., "Consistently Faster and Smaller Compressed Bitmaps with
Roaring" (2016): offsets are grouped by their high bits, and each group's low 16 bits are stored as a
sorted array, a bitmap or a list of runs, whichever is smallest.
"""

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np

CONTAINER_SPAN = 2**16


class ArrayContainer:
    """Sorted array container, using two bytes per member."""

    def __init__(self, members: np.ndarray):
        self._members = members.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._members[rank])


class BitmapContainer:
    """Bitmap container, using one bit per possible offset."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(CONTAINER_SPAN, bool)
        bits[members] = True
        self._words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, rank: int) -> int:
        index, rank = _locate_rank(np.bitwise_count(self._words), rank)
        word = int(self._words[index])
        for _ in range(rank):
            word &= word - 1
        return 64 * index + (word & -word).bit_length() - 1


class RunContainer:
    """Run-length encoded container, using four bytes per run for its first and last members."""

    def __init__(self, members: np.ndarray):
        run_ends = np.flatnonzero(np.diff(members) > 1)
        self._firsts = members[np.append(0, run_ends + 1)].astype(np.uint16)
        self._lasts = members[np.append(run_ends, -1)].astype(np.uint16)

    def select(self, rank: int) -> int:
        index, rank = _locate_rank(
            (self._lasts - self._firsts).astype(np.int64) + 1, rank
        )
        return int(self._firsts[index]) + rank


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """Offset set built from consecutive masks of length ``CONTAINER_SPAN``; the last may be shorter."""

    def __init__(self, masks: Iterable[np.ndarray]):
        self.containers: list[Container] = []
        self._bases: list[int] = []
        self._members_before = [0]
        for key, mask in enumerate(masks):
            if len(members := np.flatnonzero(mask)):
                self.containers.append(_build_smallest_container(members))
                self._bases.append(key * CONTAINER_SPAN)
                self._members_before.append(self._members_before[-1] + len(members))

    def __len__(self) -> int:
        return self._members_before[-1]

    def select(self, rank: int) -> int:
        """Return the member at the given zero-based rank in ascending order."""
        if not 0 <= rank < len(self):
            raise IndexError(f"A set of {len(self)} members has none of rank {rank}")
        index = bisect_right(self._members_before, rank) - 1
        local_rank = rank - self._members_before[index]
        return self._bases[index] + self.containers[index].select(local_rank)


def _build_smallest_container(members: np.ndarray) -> Container:
    num_runs = 1 + np.count_nonzero(members[1:] - members[:-1] > 1)
    byte_sizes = {
        ArrayContainer: 2 * len(members),
        RunContainer: 4 * num_runs,
        BitmapContainer: CONTAINER_SPAN // 8,
    }
    return min(byte_sizes, key=byte_sizes.get)(members)


def _locate_rank(counts: np.ndarray, rank: int) -> tuple[int, int]:
    """Given bucket counts, return the index of the bucket holding ``rank`` and the rank within it."""
    cumulative_counts = np.cumsum(counts, dtype=np.int64)
    index = int(cumulative_counts.searchsorted(rank, "right"))
    return index, rank - int(cumulative_counts[index]) + int(counts[index])
