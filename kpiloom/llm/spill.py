"""Task-local data structures that spill to disk.

Data is written to anonymous temporary files alongside Spark's own spill files. They are deleted
when the task ends and a retried task creates new ones, so recovery from executor loss does not
depend on them.
"""

import os
import pickle
import tempfile
import weakref
from array import array
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import Any, BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from kpiloom.llm.arrays import stable_argsort

EXTENT_BYTES = 2**20
REQUEST_DTYPE = np.dtype([("index", np.int64), ("ticket", np.int64)])


def create_temp_file(owner: object) -> BinaryIO:
    """Create an anonymous temporary file that is closed when ``owner`` is garbage collected."""
    local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    file = tempfile.TemporaryFile(dir=local_dir)
    weakref.finalize(owner, file.close)
    return file


class BlockSpool:
    """An append-only, disk-backed list of blocks. No blocks are kept in memory."""

    def __init__(self):
        self._file, self._offsets = None, []

    def __len__(self) -> int:
        return len(self._offsets)

    def append(self, block: Any) -> None:
        self._file = self._file or create_temp_file(self)
        self._offsets.append(self._file.seek(0, os.SEEK_END))
        pickle.dump(block, self._file, pickle.HIGHEST_PROTOCOL)

    def __getitem__(self, index: int) -> Any:
        offset = self._offsets[index]
        self._file.seek(offset)
        return pickle.load(self._file)


class SpillFile:
    """A file that allocates extents to tapes. Reusing freed extents is faster than growing it."""

    def __init__(self):
        self.file = create_temp_file(self)
        self.free = []
        self._unused = count(0, EXTENT_BYTES)

    def lend(self) -> int:
        return self.free.pop() if self.free else next(self._unused)


class Tape:
    """An append-only, random-access array of fixed-size records on disk, never memory-mapped."""

    def __init__(
        self, spill_file: SpillFile, dtype: DTypeLike, parts: Iterable[np.ndarray] = ()
    ):
        self.disk = spill_file
        self.dtype = np.dtype(dtype)
        self._bytes = 0
        self._extents = array("q")
        weakref.finalize(self, spill_file.free.extend, self._extents)
        for part in parts:
            self.append(part)

    def __len__(self) -> int:
        return self._bytes // self.dtype.itemsize

    def append(self, records: np.ndarray) -> None:
        data = memoryview(np.ascontiguousarray(records, self.dtype).view(np.uint8))
        while data:
            if not (extent_offset := self._bytes % EXTENT_BYTES):
                self._extents.append(self.disk.lend())
            chunk = data[: EXTENT_BYTES - extent_offset]
            bytes_written = os.pwrite(
                self.disk.file.fileno(), chunk, self._extents[-1] + extent_offset
            )
            data, self._bytes = data[bytes_written:], self._bytes + bytes_written

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the records in ``[start, stop)``, zero-padding any out-of-bounds positions."""
        records = np.zeros(stop - start, self.dtype)
        self.read_into(
            memoryview(records[max(-start, 0) :].view(np.uint8)), max(start, 0)
        )
        return records

    def read_into(self, buffer: memoryview, start: int) -> None:
        offset = start * self.dtype.itemsize
        buffer = buffer[: max(self._bytes - offset, 0)]
        while buffer:
            extent, extent_offset = divmod(offset, EXTENT_BYTES)
            chunk = buffer[: EXTENT_BYTES - extent_offset]
            bytes_read = os.preadv(
                self.disk.file.fileno(), [chunk], self._extents[extent] + extent_offset
            )
            buffer = buffer[bytes_read:]
            offset = offset + bytes_read

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read a row of ``width`` records per start. Each costs a disk read, so use sparingly."""
        rows = np.zeros((len(starts), width), self.dtype)
        for row, start in zip(rows, starts.tolist()):
            self.read_into(memoryview(row[max(-start, 0) :]).cast("B"), max(start, 0))
        return rows


class RunQueue:
    """A disk-backed monotone priority queue of sorted runs, bucketed by consecutive ``bounds``.

    Each push writes one run. Only the offsets of each bucket's run segments are kept in memory, and
    each bucket returns its records in FIFO order.
    """

    def __init__(self, spill_file: SpillFile, dtype: DTypeLike, bounds: np.ndarray):
        self._bounds = bounds
        self._tape = Tape(spill_file, dtype)
        self._parts = [array("q") for _ in bounds[1:]]

    def push(self, sorted_keys: np.ndarray, records: np.ndarray) -> None:
        self._write(sorted_keys.searchsorted(self._bounds), records)

    def deal(self, buckets: np.ndarray, records: np.ndarray) -> None:
        """Push records into the given buckets. The input need not be sorted by bucket."""
        order = stable_argsort(buckets)
        self._write(
            buckets[order].searchsorted(np.arange(len(self._bounds))),
            records.take(order),
        )

    def size(self, bucket: int) -> int:
        return sum(self._parts[bucket][1::2]) - sum(self._parts[bucket][::2])

    def drain(
        self, bucket: int, limit: int, backwards: bool = False
    ) -> Iterator[np.ndarray]:
        """Pop a bucket's current records in batches of ``limit``. It may be refilled meanwhile."""
        remaining = self.size(bucket)
        segments = self._parts[bucket]
        itemsize = self._tape.dtype.itemsize
        self._parts[bucket] = array("q")
        pending = list(zip(segments[::2], segments[1::2]))[:: 1 if backwards else -1]
        while to_read := min(remaining, limit):
            records = np.empty(to_read, self._tape.dtype)
            remaining = remaining - to_read
            buffer = memoryview(records.view(np.uint8))
            while to_read:
                start, stop = pending.pop()
                if stop - start > to_read:
                    split = stop - to_read if backwards else start + to_read
                    pending.append((start, split) if backwards else (split, stop))
                    start, stop = (split, stop) if backwards else (start, split)
                offset = (
                    to_read - (stop - start) if backwards else len(records) - to_read
                )
                self._tape.read_into(
                    buffer[offset * itemsize : (offset + stop - start) * itemsize],
                    start,
                )
                to_read -= stop - start
            yield records.take(np.arange(len(records))[::-1]) if backwards else records

    def _write(self, offsets: np.ndarray, records: np.ndarray) -> None:
        non_empty_buckets = np.flatnonzero(np.diff(offsets)).tolist()
        offsets = (offsets + len(self._tape)).tolist()
        for bucket in non_empty_buckets:
            self._parts[bucket].extend(offsets[bucket : bucket + 2])
        self._tape.append(records)


def block_boundaries(size: int, limit: int) -> np.ndarray:
    """Return the start offset of each block of ``limit`` items, followed by ``size``."""
    return np.append(np.arange(0, size, limit), size)


def external_sort_by_key(
    spill_file: SpillFile,
    keyed_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    dtype: DTypeLike,
    key_upper_bound: int,
    limit: int,
) -> Iterator[np.ndarray]:
    """Sort records by their unique keys, yielding a batch per non-empty range of ``limit`` keys."""
    bounds = block_boundaries(key_upper_bound, limit)
    key_queue = RunQueue(spill_file, np.int64, bounds)
    record_queue = RunQueue(spill_file, dtype, bounds)
    for keys, records in keyed_batches:
        if (keys[1:] < keys[:-1]).any():
            order = stable_argsort(keys // limit)
            keys, records = keys[order], records.take(order)
        key_queue.push(keys, keys)
        record_queue.push(keys, records)
    for block, (start, stop) in enumerate(pairwise(bounds)):
        for keys, records in zip(
            key_queue.drain(block, limit), record_queue.drain(block, limit)
        ):
            positions = np.full(stop - start, -1)
            positions[keys - start] = np.arange(len(keys))
            yield records.take(positions[positions >= 0])


def gather_records(
    table: Tape, index_batches: Iterable[np.ndarray], limit: int
) -> Iterator[np.ndarray]:
    """Fetch records by index in one table scan, in request order and in batches of ``limit``."""
    bounds = block_boundaries(len(table), limit)
    num_requests = 0
    request_queue = RunQueue(table.disk, REQUEST_DTYPE, bounds)
    for indices in index_batches:
        requests = np.empty(len(indices), REQUEST_DTYPE)
        requests["index"], requests["ticket"] = indices, np.arange(
            num_requests, num_requests + len(indices)
        )
        request_queue.deal(indices // limit, requests)
        num_requests += len(indices)

    def fetch_records() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block, (start, stop) in enumerate(pairwise(bounds)):
            records = table.read(start, stop)
            for requests in request_queue.drain(block, limit):
                yield requests["ticket"], records.take(requests["index"] - start)

    return external_sort_by_key(
        table.disk, fetch_records(), table.dtype, num_requests, limit
    )
