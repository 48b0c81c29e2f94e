"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer, the smallest hash of its n-grams, so equal windows have equal anchors. A window whose
anchor occurs only once is unique. The rest are extracted as candidate passages and grouped into a
*cell*, a bucket keyed by the first document with that anchor. Cells are packed into shards, and
each shard's suffix array and longest common prefix (LCP) array identify the duplicate windows.
Shards stay on disk throughout and are read back one page at a time.

A cell larger than a shard is sorted in blocks. Each block then hash-partitions the digests of its
distinct windows into a few packed lists, and lists with the same id are merged to find duplicates
across blocks.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kpiloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_batches,
    to_utf8_buffer,
)
from kpiloom.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    doc_id_from_key,
    text_or_empty,
)
from kpiloom.llm.induced_sort import MAX_LCP, sort_suffixes
from kpiloom.llm.spill import SpillFile, RunQueue, BlockSpool, Tape
from kpiloom.llm.workspace import Workspace

ANCHORS = f"key {DOCUMENT_KEY_TYPE}, start long, stop long, anchor long, recurs boolean"
PASSAGES = (
    f"key {DOCUMENT_KEY_TYPE}, offset long, cell long, digest binary, text binary"
)
REPEATS = "passage long, start long, stop long"
FINDINGS = f"{REPEATS}, cell long, list long, windows binary"
REMAINS = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

TEXT_BYTES_AT_ONCE = 2**22
WINDOWS_AT_ONCE = 2**15
SHARDS_PER_TASK = 2
# This byte never occurs in UTF-8, so a window containing it cannot match one inside a passage.
SEPARATOR = b"\xff"
LISTS_PER_BLOCK = 8
LISTED_WINDOW = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("passage", "<i8"), ("start", "<i4")]
)


class _Passage(NamedTuple):
    cell: int
    block: int
    blocks: int
    number: int
    copies: int
    text: bytes


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 2**21,
    memory_items: int = 2**16,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes per row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts at another
    position in any document, including its own. All occurrences are removed, even overlapping ones,
    and matches never cross document boundaries. Spans are maximal and sorted, with an exclusive
    ``stop``; they may split a multi-byte character.

    Null text is treated as empty, and invalid UTF-8 is replaced first. Each row is a separate
    document, so duplicate rows count as repeats of each other. Ids are passed through and other
    columns are ignored.

    A task sorts up to about ``shard_bytes`` at a time, using sixty times as much disk space, and
    holds a few batches of ``memory_items`` in memory regardless of shard size. Neither parameter
    affects the result.
    """
    if not 0 < min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be between 1 and {MAX_LCP}")
    workspace = Workspace(docs.sparkSession, "suffix-dedup")
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    texts = docs.select(document_key().alias("key"), text.alias("text"))
    passages = _find_candidate_passages(workspace, texts, min_bytes)
    repeated_spans = _find_repeated_spans(
        workspace, passages, min_bytes, shard_bytes, memory_items
    )
    doc_span = F.expr("struct(offset + start AS start, offset + stop AS stop)")
    spans_by_doc = (
        workspace.attach(passages, repeated_spans, "repeats", "digest", spread="key")
        .select("key", "offset", F.inline("spans"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(doc_span)).alias("spans"))
    )
    return (
        texts.join(workspace.finish(spans_by_doc), "key", "left")
        .select(doc_id_from_key("key").alias("doc_id"), "text", "spans")
        .mapInArrow(_remove_spans, REMAINS)
    )


class _PassageShard:
    """Disk-backed passages, stored concatenated for suffix sorting and in pages for later steps."""

    def __init__(self, spill_file: SpillFile, memory_items: int):
        self.size = 0
        self._memory_items = memory_items
        self._text = Tape(spill_file, np.uint8)
        self._pages = BlockSpool()
        self._edges = [0]
        self._open_page = []

    def add(self, passage: _Passage) -> None:
        self._open_page.append(tuple(passage))
        self.size += len(passage.text) + len(SEPARATOR)
        if self.size - len(self._text) >= self._memory_items:
            self._close_page()

    def findings(self, width: int) -> Iterator[pa.RecordBatch]:
        self._close_page()
        match_queue = self._marks(width)
        for page_index, (start, stop) in enumerate(pairwise(self._edges)):
            has_match = np.zeros((stop - start, 2), bool)
            for batch in match_queue.drain(page_index, self._memory_items):
                has_match.ravel()[batch - 2 * start] = True
            yield from _build_findings_batches(
                [*map(_Passage._make, self._pages[page_index])], *has_match.T, width
            )

    def _close_page(self) -> None:
        if self._open_page:
            page_bytes = SEPARATOR.join([*(text for *_, text in self._open_page), b""])
            self._text.append(np.frombuffer(page_bytes, np.uint8))
            self._pages.append(self._open_page)
            self._edges.append(self.size)
            self._open_page = []

    def _marks(self, width: int) -> RunQueue:
        """Return the windows that match an adjacent suffix array entry, partitioned by page.

        Each match is encoded as twice the window's position, plus one if it matches the previous
        entry rather than the next.
        """
        page_offsets = np.array(self._edges)
        prev_start = 0
        match_queue = RunQueue(self._text.disk, np.int64, page_offsets)
        for starts, lcp in sort_suffixes(self._text, width, self._memory_items):
            matches = np.flatnonzero(lcp >= width)
            encoded = np.sort(
                np.append(
                    2 * np.append(prev_start, starts)[matches], 2 * starts[matches] + 1
                )
            )
            match_queue.push(encoded >> 1, encoded)
            prev_start = starts[-1]
        return match_queue


def _find_candidate_passages(
    workspace: Workspace, texts: DataFrame, width: int
) -> DataFrame:
    """Return the text of each run of windows whose anchors are non-unique and in the same cell."""
    anchors = workspace.save(
        texts.mapInArrow(lambda batches: _compute_anchors(batches, width), ANCHORS),
        "anchors",
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.xxhash64("key")).alias("cell"), F.expr("sum(1 + int(recurs)) AS n")
        )
        .filter("n > 1")
    )
    runs = (
        workspace.attach(
            anchors, repeated_anchors.drop("n"), "shared", "anchor", spread="key"
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "cell"))).alias("runs")
        )
    )
    runs = workspace.save(runs, "runs")
    workspace.discard("anchors", "shared")
    passages = texts.join(runs, "key").mapInArrow(
        lambda batches: _extract_passages(batches, width), PASSAGES
    )
    passages = workspace.save(passages, "passages")
    workspace.discard("runs")
    return passages


def _find_repeated_spans(
    workspace: Workspace,
    passages: DataFrame,
    width: int,
    shard_bytes: int,
    memory_items: int,
) -> DataFrame:
    """Return the repeated byte ``spans`` of each passage, deduplicating passages before sorting."""
    distinct_passages = workspace.save(
        passages.groupBy("digest", "cell")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .withColumns(
            {"passage": F.monotonically_increasing_id(), "size": F.length("text")}
        ),
        "distinct",
    )
    block_counts = distinct_passages.groupBy("cell").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("blocks")
    )
    shard_results = workspace.save(
        workspace.attach(
            distinct_passages,
            block_counts.filter("blocks > 1"),
            "split",
            "cell",
            "passage",
            how="left",
        )
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")))
        .select("cell", "block", "blocks", "passage", "copies", "text")
        .repartition(_sort_tasks(distinct_passages, shard_bytes), "cell", "block")
        .sortWithinPartitions("cell", "block")
        .mapInArrow(
            lambda batches: _sort_shards(batches, width, shard_bytes, memory_items),
            FINDINGS,
        ),
        "findings",
    )

    def merge_window_lists(group: pa.Table) -> pa.Table:
        return _find_cross_block_duplicates(group["windows"].to_pylist(), width)

    grouped_lists = shard_results.filter("windows IS NOT NULL").groupBy("cell", "list")
    return (
        shard_results.filter("windows IS NULL")["passage", "start", "stop"]
        .union(grouped_lists.applyInArrow(merge_window_lists, REPEATS))
        .groupBy("passage")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        .join(distinct_passages.select("passage", "digest"), "passage")
    )


def _sort_tasks(passages: DataFrame, shard_bytes: int) -> int:
    num_shards = (passages.agg(F.sum("size")).first()[0] or 0) // shard_bytes
    return max(
        num_shards // SHARDS_PER_TASK,
        passages.sparkSession.sparkContext.defaultParallelism,
    )


def _compute_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor, flagging if it ``recurs`` in the run."""
    for batch in split_batches(batches, TEXT_BYTES_AT_ONCE):
        data, offsets = to_utf8_buffer(batch["text"])
        num_windows = len(data) - width + 1
        if num_windows <= 0:
            continue
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.maximum(offsets - width + 1, 0)] = True
        chunk_results = []
        for chunk_start in range(0, num_windows, WINDOWS_AT_ONCE):
            min_hashes, last_hashes = _window_min_hashes(
                data[chunk_start : chunk_start + WINDOWS_AT_ONCE + width - 1], width
            )
            is_start = (
                run_start_mask(min_hashes)
                | is_boundary[chunk_start : chunk_start + len(min_hashes)]
            )
            starts = np.flatnonzero(is_start)
            recurs = np.logical_or.reduceat(
                (last_hashes == min_hashes) & ~is_start, starts
            )
            chunk_results.append((chunk_start + starts, min_hashes[starts], recurs))
        starts, anchors, recurs = map(np.concatenate, zip(*chunk_results))
        rows = offsets.searchsorted(starts, "right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": starts - offsets[rows],
                "stop": np.append(starts[1:], num_windows) - offsets[rows],
                "anchor": anchors.view(np.int64),
                "recurs": recurs,
            }
        ).filter(starts + width <= offsets[rows + 1])


def _window_min_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum and last n-gram hash, with n a quarter to half of ``width``."""
    constants = splitmix64(np.arange(1, 257, dtype=np.uint64)) | 1
    hashes, ngram_size = constants.take(data), 1
    while 4 * ngram_size <= width:
        hashes = (
            hashes[:-ngram_size] * constants[ngram_size.bit_length()]
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    min_hashes, num_covered = hashes, 1
    while step := min(num_covered, width - ngram_size + 1 - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    return min_hashes, hashes[num_covered - 1 :]


def _extract_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs in the same cell into passages with a bounded number of windows."""
    for batch in split_batches(batches, TEXT_BYTES_AT_ONCE):
        data, offsets = to_utf8_buffer(batch["text"])
        rows, starts, stops, cells = _flatten_struct_lists(batch["runs"])
        is_first = (
            run_start_mask(rows) | run_start_mask(cells) | (starts != np.roll(stops, 1))
        )
        is_first |= run_start_mask(starts // WINDOWS_AT_ONCE)
        rows = rows[is_first]
        starts = starts[is_first]
        stops = stops[np.roll(is_first, -1)]
        bounds = zip(offsets[rows] + starts, offsets[rows] + stops + width - 1)
        texts = [data[start:stop].tobytes() for start, stop in bounds]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "offset": starts,
                "cell": cells[is_first],
                "digest": [xxh3_128_digest(text) for text in texts],
                "text": texts,
            }
        )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int, memory_items: int
) -> Iterator[pa.RecordBatch]:
    passages = (
        _Passage(*row)
        for batch in split_batches(batches, memory_items)
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    spill_file = SpillFile()
    shard = _PassageShard(spill_file, memory_items)
    for _, block in groupby(
        passages, key=lambda passage: (passage.cell, passage.block)
    ):
        if 2 * shard.size >= shard_bytes:
            yield from shard.findings(width)
            shard = _PassageShard(spill_file, memory_items)
        for passage in block:
            shard.add(passage)
    yield from shard.findings(width)


def _build_findings_batches(
    page: list[_Passage], matches_next: np.ndarray, matches_prev: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a page's repeated spans, then the distinct-window lists of its multi-block cells."""
    *_, passage_ids, copy_counts, texts = zip(*page)
    lengths = np.array([len(text) + len(SEPARATOR) for text in texts])
    offsets = lengths_to_offsets(lengths)
    tail_lengths = np.minimum(lengths, width)
    is_window = np.ones(offsets[-1], bool)
    is_window[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    in_duplicate_passage = np.repeat(np.array(copy_counts) > 1, lengths)
    is_repeated = is_window & (matches_next | matches_prev | in_duplicate_passage)
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = offsets.searchsorted(starts, "right") - 1
    spans = {
        "passage": np.array(passage_ids)[rows],
        "start": starts - offsets[rows],
        "stop": stops - offsets[rows] + width - 1,
    }
    yield _pad_with_nulls(spans)

    passage_masks = zip(page, np.split(is_window & ~matches_prev, offsets[1:-1]))
    for (cell, num_blocks), group in groupby(
        passage_masks, key=lambda pair: (pair[0].cell, pair[0].blocks)
    ):
        if num_blocks > 1:
            windows = np.concatenate(
                [
                    _list_distinct_windows(passage, mask, width)
                    for passage, mask in group
                ]
            )
            list_ids = (windows["low"] % (num_blocks * LISTS_PER_BLOCK)).astype(
                np.int64
            )
            unique_ids, sizes = np.unique(list_ids, return_counts=True)
            partitions = np.split(windows[np.argsort(list_ids)], np.cumsum(sizes))[:-1]
            packed_lists = [partition.tobytes() for partition in partitions]
            yield _pad_with_nulls(
                {
                    "cell": [cell] * len(unique_ids),
                    "list": unique_ids,
                    "windows": packed_lists,
                }
            )


def _pad_with_nulls(columns: dict) -> pa.RecordBatch:
    """Build a batch with the ``FINDINGS`` schema, filling missing columns with nulls."""
    int_fields = [
        (name, pa.int64()) for name in ("passage", "start", "stop", "cell", "list")
    ]
    schema = pa.schema([*int_fields, ("windows", pa.binary())])
    nulls = [None] * len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(name, nulls) for name in schema.names], schema=schema
    )


def _list_distinct_windows(
    passage: _Passage, is_first: np.ndarray, width: int
) -> np.ndarray:
    starts = np.flatnonzero(is_first)
    digests = b"".join(
        xxh3_128_digest(passage.text[start : start + width])
        for start in starts.tolist()
    )
    windows = np.empty(len(starts), LISTED_WINDOW)
    windows["high"], windows["low"] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    windows["passage"], windows["start"] = passage.number, starts
    return windows


def _find_cross_block_duplicates(packed_lists: list[bytes], width: int) -> pa.Table:
    """Return the windows that occur in more than one block.

    Each block emits a given window only once, so no window becomes a hot key.
    """
    windows = np.frombuffer(b"".join(packed_lists), LISTED_WINDOW)
    windows = windows[np.lexsort((windows["low"], windows["high"]))]
    is_first = run_start_mask(windows["high"]) | run_start_mask(windows["low"])
    duplicates = windows[~(is_first & np.roll(is_first, -1))]
    passage_ids, starts = (
        duplicates[name].astype(np.int64) for name in ("passage", "start")
    )
    return pa.table({"passage": passage_ids, "start": starts, "stop": starts + width})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans where they overlap or touch, and remove their bytes."""
    for batch in split_batches(batches, TEXT_BYTES_AT_ONCE):
        data, offsets = to_utf8_buffer(batch["text"])
        rows, starts, stops = _flatten_struct_lists(batch["spans"])
        starts = offsets[rows] + starts
        max_stops = np.maximum.accumulate(offsets[rows] + stops)
        is_first = run_start_mask(rows) | (starts > np.roll(max_stops, 1))
        rows = rows[is_first]
        starts = starts[is_first]
        stops = max_stops[np.roll(is_first, -1)]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_offsets = rows.searchsorted(np.arange(len(offsets))).astype(np.int32)
        span_fields = [starts - offsets[rows], stops - offsets[rows]]
        spans = pa.StructArray.from_arrays(span_fields, ["start", "stop"])
        kept_offsets = offsets - lengths_to_offsets(stops - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
            }
        )


def _flatten_struct_lists(list_array: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices and one array per struct field."""
    rows = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
    return [rows, *(field.to_numpy() for field in list_array.flatten().flatten())]
