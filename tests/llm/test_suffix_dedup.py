"""Tests for induced suffix sorting and substring deduplication, checked against brute force."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiloom.llm import jobs, suffix_dedup
from kpiloom.llm.induced_sort import sort_suffixes
from kpiloom.llm.spill import SpillFile, RunQueue, Tape, gather_records
from kpiloom.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows

SHORT_FRAGMENTS = [b"a", b"b", b"ab", b"cab", b"aaaa", b"\0", b"\xff"]
# These patterns are longer than the symbol buffer stored in each sort tuple.
LONG_BYTE_PATTERNS = [
    b"b" * 40,
    bytes(range(80, 100)),
    bytes(range(99, 79, -1)),
    b"ab" * 12,
]


def brute_force_suffix_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for _, t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), doc_windows in zip(texts, windows):
        duplicate_mask = bytearray(len(text))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            duplicate_mask[start : start + width] = b"x" * width
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(SHORT_FRAGMENTS), min_size=1)
    | st.lists(
        st.sampled_from(SHORT_FRAGMENTS + LONG_BYTE_PATTERNS), min_size=1, max_size=5
    ),
    st.integers(1, 6),
    st.sampled_from([1, 5, 200]),
    st.sampled_from([3, 32, 10**6]),
)
def test_suffix_and_lcp_arrays_are_correct_for_any_memory_limit(
    fragments, repeats, max_lcp, memory_items
):
    text = b"".join(fragments) * repeats
    tape = Tape(SpillFile(), np.uint8, [np.frombuffer(text, np.uint8)])
    chunks = sort_suffixes(tape, max_lcp, memory_items)
    suffix_array, lcp_array = (np.concatenate(part).tolist() for part in zip(*chunks))
    assert suffix_array == sorted(range(len(text)), key=lambda i: text[i:])
    common_prefixes = (
        os.path.commonprefix([text[a:], text[b:]]) for a, b in pairwise(suffix_array)
    )
    assert lcp_array == [0, *(min(len(prefix), max_lcp) for prefix in common_prefixes)]


def test_sorting_large_text_stays_within_memory_limit():
    data = np.random.default_rng(8).integers(97, 101, 400_000, np.uint8)
    tape = Tape(SpillFile(), np.uint8, [data])
    tracemalloc.start()
    total = sum(
        int(starts.sum()) for starts, _ in sort_suffixes(tape, 50, memory_items=4096)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == sum(range(len(data)))
    assert (
        peak_bytes < 8 * len(data) * 2 // 3
    ), "less than the suffix array alone would take"


def test_queue_drains_buckets_in_order_and_records_are_gathered_in_blocks():
    queue = RunQueue(SpillFile(), np.int64, np.array([0, 10, 20]))
    for run in ([1, 2, 11, 12], [3, 13], [4, 5, 14]):
        queue.push(np.array(run), np.array(run))
    assert [batch.tolist() for batch in queue.drain(0, 2)] == [[1, 2], [3, 4], [5]]
    assert [batch.tolist() for batch in queue.drain(1, 3, backwards=True)] == [
        [14, 13, 12],
        [11],
    ]
    indexes = np.random.default_rng(0).integers(0, 50, (4, 30))
    gathered = gather_records(
        Tape(SpillFile(), np.int64, [np.arange(50) ** 2]), indexes, limit=7
    )
    assert np.concatenate(list(gathered)).tolist() == (indexes.ravel() ** 2).tolist()


def test_shard_exceeding_memory_limit_spills_to_disk(spark, monkeypatch, tmp_path):
    original_sort_shards = suffix_dedup._sort_shards
    memory_items = 4096

    def profile_sort_shards(batches, *args):
        """Sort inside the Spark task, recording input size, bytes written and peak memory in a file name."""

        def get_bytes_written() -> int:
            return int(re.search(r"wchar: (\d+)", Path("/proc/self/io").read_text())[1])

        batches, written_before = list(batches), get_bytes_written()
        list(original_sort_shards([batch[:1] for batch in batches], *args))
        tracemalloc.start()
        output_batches = list(original_sort_shards(batches, *args))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        input_bytes = sum(batch["text"].nbytes for batch in batches)
        (
            tmp_path
            / f"{input_bytes}-{get_bytes_written() - written_before}-{peak_bytes}"
        ).touch()
        return iter(output_batches)

    rng = random.Random(11)
    base_text = generate_text(rng, 1500)
    rows = [
        (0, base_text),
        *((n, apply_random_edits(rng, base_text, 25)) for n in range(1, 80)),
    ]
    monkeypatch.setattr(suffix_dedup, "_sort_shards", profile_sort_shards)
    monkeypatch.setattr(suffix_dedup, "_sort_tasks", lambda *_: 1)
    result_df = remove_repeated_substrings(
        documents(spark, rows), 200, 10**8, memory_items
    )
    assert_rows(result_df, brute_force_suffix_dedup(rows, 200))
    input_bytes, spilled_bytes, peak_bytes = max(
        [*map(int, file.name.split("-"))] for file in tmp_path.iterdir()
    )
    assert input_bytes > 80 * memory_items
    assert spilled_bytes > 50 * input_bytes
    assert (
        peak_bytes < 4 * input_bytes
    ), "less than a suffix array of 32-bit positions alone would take"


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(200, 10**6), (40, 700), (3, 10**6)]
)
def test_removed_bytes_match_brute_force_even_when_cells_are_split(
    spark, as_if_large, width, shard_bytes
):
    rng = random.Random(9)
    passage = generate_text(rng, 70)
    base_text = generate_text(rng, 200, "abcdeé漢")
    texts = [
        f"{generate_text(rng, 9)}{passage[rng.randrange(90) :]}{generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [apply_random_edits(rng, base_text, 5) for _ in range(6)]
    texts += [
        "q" * width,
        "r" * (width + 1),
        "stu" * 90,
        generate_text(rng, 50) * 2,
        generate_text(rng, 90),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *[(None, generate_text(rng, 60))] * 2,
        (0, "same id"),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), width, shard_bytes
    )
    assert_rows(result_df, brute_force_suffix_dedup(rows, width))


def test_respects_min_length_and_document_boundaries_without_truncating_long_texts(
    spark,
):
    rng = random.Random(10)
    first, second, third, long_text = (
        generate_text(rng, num_words) for num_words in (60, 60, 60, 30_000)
    )
    texts = [
        f"<{first[:200]}>",
        f"({first[:200]})",
        f"<{second[:199]}>",
        f"({second[:199]})",
    ]
    texts += [
        third[:150],
        third[150:],
        third,
        long_text + "z" * 70_000,
        f"{long_text[30_000:110_000]}!",
    ]
    rows = list(enumerate(texts))
    expected = list(brute_force_suffix_dedup(rows, 200))
    assert [len(spans) for _, _, spans, _ in expected] == [1, 1, 0, 0, 0, 0, 0, 2, 1]
    assert_rows(
        remove_repeated_substrings(documents(spark, rows).coalesce(1)), expected
    )
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_suffix_dedup(
            stored(sample_dir, "doc_id", "text"), 200
        )
    ]
    assert_rows(jobs.repeated_passages(spark, sample_dir), expected)
