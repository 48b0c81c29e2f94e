"""Test that exact deduplication returns the same rows on its broadcast and shuffle paths."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiloom.llm import jobs, jobs_sql
from kpiloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import documents, stored, with_conflicting_columns, split_words
from tests.support import assert_matches_duckdb, assert_rows

LONG_TEXT = "word " * 400_000
ROWS = [
    (1, "ab"),
    (3, "a\tb"),
    (2, "a\x0bb"),
    (None, "a b"),
    (4, "a\u00a0b"),
    (5, "AB"),
    (5, "AB"),
    (6, None),
    (7, ""),
    (8, " \r\n"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + "!"),
]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_duckdb(
        jobs.exact_copies(spark, sample_dir), sample_dir, jobs_sql.EXACT_COPIES
    )


def test_report_matches_in_memory_grouping(spark, sample_dir):
    groups: dict[str, list] = {}
    for doc_id, text in stored(sample_dir, "doc_id", "text"):
        groups.setdefault("".join(split_words(text)), []).append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, members in zip(map(str.encode, groups), groups.values())
        for _, doc_id in members
    ]
    assert_rows(jobs.exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize("heavy_share", [0.001, 0.3, 1.0])
def test_keeps_longest_text_then_smallest_id(spark, heavy_share):
    def build_group(text, *ids):
        digest = hashlib.sha256(text.encode()).digest()
        return [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]

    normalized = LONG_TEXT.replace(" ", "")
    expected = (
        build_group("ab", 2, 1, 3, None)
        + build_group("a\u00a0b", 4)
        + build_group("AB", 5, 5)
    )
    expected += (
        build_group("", 8, 6, 7)
        + build_group(normalized, 9)
        + build_group(normalized + "!", 10)
    )
    assert_rows(
        find_exact_duplicates(
            with_conflicting_columns(documents(spark, ROWS)), heavy_share
        ),
        expected,
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS[:10])), heavy_share=0.3
    )
    expected_df = documents(spark, [ROWS[i] for i in (2, 4, 5, 9)])
    assert_rows(deduplicated_df, with_conflicting_columns(expected_df).collect())
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_heavy_hitter_duplicates_stay_spread_across_partitions(spark, as_if_large):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, -1, id)) AS text"
    )
    result_df = find_exact_duplicates(docs_df).selectExpr(
        "spark_partition_id() AS task", "group_size"
    )
    partition_counts = Counter(
        row.task for row in result_df.collect() if row.group_size == 3000
    )
    assert partition_counts.total() == 3000
    assert max(partition_counts.values()) <= 1500


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"a", b"b", b"c", b"d", b"e"]), min_size=1)
    )
)
def test_misra_gries_has_bounded_size_and_undercount(batches):
    summary = misra_gries(
        (pa.record_batch({"digest": batch}) for batch in batches), counters=2
    )
    estimates = {
        row["digest"]: row["n"] for batch in summary for row in batch.to_pylist()
    }
    exact_counts = Counter(digest for batch in batches for digest in batch)
    assert len(estimates) <= 2
    assert all(
        0 <= n - estimates.get(digest, 0) <= exact_counts.total() / 3
        for digest, n in exact_counts.items()
    )
