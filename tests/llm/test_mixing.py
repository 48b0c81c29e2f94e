"""Tests for source mixing: source targets, recursive shard quota splits and the resulting mix."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiloom.llm import jobs
from kpiloom.llm.mixing import (
    build_cyclic_weights,
    hypergeometric_draw,
    mix_sources,
    compute_shard_quota,
    compute_source_targets,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, grouped


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"tiny": 10, "small": 90, "large": 900, "none": 0, None: 0}
    weights = {"tiny": 2, "small": 1, "large": 1, "none": 5}
    expected = {"tiny": 30, "small": 270, "large": 700, "none": 0, None: 0}
    assert compute_source_targets(sizes, weights, 1.0, 3) == expected
    assert compute_source_targets(sizes, weights, 9.0, 1) == sizes


@settings(deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=5), st.integers(1, 20))
def test_shard_quotas_are_complete_disjoint_and_balanced(block_counts, num_shards):
    offsets, quotas = np.stack(
        [
            compute_shard_quota(block_counts, num_shards, n, 7)
            for n in range(num_shards)
        ],
        axis=1,
    )
    assert quotas.sum(axis=0).tolist() == block_counts
    assert (offsets == np.cumsum(quotas, axis=0) - quotas).all()
    assert np.ptp(quotas.sum(axis=1)) <= 1


def test_shard_quota_distribution_matches_global_shuffle():
    samples = [
        compute_shard_quota([300, 700], 10, 6, seed)[1][0] for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(30, abs=0.5)
    assert np.var(samples) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.15)


def test_hypergeometric_draw_has_exact_total_and_expected_variance_for_huge_counts():
    counts = np.array([3 * 10**12, 0, 7 * 10**12])
    rng = np.random.default_rng(0)
    draws = np.array([hypergeometric_draw(rng, counts, 10**12) for _ in range(1500)])
    assert (draws.sum(axis=1) == 10**12).all() and not draws[:, 1].any()
    assert np.var(draws[:, 0]) == pytest.approx(10**12 * 0.3 * 0.7 * 0.9, rel=0.15)


def test_report_shard_assignments_match_recursive_split(spark, tmp_path):
    def split_counts(counts: np.ndarray, low: int, high: int) -> Counter:
        if high - low == 1:
            return Counter({(low, source): n for source, n in zip("abc", counts)})
        middle = (low + high) // 2
        left_size = 600 * middle // 7 - 600 * low // 7
        left_counts = hypergeometric_draw(
            np.random.default_rng([0, low, high]), counts, left_size
        )
        return split_counts(left_counts, low, middle) + split_counts(
            counts - left_counts, middle, high
        )

    rows = [(n, f"{n} b c d e", "x", "aaabbc"[n % 6]) for n in range(600)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    ledger = jobs.source_mix(
        spark, str(tmp_path), block_words=5, shard_words=500
    ).collect()
    shard_source_counts = Counter(
        (shard, row.source) for row in ledger for shard in row.shards
    )
    assert shard_source_counts == split_counts(np.array([100, 200, 300]), 0, 7)
    shard_sizes = Counter(shard for shard, _ in shard_source_counts.elements())
    placements = sorted(
        placement for row in ledger for placement in zip(row.shards, row.places)
    )
    assert placements == [
        (shard, position)
        for shard in range(7)
        for position in range(shard_sizes[shard])
    ]


def test_each_sample_source_meets_its_target_word_count(spark, sample_dir):
    ledger = jobs.source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in stored(sample_dir, "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in ledger} == sizes
    assert all(0 <= row.taken <= 3 * row.size for row in ledger)
    sources = grouped(ledger, "source", "source_size", "target")
    for (_, size, target), rows in sources.items():
        assert sum(row.size for row in rows) == size
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
    assert sum(target for _, _, target in sources) == pytest.approx(sum(sizes.values()))

    caps = {source: 3 * size for source, size, _ in sources}
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(caps))}
    low, high = 0.0, float(sum(caps.values()))
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], cap) for source, cap in caps.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, scale)
        )
    assert {source: target for source, _, target in sources} == pytest.approx(targets)


def test_whole_document_sampling_is_independent_of_partitioning(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, rng.randint(1, 30)), "x", rng.choice("aaaabc"))
        for n in range(300)
    ]
    docs_df = documents(spark, rows)
    weights = {"a": 1, "b": 1, "c": 1}
    mix, repartitioned_mix = (
        mix_sources(df, weights, block_words=40, shard_words=500)
        for df in (docs_df, docs_df.repartition(5))
    )
    sampled_rows = mix.rows().collect()
    assert sampled_rows == repartitioned_mix.rows().collect()
    assert set(sampled_rows) <= set(rows)
    assert {row.source for row in sampled_rows[:40]} == set("abc")
    sample_counts = Counter(row.doc_id for row in sampled_rows)
    for (target,), ledger in grouped(mix.ledger().collect(), "target").items():
        assert all(row.taken == sample_counts[row.doc_id] * row.size for row in ledger)
        for source_rows in grouped(ledger, "source").values():
            assert abs(sum(row.taken for row in source_rows) - target) <= 15.5


def test_edge_case_rows_are_counted_and_long_text_is_truncated_to_target(spark):
    long_text = " w\t" * 60_000
    rows = [(None, "a b", None, None)] * 2 + [(1, None, "x", "Z"), (2, "", "x", "a")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (3, long_text, "x", "a")])
    )
    weights = build_cyclic_weights(docs_df, (1, 2))
    assert weights == {"Z": 1, "a": 2, None: 1}
    mix = mix_sources(docs_df, weights, whole_documents=False)
    expected_ledger = [(None, 2, 4, 12.0, 6, None)] * 2 + [(1, 0, 0, 0.0, 0, "Z")]
    expected_ledger += [
        (2, 0, 60_000, 59_992.0, 0, "a"),
        (3, 60_000, 60_000, 59_992.0, 59_992, "a"),
    ]
    assert_rows(mix.ledger().drop("shards", "places"), expected_ledger)
    expected_rows = rows[:1] * 6 + [(3, long_text[: 3 * 59_992 - 1], "x", "a")]
    assert_rows(
        mix.rows(), with_conflicting_columns(documents(spark, expected_rows)).collect()
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), {"a": 1})
    assert mix.ledger().isEmpty()
    assert mix.rows().isEmpty()
