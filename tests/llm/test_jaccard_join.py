"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiloom.llm import jobs, jobs_sql
from kpiloom.llm.components import connected_components
from kpiloom.llm.divide_skip import InvertedIndex
from kpiloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from kpiloom.llm.shingles import signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    is_similar,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_matches_duckdb, assert_rows, create_df


def brute_force_jaccard_clusters(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if right not in clusters[left] and is_similar(
            shingles[left], shingles[right], threshold
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    ]


def test_report_matches_reference_sql_and_brute_force(spark, sample_dir):
    report_df = jobs.near_copies(spark, sample_dir)
    assert_matches_duckdb(report_df, sample_dir, jobs_sql.NEAR_COPIES)
    assert_rows(
        report_df,
        brute_force_jaccard_clusters(stored(sample_dir, "doc_id", "text"), 3, 0.9),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(3, 0.9, 10**6), (5, 0.8, 1500), (1, 0.5, 1500)],
)
def test_groups_match_brute_force_with_and_without_cell_splitting(
    spark, as_if_large, width, threshold, block_shingles
):
    rng = random.Random(5)
    base_texts = [generate_text(rng, size) for size in (1, 3, 5, 12, 30, 64, 130, 260)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in base_texts
        for _ in range(8)
    ]
    texts += [
        apply_random_edits(rng, base_texts[6], rng.randint(1, 7)).upper()
        for _ in range(150)
    ]
    texts += [
        f"{base_texts[5]} {generate_text(rng, rng.randint(0, 25))}" for _ in range(60)
    ]
    mutated_text = generate_text(rng, 100)
    texts += [
        mutated_text := apply_random_edits(rng, mutated_text, 2) for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 400), texts + EDGE_CASE_TEXTS * 2))
    result_df = find_near_duplicate_groups(
        documents(spark, rows), width, threshold, block_shingles
    )
    assert_rows(result_df, brute_force_jaccard_clusters(rows, width, threshold))


@pytest.mark.parametrize("count", [600, 2400])
def test_texts_just_below_threshold_are_not_replicated_across_blocks(
    spark, stored_rows, count
):
    template = generate_text(random.Random(8), 100)
    texts = [
        template + "".join(f" own{n}-{word}" for word in range(6)) for n in range(count)
    ]
    texts += [f"{text} more" for text in texts[:20]]
    row_counts = stored_rows("guests")
    docs_df = documents(spark, enumerate(texts))
    result_df = find_near_duplicate_groups(docs_df, 3, 0.9).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, [(n, n % count) for n in range(len(texts))])
    assert row_counts["guests"] == [0]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    long_text = " ".join(map(str, range(400_000)))
    expected = [
        (1, "a b c d e"),
        (1, "É"),
        (2, "é"),
        (3, long_text),
        (4, ""),
        (5, ""),
        (None, None),
    ]
    duplicates = [
        (1, "a b c d e"),
        (None, "A\tb c d"),
        (6, "e d c b a f"),
        (7, long_text + " end"),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicates + expected)),
        shingle_words=1,
    )
    assert_rows(
        result_df, with_conflicting_columns(documents(spark, expected)).collect()
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [*map(Fraction, ["9/10", "4/5", "1/3", "1"])])
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(6)
    for num_shared in [*range(1, 140)] * 8:
        num_differing = int(num_shared / threshold) - num_shared
        items = rng.integers(0, 2**64, num_shared + num_differing, np.uint64)
        num_left_only = rng.choice(
            [0, num_differing // 2, rng.integers(num_differing + 1)]
        )
        left = np.sort(items[: num_shared + num_left_only])
        right = np.sort(items[num_left_only:])
        assert set(signatures(left, threshold)) & set(signatures(right, threshold))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2), st.integers(1, 400)
)
def test_index_search_returns_candidates_meeting_min_overlap(run_sets, min_overlap):
    token_sets = [
        {50 * run + offset for run in runs for offset in range(50)} for runs in run_sets
    ]
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in token_sets])
    candidate_mask = bytearray(i % 4 > 0 for i in range(len(token_sets)))
    overlaps = [
        (i, len(tokens & token_sets[0]))
        for i, tokens in enumerate(token_sets)
        if candidate_mask[i]
    ]
    assert list(index.search(0, min_overlap, candidate_mask)) == [
        pair for pair in overlaps if pair[1] >= min_overlap
    ]


def test_connected_components_merges_long_chains_across_tasks(spark):
    nodes = random.Random(7).sample(range(10_000), 300)
    chains = [nodes[:200], nodes[200:]]
    edges_df = create_df(
        spark,
        "node long, root long",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_rows(connected_components(edges_df, links_per_task=100), expected)
