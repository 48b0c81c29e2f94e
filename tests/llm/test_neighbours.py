"""Tests for the inverted multi-index, checked against brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from kpiloom.llm import jobs
from kpiloom.llm.neighbours import Quantiser, build_index, find_nearest_neighbours
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import assert_rows, create_df, grouped


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def check_and_compute_recall(result_df, rows, query_ids, k):
    """Validate the query IDs, ranks and scores of a search result, and return its recall@k."""
    vectors = {vec_id: np.float32(vector).astype(float) for vec_id, vector in rows}
    neighbours_by_query = grouped(sorted(result_df.collect()), "query_id")
    hits = 0
    assert sorted(neighbours_by_query) == [
        (query_id,) for query_id in sorted(query_ids)
    ]
    for (query_id,), neighbours in neighbours_by_query.items():
        scores = {
            n: vector @ vectors[query_id]
            for n, vector in vectors.items()
            if n != query_id
        }
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[r.vec_id] for r in neighbours]
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(scores, key=scores.get)[-k:])
        )
    return hits / k / len(query_ids)


def test_traverse_visits_each_cell_once_by_ascending_summed_distance():
    rng = np.random.default_rng(11)
    quantiser = Quantiser(rng.random((7, 3)), rng.random((5, 2)))
    query = rng.normal(size=5)
    distances = np.add.outer(*quantiser.distances(query)).ravel()
    assert list(quantiser.traverse(query)) == np.argsort(distances).tolist()


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = stored(sample_dir, "vec_id", "embedding", table="embeddings")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert (
        check_and_compute_recall(
            jobs.embedding_neighbours(spark, sample_dir), rows, query_ids, 20
        )
        >= 0.9
    )


def test_recall_holds_for_non_probe_queries_and_skewed_cell_is_split(
    spark, as_if_large
):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(3000, 15)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[2000:] = vectors[0] / 50
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        create_vectors_df(spark, rows), sample_rows=500, shard_entries=200
    )
    assert index.entries.count() == 3000
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 300
    )
    queries_df = create_vectors_df(spark, rows[1:400])
    result_df = find_nearest_neighbours(
        index, queries_df, k=10, probe_queries=60, block_queries=150
    )
    assert 0.9 <= check_and_compute_recall(result_df, rows, range(1, 400), 10) < 1


def test_scores_do_not_exceed_cell_upper_bounds():
    rng = np.random.default_rng(13)
    quantiser = Quantiser(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    cells = quantiser.cells(vectors := rng.normal(size=(99, 5)))
    for query in (*vectors, *rng.normal(size=(99, 5))):
        upper_bounds = quantiser.ceilings(
            query, cells, quantiser.residuals(vectors, cells)
        )
        assert (vectors @ query <= upper_bounds).all()


def test_fraction_of_shards_searched_decreases_as_clustered_index_grows(
    spark, stored_rows
):
    rng = np.random.default_rng(14)
    row_counts = stored_rows("visits")
    fractions = []
    for num_vectors in (2000, 8000):
        centres = rng.normal(size=(num_vectors // 100, 16))
        vectors = (
            np.repeat(centres, 100, axis=0) + rng.normal(size=(num_vectors, 16)) / 8
        )
        rows = list(
            enumerate((vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist())
        )
        index = build_index(create_vectors_df(spark, rows), shard_entries=250)
        queries = rows[:: num_vectors // 80]
        result_df = find_nearest_neighbours(index, create_vectors_df(spark, queries))
        assert check_and_compute_recall(result_df, rows, dict(queries), 20) >= 0.9
        full_scan_visits, *search_visits = row_counts.pop("visits")
        fractions.append(sum(search_visits) / full_scan_visits)
    assert fractions[1] < min(0.6 * fractions[0], 0.25)


def test_upper_bounds_prune_shard_visits_without_changing_results(spark, stored_rows):
    rng = np.random.default_rng(15)
    row_counts = stored_rows("visits")
    rows = list(
        enumerate((rng.normal(size=(3000, 4)) * rng.lognormal(size=(3000, 1))).tolist())
    )
    index = build_index(create_vectors_df(spark, rows), shard_entries=30)
    queries_df = create_vectors_df(spark, rows[:150])
    unbounded_index = replace(
        index, layout=replace(index.layout, radii=index.layout.radii + math.inf)
    )
    result_df, expected_df = (
        find_nearest_neighbours(idx, queries_df, 3, 1.0)
        for idx in (index, unbounded_index)
    )
    assert_rows(result_df, expected_df.collect())
    _, _, bounded_visits, _, _, unbounded_visits = row_counts["visits"]
    assert bounded_visits < 0.8 * unbounded_visits


def test_dimension_mismatch_raises_error_with_vector_counts(spark):
    rows_2d = [(1, [1, 0]), (2, [0, 1])]
    rows_3d = [(3, [1, 1, 1])]
    with pytest.raises(ValueError, match="2 of length 2, 1 of length 3"):
        build_index(create_vectors_df(spark, rows_2d + rows_3d))
    with pytest.raises(
        ValueError, match="1 queries have 3 components, but the index 2"
    ):
        find_nearest_neighbours(
            build_index(create_vectors_df(spark, rows_2d)),
            create_vectors_df(spark, rows_3d),
        )


def test_invalid_vectors_are_ignored_and_ties_are_broken_by_smaller_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [(3, [1, 0]), (3, [1, 0]), (2, [1, 0]), (1, [-2, 5]), (None, [9, 9])]
    vectors_df = create_vectors_df(
        spark, rows + list(enumerate(invalid_vectors, start=10))
    )
    expected = [(1, 1, 2, -2.0), (1, 2, 3, -2.0), (2, 1, 3, 1.0), (2, 2, 1, -2.0)]
    expected += [(3, 1, 2, 1.0), (3, 2, 1, -2.0)]
    assert_rows(find_nearest_neighbours(build_index(vectors_df), vectors_df), expected)


def test_empty_index_or_queries_return_empty_result(spark):
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).isEmpty()
    assert find_nearest_neighbours(build_index(single_row_df), empty_df).isEmpty()
