"""Approximate maximum inner product search using an inverted multi-index.

The two halves of a vector are quantised separately, so ``K`` centroids per half give ``K * K``
cells. The distance from a query to a cell is the sum of its distances to the two centroids, where
distance is the negated inner product. Cells are traversed nearest first using a heap, and their
entries are reranked by exact score. See Babenko and Lempitsky, "The Inverted Multi-Index"
(CVPR 2012).

Cells are ordered by locality and partitioned into equal-sized shards, which also splits skewed
cells. A query is routed only to the shards containing the cells it visits. The first pass searches
the nearest few cells; the second prunes every cell whose radius bound shows that it cannot improve
on the first-pass results.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.llm.arrays import lengths_to_offsets, concat_ranges
from kpiloom.llm.workspace import Workspace
from kpiloom.operators.joins import lookup_join, plan_join

logger = logging.getLogger(__name__)

MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 12
KMEANS_ITERATIONS = 10
ROWS_PER_BATCH = 2048
POWER_ITERATIONS = 8
# Number of entries reranked in the first pass, per requested neighbour.
INITIAL_SEARCH_DEPTH = 4
# Bounds are widened by this fraction of the vector norm to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-9
VISIT_SCHEMA = "query_id long, shard long, first_place long, visited binary"
MATCH_SCHEMA = "query_id long, vec_id long, cell long, score double"


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser with one set of centroids for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = _split_halves(vectors)
        return _assign_nearest_centroids(first, self.first) * len(
            self.second
        ) + _assign_nearest_centroids(second, self.second)

    def residuals(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the distance from each vector half to its centroid."""
        centroids = (
            self.first[cells // len(self.second)],
            self.second[cells % len(self.second)],
        )
        norms = (
            np.linalg.norm(half - centroid, axis=1)
            + ROUNDING_TOLERANCE * np.linalg.norm(half, axis=1)
            for half, centroid in zip(_split_halves(vectors), centroids)
        )
        return np.stack(list(norms))

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = _split_halves(query)
        return -self.first @ first, -self.second @ second

    def ceilings(
        self, query: np.ndarray, cells: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the Cauchy-Schwarz upper bound on the score of any entry in each cell."""
        (first_dists, second_dists), (i, j) = self.distances(query), np.divmod(
            cells, len(self.second)
        )
        norms = np.array([np.linalg.norm(half) for half in _split_halves(query)])
        return norms @ radii - first_dists[i] - second_dists[j]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending total distance. The heap holds only the grid's frontier."""
        first_dists, second_dists = (
            sorted(zip(d.tolist(), count())) for d in self.distances(query)
        )
        heap = [(first_dists[0][0] + second_dists[0][0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield first_dists[i][1] * len(second_dists) + second_dists[j][1]
            if j + 1 < len(second_dists):
                heappush(heap, (first_dists[i][0] + second_dists[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first_dists):
                heappush(heap, (first_dists[i + 1][0] + second_dists[0][0], i + 1, 0))


@dataclass(frozen=True)
class CellLayout:
    """Per-cell metadata: entry count, radius of each half, and position in storage order."""

    sizes: np.ndarray
    radii: np.ndarray
    places: np.ndarray
    shard_entries: int

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each cell in storage order, followed by the total entry count."""
        return lengths_to_offsets(self.sizes[np.argsort(self.places)])


@dataclass(frozen=True)
class MultiIndex:
    """Materialised ``entries`` (``vec_id, embedding, cell, place, shard``) and routing metadata."""

    entries: DataFrame
    quantiser: Quantiser
    layout: CellLayout


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, shard_entries: int = 8192
) -> MultiIndex:
    """Index valid ``vec_id`` and ``embedding`` rows, fitting centroids on ``sample_rows`` of them.

    Vectors that are null or all zero, contain a null or non-finite component, or have a null id are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Mixed dimensions raise a
    ``ValueError`` listing the row count for each. Other columns are ignored, and empty input
    produces an index that returns no matches.
    """
    spark = vectors.sparkSession
    workspace = Workspace(spark, "multi-index")
    valid_df = workspace.save(_filter_valid_vectors(vectors), "usable")
    dimensions, num_vectors = _get_dimensions_and_count(valid_df) or (1, 0)
    sample = _to_matrix(
        _sample_vectors(valid_df, num_vectors, sample_rows).toArrow()["embedding"],
        dimensions,
    )
    num_centroids = min(math.isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    quantiser = Quantiser(
        *(_fit_k_means(half, num_centroids) for half in _split_halves(sample))
    )

    def quantise(embeddings: pa.Array) -> pa.Array:
        cells = quantiser.cells(points := _to_matrix(embeddings, dimensions))
        fields = [cells, *quantiser.residuals(points, cells)]
        return pa.StructArray.from_arrays(fields, ["cell", "first", "second"])

    assignment = F.arrow_udf(quantise, "cell long, first double, second double")(
        "embedding"
    )
    quantised_df = workspace.save(
        valid_df.withColumn("found", assignment).select(*valid_df, "found.*"), "celled"
    )
    cell_stats = (
        quantised_df.groupBy("cell")
        .agg(F.count("*"), F.max("first"), F.max("second"))
        .toArrow()
    )
    cells, *stat_columns = (column.to_numpy() for column in cell_stats.columns)
    dense_stats = np.zeros((3, len(quantiser.first) * len(quantiser.second)))
    dense_stats[:, cells] = stat_columns
    sizes = dense_stats[0].astype(np.int64)
    shard_entries = num_vectors // (num_vectors // shard_entries + 1) + 1
    positions = np.argsort(_order_cells_by_locality(quantiser, sizes, shard_entries))
    layout = CellLayout(sizes, dense_stats[1:], positions, shard_entries)

    cell_lookup = {
        "place": positions,
        "size": sizes,
        "start": layout.offsets[positions],
    }
    cell_lookup = spark.createDataFrame(
        pa.table({"cell": np.arange(len(sizes)), **cell_lookup})
    )
    shard = F.expr(
        f"(start + pmod(xxhash64(vec_id, cell), size)) DIV {shard_entries} AS shard"
    )
    entries = quantised_df.join(F.broadcast(cell_lookup), "cell")[
        "vec_id", "embedding", "cell", "place", shard
    ]
    return MultiIndex(workspace.finish(entries), quantiser, layout)


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    probe_queries: int = 256,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision inner products. Ties are broken by the smaller id, and an
    entry with the same id as the query is excluded. Queries are validated as in ``build_index``.

    The rerank depth is calibrated empirically: up to ``probe_queries`` queries are first answered
    by brute force, and all queries then use the depth that sample needed to reach ``recall``.
    Each task holds one shard and about ``block_queries`` queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    workspace = Workspace(queries.sparkSession, "search")
    dimensions = index.quantiser.dimensions
    queries = _filter_valid_vectors(
        queries if index.layout.sizes.any() else queries.limit(0)
    )
    queries = workspace.save(queries.withColumn("floor", F.lit(-math.inf)), "queries")
    query_dimensions, num_queries = _get_dimensions_and_count(queries) or (
        dimensions,
        0,
    )
    if query_dimensions != dimensions:
        raise ValueError(
            f"{num_queries} queries have {query_dimensions} components, but the index {dimensions}"
        )
    probes = workspace.save(
        _sample_vectors(queries, num_queries, probe_queries), "probes"
    )
    depth = _calibrate_rerank_depth(index, probes, k, recall)

    initial_depth = min(INITIAL_SEARCH_DEPTH * k, depth)
    matches = _top_k_matches(
        _search(index, queries, k, range(initial_depth), block_queries), k
    )
    if initial_depth < depth:
        matches = workspace.save(matches, "opening")
        kth_scores = matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score"
        )
        queries = queries.join(kth_scores, "vec_id", "left")
        queries = workspace.save(
            queries.withColumn("floor", F.nvl("score", "floor")), "floors"
        )
        second_pass_matches = _search(
            index, queries, k, range(initial_depth, depth), block_queries
        )
        matches = _top_k_matches(matches.drop("rank").union(second_pass_matches), k)
    return matches.select("query_id", "rank", "vec_id", "score")


def _get_dimensions_and_count(vectors: DataFrame) -> tuple[int, int] | None:
    """Return the vectors' common dimension and row count, or None if there are no rows."""
    counts = vectors.groupBy(F.size("embedding")).count().collect()
    if len(counts) > 1:
        summary = ", ".join(
            f"{num_rows} of length {length}" for length, num_rows in sorted(counts)
        )
        raise ValueError(f"Vectors must have one length, but there are {summary}")
    return tuple(counts[0]) if counts else None


def _order_cells_by_locality(
    quantiser: Quantiser, sizes: np.ndarray, shard_entries: int
) -> np.ndarray:
    """Order cells by recursive bisection along the principal axis until each part fits a shard."""
    ordered = []
    stack = [np.flatnonzero(sizes == 0), np.flatnonzero(sizes)]
    while stack:
        cells = stack.pop()
        num_shards = round(sizes[cells].sum() / shard_entries)
        if num_shards < 2 or len(cells) < 2:
            ordered.append(cells)
            continue
        cells = cells[
            np.argsort(
                _project_on_principal_axis(quantiser, cells, sizes[cells]),
                kind="stable",
            )
        ]
        cumulative_sizes = np.cumsum(sizes[cells])
        split = (
            np.abs(
                cumulative_sizes[:-1]
                - cumulative_sizes[-1] * (num_shards // 2) / num_shards
            ).argmin()
            + 1
        )
        stack += [cells[split:], cells[:split]]
    return np.concatenate(ordered)


def _project_on_principal_axis(
    quantiser: Quantiser, cells: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Project cell centres onto their first principal axis without materialising the centres."""
    halves = []
    codebooks = (quantiser.first, quantiser.second)
    for centroids, codes in zip(codebooks, np.divmod(cells, len(quantiser.second))):
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        halves.append((centroids[unique_codes], inverse))
    scores = np.random.default_rng(0).normal(size=len(cells))
    for _ in range(POWER_ITERATIONS):
        weighted_scores = weights * (scores - np.average(scores, weights=weights))
        scores = sum(
            (codebook @ (np.bincount(codes, weighted_scores) @ codebook))[codes]
            for codebook, codes in halves
        )
        scores /= np.abs(scores).max() or 1
    return scores


def _calibrate_rerank_depth(
    index: MultiIndex, probes: DataFrame, k: int, recall: float
) -> int:
    """Return the number of entries to rerank for the probe queries to reach the target recall."""
    sizes = index.layout.sizes
    total_entries = int(index.layout.sizes.sum())
    ground_truth = (
        _top_k_matches(
            _search(index, probes, k, range(total_entries), ROWS_PER_BATCH), k
        )
        .groupBy(F.col("query_id").alias("vec_id"))
        .agg(F.collect_list("cell").alias("cells"))
        .join(probes, "vec_id")
    )
    required_depths = []
    for probe in ground_truth.collect():
        distance = np.add.outer(
            *index.quantiser.distances(np.array(probe.embedding))
        ).ravel()
        required_depths += [
            sizes[distance <= distance[c]].sum() - sizes[c] + 1 for c in probe.cells
        ]
    depth = max(
        k + 1, int(np.quantile(required_depths or [0], recall, method="higher"))
    )
    logger.info(
        "Reranking %d of %d entries reaches a recall of %.2f",
        depth,
        total_entries,
        recall,
    )
    return depth


def _search(
    index: MultiIndex, queries: DataFrame, k: int, depths: range, block_queries: int
) -> DataFrame:
    """Return each query's top ``k`` per shard, from cells its traversal enters within ``depths``.

    Each shard is replicated once per block of queries routed to it; unvisited shards are skipped.
    """
    quantiser, layout = index.quantiser, index.layout

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _route_queries(batches, quantiser, layout, depths)

    def rerank(visits: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(visits, entries, quantiser.dimensions, k)

    workspace = Workspace(queries.sparkSession, "visits")
    routed = queries.repartition(queries.count() // block_queries + 1).mapInArrow(
        route, VISIT_SCHEMA
    )
    visits = workspace.save(routed, "visits")
    block_counts = visits.groupBy("shard").agg(
        F.ceil(F.count("*") / block_queries).alias("blocks")
    )
    block_counts = workspace.save(block_counts, "loads")
    plan = plan_join(visits, block_counts, ["shard"])
    visits = (
        lookup_join(visits, block_counts, ["shard"], spread="query_id", plan=plan)
        .join(queries.selectExpr("vec_id AS query_id", "embedding"), "query_id")
        .withColumn("block", F.expr("pmod(xxhash64(query_id), blocks)"))
    )
    # Re-alias the columns: they are ambiguous if one DataFrame feeds both sides of a cogroup.
    block_counts = block_counts.toDF("shard", "copies")
    entries = lookup_join(
        index.entries, block_counts, ["shard"], spread="vec_id", plan=plan
    )
    entries = entries.withColumn("block", F.expr("explode(sequence(0, copies - 1))"))
    group_keys = "shard", "block"
    return (
        visits.groupBy(*group_keys)
        .cogroup(entries.groupBy(*group_keys))
        .applyInArrow(rerank, MATCH_SCHEMA)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    quantiser: Quantiser,
    layout: CellLayout,
    depths: range,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with a bitmap of the cells to visit there."""
    offsets = layout.offsets
    sizes = layout.sizes.tolist()
    shard_size = layout.shard_entries
    for batch in batches:
        visits = []
        queries = _to_matrix(batch["embedding"], quantiser.dimensions)
        for row, query in zip(batch.select(["vec_id", "floor"]).to_pylist(), queries):
            cells = _get_visited_cells(quantiser.traverse(query), sizes, depths)
            upper_bounds = quantiser.ceilings(query, cells, layout.radii[:, cells])
            positions = np.sort(layout.places[cells[~(upper_bounds < row["floor"])]])
            first_shards = offsets[positions] // shard_size
            last_shards = (offsets[positions + 1] - 1) // shard_size
            for shard in np.unique(
                concat_ranges(first_shards, last_shards - first_shards + 1)
            ).tolist():
                shard_positions = positions[
                    last_shards.searchsorted(shard) : first_shards.searchsorted(
                        shard, "right"
                    )
                ]
                bitmap = np.packbits(
                    np.bincount(shard_positions - shard_positions[0])
                ).tobytes()
                visits.append((row["vec_id"], shard, int(shard_positions[0]), bitmap))
            if len(visits) >= ROWS_PER_BATCH:
                yield _build_visit_batch(visits)
                visits = []
        if visits:
            yield _build_visit_batch(visits)


def _build_visit_batch(visits: list[tuple]) -> pa.RecordBatch:
    names = ["query_id", "shard", "first_place", "visited"]
    return pa.record_batch([*map(pa.array, zip(*visits))], names)


def _get_visited_cells(
    traversal: Iterator[int], sizes: list[int], depths: range
) -> np.ndarray:
    """Return the non-empty cells entered while the cumulative entry count is within ``depths``."""
    visited, depth = [], 0
    for cell in traversal:
        if sizes[cell] and depth in depths:
            visited.append(cell)
        if (depth := depth + sizes[cell]) >= depths.stop:
            break
    return np.array(visited, np.int64)


def _rerank(visits: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's top ``k`` entries among the cells it visits in one shard."""
    vectors, queries = (
        _to_matrix(table["embedding"], dimensions) for table in (entries, visits)
    )
    ids, cells, positions = (
        entries[name].to_numpy() for name in ("vec_id", "cell", "place")
    )
    matches = [(ids[:0], ids[:0], cells[:0], np.zeros(0))]
    for visit, query in zip(visits.drop("embedding").to_pylist(), queries):
        # Pad both ends with a zero byte so that out-of-range positions clip to False.
        mask = np.unpackbits(
            np.frombuffer(b"\0%b\0" % visit["visited"], np.uint8)
        ).view(bool)
        is_visited = mask.take(positions - visit["first_place"] + 8, mode="clip")
        rows = np.flatnonzero(is_visited & (ids != visit["query_id"]))
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        if len(rows) > k:
            is_candidate = scores >= np.partition(scores, -k)[-k]
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        query_ids = np.full(len(top_k), visit["query_id"])
        matches.append((query_ids, ids[rows[top_k]], cells[rows[top_k]], scores[top_k]))
    return pa.table(
        [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "cell", "score"]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter(
            F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` vectors, prefiltering by id hash before the sort and limit."""
    sample_key = F.pmod(F.xxhash64("vec_id"), 2**40) / 2**40
    return (
        vectors.filter(sample_key * total_rows <= 2 * max_rows + 20)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first ``k`` distinct points of a shuffled sample."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    distinct_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[distinct_indices[:k]]
    for _ in range(KMEANS_ITERATIONS):
        labels = _assign_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        np.divide(sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0)
    return centroids
