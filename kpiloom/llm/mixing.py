"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order, repeated up to the source's
target, and split into blocks with a fixed word count. This gives each source an exact block quota.
A binary tree recursively splits the quotas with hypergeometric draws, so each output shard gets the
composition that a global shuffle of all blocks would give it, and can compute it independently.
Shards then select disjoint blocks through a permutation and shuffle their documents locally.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions.literals import create_literal_df
from kpiloom.llm.arrays import concat_ranges
from kpiloom.llm.documents import row_as_struct, text_or_empty
from kpiloom.llm.workspace import Workspace
from kpiloom.operators.joins import join_groups
from kpiloom.operators.running import with_running_sums

Weights = Mapping[str | None, float]

# Capped because each shard traverses the tree with one count per source, and the source table is
# broadcast.
MAX_SOURCES = 100_000
SOURCE_STRUCT_TYPE = (
    "struct<source string, stream int, source_size long, target double, quota long>"
)


@dataclass(frozen=True)
class MixPlan:
    """Numbered ``documents`` and the ``draws`` that assign them to the output ``shards``."""

    documents: DataFrame
    draws: DataFrame
    shards: int

    def ledger(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words ``taken``.

        ``shards`` and ``places`` give the shard and position of each draw, in training order.
        """
        draws = F.sort_array(F.collect_list(F.struct("shard", "place"))).alias("draws")
        draws_per_doc = self.draws.groupBy("number").agg(
            F.sum("words").alias("taken"), draws
        )
        return self.documents.join(draws_per_doc, "number", "left").selectExpr(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "coalesce(draws.shard, array()) AS shards",
            "coalesce(draws.place, array()) AS places",
        )

    def rows(self) -> DataFrame:
        """Return the mix in training order, shard by shard, with one input row per draw."""
        prefix_pattern = F.format_string(r"^(?:\s*+\S++){%d}+", "words")
        truncated_text = F.regexp_substr("row.text", prefix_pattern)
        text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
            F.col("row.text")
        )
        num_partitions = int(
            self.draws.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            self.documents.join(self.draws, "number")
            .select("shard", "place", F.col("row").withField("text", text).alias("row"))
            .repartitionById(
                min(self.shards, num_partitions), F.col("shard").cast("int")
            )
            .sortWithinPartitions("shard", "place")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    whole_documents: bool = True,
    block_words: int = 4096,
    shard_words: int = 2**21,
    seed: int = 0,
    carried: Sequence[str] | None = None,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, divided among sources by weight.

    No document is drawn more than ``max_repeats`` times; see ``compute_source_targets``. Each
    source stops at the document boundary closest to its target. If ``whole_documents`` is false,
    the last document is truncated instead, so that the target word count is met exactly.

    A null source is treated like any other, and sources without a weight are not sampled. Texts
    without words are never drawn. Every row counts as a document, even with a null or duplicate id.
    All columns are kept unless ``carried`` names a subset. The mix depends on the seed, but not on
    the input partitioning. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    workspace = Workspace(docs.sparkSession, "mixing")
    documents = workspace.save(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("source").cast("string"),
            F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
            (F.struct(*carried) if carried else row_as_struct(docs)).alias("row"),
        ),
        "documents",
    )
    sizes = dict(_collect_per_source(documents.groupBy("source").agg(F.sum("size"))))
    targets = compute_source_targets(sizes, weights, share, max_repeats)
    quotas = [round(targets[source]) for source in sizes]
    sources = [
        dict(
            source=name,
            stream=i,
            source_size=size,
            target=float(targets[name]),
            quota=quotas[i],
        )
        for i, (name, size) in enumerate(sizes.items())
    ]
    sources = F.broadcast(
        create_literal_df(workspace.spark, sources, SOURCE_STRUCT_TYPE)
    )
    documents = join_groups(documents, sources, ["source"])

    block_counts = [-(-quota // block_words) for quota in quotas]
    num_shards = sum(quotas) // shard_words + 1
    assignments = _assign_blocks_to_shards(
        workspace.spark, block_counts, num_shards, seed
    )
    draws = _build_source_streams(documents, max_repeats, whole_documents, block_words)
    # Spark estimates only one assignment row per shard, and would broadcast them without the hint.
    draws = draws.join(assignments.hint("shuffle_hash"), ["stream", "block"])
    shard_window = Window.partitionBy("shard").orderBy("lot", "stream", "block")
    position = (F.row_number().over(shard_window) - 1).alias("place")
    draws = workspace.save(draws.select("number", "words", "shard", position), "draws")
    return MixPlan(documents, draws, num_shards)


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = [
        row.source for row in _collect_per_source(docs.select("source").distinct())
    ]
    return dict(zip(sources, cycle(pattern)))


def compute_source_targets(
    sizes: Mapping[str | None, int], weights: Weights, share: float, max_repeats: int
) -> dict[str | None, Fraction]:
    """Divide the word budget among sources by weight.

    Each target is capped at ``max_repeats`` times the source's size, and any excess is
    redistributed to the remaining sources.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def compute_shard_quota(
    block_counts: Sequence[int], num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    Each tree node is seeded by its shard range, so all shards under it reproduce the same draw.
    """
    total = sum(block_counts)
    quota = np.array(block_counts, np.int64)
    offsets = np.zeros_like(quota)
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_quota = hypergeometric_draw(
            np.random.default_rng([seed, low, high]), quota, left_size
        )
        if shard < middle:
            quota, high = left_quota, middle
        else:
            offsets = offsets + left_quota
            quota = quota - left_quota
            low = middle
    return offsets, quota


def hypergeometric_draw(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement and return the count per category.

    Works for any population size. Each iteration adds or removes items independently, with the
    probability that reaches ``sample_size`` in expectation. All items are treated symmetrically, so
    the sample is uniform once it has the right size. Each iteration reduces the size error to about
    its square root.
    """
    drawn = np.zeros_like(counts)
    while size_error := sample_size - int(drawn.sum()):
        pool = counts - drawn if size_error > 0 else drawn
        drawn += np.sign(size_error) * rng.binomial(pool, abs(size_error) / pool.sum())
    return drawn


def _build_source_streams(
    documents: DataFrame, max_repeats: int, whole_documents: bool, block_words: int
) -> DataFrame:
    """Return each occurrence of a document in its source's stream, with the block it starts in."""
    non_empty_docs = documents.filter("size > 0").drop("row", "source", "target")
    start = F.expr("epoch * source_size + running_size - size")
    remaining_quota = F.col("quota") - start
    whole_doc_words = F.when(2 * remaining_quota >= F.col("size"), F.col("size"))
    return (
        with_running_sums(non_empty_docs, ["stream"], ["lot", "number"], ["size"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select(
            "number",
            "stream",
            F.call_function("div", start, F.lit(block_words)).alias("block"),
            (
                whole_doc_words if whole_documents else F.least("size", remaining_quota)
            ).alias("words"),
            F.xxhash64("lot", "stream", start).alias("lot"),
        )
        .filter("words > 0")
    )


def _assign_blocks_to_shards(
    spark: SparkSession, block_counts: list[int], num_shards: int, seed: int
) -> DataFrame:
    """Assign each block to a shard. A source's n-th draw is block ``(step * n + shift) % count``."""
    counts = np.maximum(np.array(block_counts, np.int64), 1)
    steps, shifts = np.random.default_rng(seed).integers(
        1, 2**31, (2, len(block_counts))
    )
    while (has_common_factor := np.gcd(steps, counts) > 1).any():
        steps += has_common_factor

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, quota = compute_shard_quota(
                    block_counts, num_shards, shard, seed
                )
                stream = np.repeat(np.arange(len(quota), dtype=np.int32), quota)
                first_block = (
                    (steps.astype(object) * offsets + shifts) % counts
                ).astype(np.int64)
                block = (
                    first_block[stream] + steps[stream] * concat_ranges(0, quota)
                ) % counts[stream]
                yield pa.record_batch(
                    {
                        "stream": stream,
                        "block": block,
                        "shard": np.full(len(block), shard),
                    }
                )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "stream int, block long, shard long"
    )


def _collect_per_source(df: DataFrame) -> list:
    rows = df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    return rows
