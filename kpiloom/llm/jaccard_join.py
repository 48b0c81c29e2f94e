"""Exact Jaccard self-join on word n-grams, using T-occurrence search to group near-duplicates.

Identical shingle sets are deduplicated first. Sets that share a signature are then assigned to the
same cell (a candidate bucket) with no false negatives, and each cell's inverted lists are searched
with DivideSkip. A cell too large for one task is split into blocks, and searching within them links
most of its members. A member left outside the cell's largest component is then compared only with
the blocks in which another component contains one of its rarest shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kpiloom.llm.arrays import lengths_to_offsets, slice_by_bytes, split_batches
from kpiloom.llm.components import EDGE_SCHEMA, connected_components
from kpiloom.llm.divide_skip import merge_similar_sets
from kpiloom.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    doc_id_from_key,
    parse_similarity_threshold,
    row_as_struct,
)
from kpiloom.llm.shingles import shingle_sets, signatures
from kpiloom.llm.workspace import Workspace
from kpiloom.operators.joins import lookup_join

SKETCH_SCHEMA = (
    f"key {DOCUMENT_KEY_TYPE}, n_shingles long, digest binary, signatures array<long>"
)
SHINGLE_SET_SCHEMA = "node long, shingles array<long>"
TEXT_BYTES_PER_BATCH = 2**21
# Each search scans every set in its block, so cap the number of sets even when they are tiny.
SETS_PER_BLOCK = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id) per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``; see ``shingle_sets``. Texts that are null or have no words are never linked. Null
    ids sort last, rows with the same id but different texts are separate documents, duplicate rows
    each get the same result, and other columns are ignored. A task indexes about ``block_shingles``
    shingles at a time; this setting does not affect the result.
    """
    representatives = _JaccardJoin(
        docs, shingle_words, threshold, block_shingles
    ).keepers()
    id_columns = {
        "doc_id": doc_id_from_key("key"),
        "component_id": doc_id_from_key("keeper"),
    }
    return representatives.withColumns(id_columns).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**19,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per ``find_near_duplicate_groups`` group."""
    representatives = _JaccardJoin(
        docs, shingle_words, threshold, block_shingles
    ).keepers()
    return (
        docs.select(document_key().alias("key"), row_as_struct(docs).alias("row"))
        .join(representatives.filter("key = keeper"), "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


class _JaccardJoin:
    """Stages of the self-join. A ``node`` represents all documents with the same shingle set."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_shingles: int
    ):
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        self._docs = docs.select(document_key().alias("key"), "text")
        self._measure = shingle_words, parse_similarity_threshold(threshold)
        self._weight = F.col("n_shingles") / block_shingles + 1 / SETS_PER_BLOCK
        self._work = Workspace(docs.sparkSession, "jaccard-join")

    def keepers(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``keeper`` (its group's smallest key)."""
        workspace = self._work
        similarity_params = self._measure
        sketches = self._docs.mapInArrow(
            lambda batches: _compute_sketches(batches, *similarity_params),
            SKETCH_SCHEMA,
        )
        sketches = workspace.save(sketches, "sketches")
        nodes = workspace.save(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("key").alias("key"))
            .withColumn("node", F.monotonically_increasing_id()),
            "nodes",
        )
        members = self._cell_members(sketches, nodes)
        candidates = nodes.join(members, "node", "semi").select("key", "node")
        texts = (
            self._docs.join(candidates, "key")
            .dropDuplicates(["key"])
            .select("node", "text")
        )
        texts = workspace.save(texts, "texts")

        components = workspace.save(
            _with_roots(nodes, self._link(members, texts)), "grouped"
        )
        min_keys = components.groupBy("root").agg(F.min("key").alias("keeper"))
        representatives = workspace.attach(
            components, min_keys, "first", "root", spread="node"
        )["digest", "keeper"]
        representatives = workspace.attach(
            sketches, representatives, "kept", "digest", spread="key", how="left"
        )
        return workspace.finish(
            representatives.selectExpr(
                "key", "n_shingles", "nvl(keeper, key) AS keeper"
            )
        )

    def _cell_members(self, sketches: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the cells that each node belongs to, with the number of ``blocks`` per cell.

        Nodes that share a signature go to the cell keyed by their smallest digest hash.
        Near-duplicates share most signatures, so a text is shuffled to a few cells instead of once
        per signature.
        """
        workspace = self._work
        digest_hash = F.xxhash64("digest").alias("name")
        postings = sketches.select(digest_hash, "signatures").select(
            "name", F.explode("signatures").alias("signature")
        )
        shared_signatures = (
            postings.groupBy("signature")
            .agg(F.min("name").alias("cell"), F.max("name").alias("last"))
            .filter("cell < last")
        )
        cells = workspace.save(
            workspace.attach(
                postings,
                shared_signatures.drop("last"),
                "shared",
                "signature",
                spread="name",
            )
            .select("cell", "name")
            .distinct()
            .join(nodes.select(digest_hash, "node", "n_shingles"), "name"),
            "cells",
        )
        block_counts = cells.groupBy("cell").agg(
            F.ceil(F.sum(self._weight)).alias("blocks")
        )
        members = workspace.attach(
            cells,
            block_counts.filter("blocks > 1"),
            "large",
            "cell",
            "node",
            how="left",
        )
        return workspace.save(members.fillna({"blocks": 1}), "members")

    def _link(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the component root of every linked node.

        The node whose hash keys a cell is replicated to all of that cell's blocks to connect them.
        """
        replica_blocks = F.when(
            F.col("name") == F.col("cell"), _index_sequence("blocks")
        )
        assignments = members.withColumn(
            "block", F.explode(replica_blocks.otherwise(F.array(_assigned_block())))
        )
        assignments = assignments.withColumns({"root": F.col("node"), "turn": F.lit(0)})
        roots = connected_components(self._search(assignments, texts, "links"))
        if members.filter("blocks > 1").isEmpty():
            return roots

        workspace = self._work
        split_members = workspace.save(
            _with_roots(members.filter("blocks > 1"), roots), "split"
        )
        unresolved_cells = (
            split_members.groupBy("cell", "root")
            .agg(F.sum(self._weight).alias("weight"))
            .groupBy("cell")
            .agg(F.max_by("root", "weight").alias("main"), F.count("*").alias("groups"))
            .filter("groups > 1")
        )
        split_members = workspace.attach(
            split_members, unresolved_cells, "unsettled", "cell", spread="node"
        )
        split_members = workspace.save(
            split_members.withColumn("block", _assigned_block()), "unsettled-members"
        )
        if split_members.isEmpty():
            return roots
        shingle_words = self._measure[0]
        unresolved_texts = texts.join(split_members, "node", "semi")
        sets = workspace.save(
            unresolved_texts.mapInArrow(
                lambda batches: _hash_shingles(batches, shingle_words),
                SHINGLE_SET_SCHEMA,
            ),
            "sets",
        )
        cross_block_edges = self._search(
            self._visits(split_members, sets), sets, "bridges"
        )
        if cross_block_edges.isEmpty():
            return roots
        merged_roots = connected_components(cross_block_edges)
        remapped = roots.join(merged_roots.toDF("root", "new_root"), "root", "left")
        return (
            remapped.selectExpr("node", "nvl(new_root, root) AS root")
            .union(merged_roots)
            .distinct()
        )

    def _visits(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Assign probe nodes to the other blocks in which they may have a match.

        A block's probes are split into bounded batches (``turn``), and the block's own members are
        replicated to each batch.

        Candidates come from prefix filtering: of two similar sets, one has a shingle in its short
        prefix that is in the other's long prefix. A probe's short-prefix shingles therefore match
        either kind of prefix, while its remaining shingles match only short prefixes.
        """
        workspace = self._work
        tokens = workspace.save(members.join(self._prefixes(sets), "node"), "tokens")
        prefix_kinds = F.expr(
            "explode(if(is_short, array(true, false), array(false))) AS short_only"
        )
        prefix_index = (
            tokens.select("*", prefix_kinds)
            .groupBy(F.xxhash64("cell", "shingle", "short_only").alias("wish"), "block")
            .agg(F.min("root").alias("low"), F.max("root").alias("high"))
            .withColumnRenamed("block", "host_block")
        )
        join_key = F.xxhash64("cell", "shingle", ~F.col("is_short"))
        probe_tokens = tokens.filter("root != main").withColumn("wish", join_key)
        probes = workspace.save(
            workspace.attach(
                probe_tokens, prefix_index, "offers", "wish", spread="node"
            )
            .filter("host_block != block AND (low != root OR high != root)")
            .select(
                "cell", F.col("host_block").alias("block"), "node", "root", "n_shingles"
            )
            .distinct(),
            "guests",
        )
        block_keys = ["cell", "block"]
        batch_counts = probes.groupBy(block_keys).agg(
            F.ceil(F.sum(self._weight)).alias("turns")
        )
        batch_counts = workspace.save(batch_counts, "turns")
        probes, block_members = (
            lookup_join(side, batch_counts, block_keys, spread="node")
            for side in (probes, members)
        )
        probes = probes.withColumn("turn", F.pmod(F.xxhash64("node"), F.col("turns")))
        block_members = block_members.withColumn(
            "turn", F.explode(_index_sequence("turns"))
        )
        return probes.union(block_members.select(probes.columns))

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix of rarest shingles, omitting those that no other set contains.

        ``is_short`` marks the shingles that are also in the short prefix.
        """
        numerator, denominator = self._measure[1].as_integer_ratio()
        postings = sets.selectExpr("node", "bigint(size(shingles)) AS n", "shingles")
        postings = postings.selectExpr("node", "n", "explode(shingles) AS shingle")
        shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        return (
            self._work.attach(
                postings, shared_shingles, "frequencies", "shingle", spread="node"
            )
            .withColumn("place", F.col("n") - F.row_number().over(frequency_window))
            .filter(f"place * {denominator} <= n * {denominator - numerator}")
            .selectExpr(
                "node",
                "shingle",
                f"place * {denominator + numerator} <= n * {denominator - numerator} AS is_short",
            )
        )

    def _search(
        self, assignments: DataFrame, contents: DataFrame, name: str
    ) -> DataFrame:
        """Find and save the edges between the roots of similar nodes in the same block and batch.

        ``contents`` holds each node's ``text``, or its precomputed ``shingles`` if the node may be
        replicated to many blocks.
        """
        partition_keys = ["cell", "block", "turn"]
        similarity_params = self._measure
        edges = (
            assignments.join(contents, "node")
            .select(*partition_keys, "root", contents.columns[-1])
            .repartition(*partition_keys)
            .sortWithinPartitions(*partition_keys)
            .mapInArrow(
                lambda batches: _search_blocks(batches, *similarity_params), EDGE_SCHEMA
            )
        )
        return self._work.save(edges, name)


def _assigned_block() -> Column:
    return F.pmod(F.xxhash64("name", "cell"), F.col("blocks"))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
        sets = list(shingle_sets(batch["text"], shingle_words))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                "signatures": _to_list_array(
                    [signatures(shingles, threshold) for shingles in sets]
                ),
            }
        )


def _hash_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
        sets = _to_list_array(list(shingle_sets(batch["text"], shingle_words)))
        yield pa.record_batch({"node": batch["node"], "shingles": sets})


def _to_list_array(hash_arrays: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(hashes) for hashes in hash_arrays]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


def _search_blocks(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            *id_columns, contents = batch.columns
            if "shingles" in batch.column_names:
                sets = contents.to_numpy(zero_copy_only=False)
            else:
                text_chunks = (
                    contents[row_slice]
                    for row_slice in slice_by_bytes(contents, TEXT_BYTES_PER_BATCH)
                )
                sets = (
                    shingles
                    for chunk in text_chunks
                    for shingles in shingle_sets(chunk, shingle_words)
                )
            yield from zip(*(column.to_pylist() for column in id_columns), sets)

    for _, block in groupby(iter_members(), key=lambda member: member[:3]):
        *_, roots, sets = zip(*block)
        old_roots = np.array(roots)
        new_roots = merge_similar_sets(sets, old_roots, threshold)
        changed = np.flatnonzero(new_roots != old_roots)
        changed = changed[np.unique(old_roots[changed], return_index=True)[1]]
        if len(changed):
            yield pa.record_batch(
                {"node": old_roots[changed], "root": new_roots[changed]}
            )
