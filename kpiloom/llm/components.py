"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.workspace import Workspace
from kpiloom.operators.joins import lookup_join

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each node of a materialised ``(node, root)`` edge list to its component's smallest node.

    In each iteration, every task merges a bounded number of edges, and pointer jumping then moves
    every node to its root's root, so the iteration count is logarithmic in the longest path. Edges
    are partitioned by ``node``, so put high-degree nodes in ``root`` to avoid skew.
    """
    workspace = Workspace(edges.sparkSession, "components")
    num_edges = edges.count()
    for iteration in count():
        num_partitions = max(1, math.ceil(num_edges / links_per_task))
        merged = (
            edges.select("node", "root")
            .repartition(num_partitions, "node")
            .mapInArrow(_merge_components, EDGE_SCHEMA)
        )
        merged = workspace.save(merged, f"round-{iteration}")
        workspace.discard(f"round-{iteration - 1}", f"roots-{iteration - 1}")
        roots = merged.groupBy("node").agg(
            F.min("root").alias("low"), F.max("root").alias("high")
        )
        roots = workspace.save(roots, f"roots-{iteration}")
        if roots.filter("low < high").isEmpty():
            return roots.selectExpr("node", "low AS root")
        root_updates = roots.filter("low < node").selectExpr("node AS root", "low")
        joined = lookup_join(merged, root_updates, ["root"], "left", spread="node")
        edges = joined.selectExpr("node", "nvl(low, root) AS root").distinct()
        num_edges = merged.count()


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node of its local component, possibly itself."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
