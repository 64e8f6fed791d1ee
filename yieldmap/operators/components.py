"""Distributed connected components of an undirected graph."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    xxhash64,
)

from yieldmap.operators.joins import attach
from yieldmap.workspace import stored

# Approximate number of edges a task merges at a time, which bounds its memory usage.
_LINKS_PER_CHUNK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with ``group_id`` (its component's minimum node) and ``group_size``.

    In each iteration, every task computes local components and picks one root per component. If a node
    gets different roots in different tasks, edges between those roots form the smaller graph for the next
    iteration. Roots are chosen by hash, so paths shrink by a constant factor per iteration regardless of id
    order, and the edges of a high-degree node can be split across any number of tasks. Once the remaining
    edges fit in one chunk, a final iteration merges them in a single partition.
    """
    edges_df = _partition_by_node(edges_df.filter(col("a") != col("b")))
    parent_dfs = []
    for seed in count():
        roots_df = (
            _find_local_roots(edges_df, seed)
            .groupBy("node")
            .agg(sort_array(collect_set("root")).alias("roots"))
        )
        roots_df = stored(roots_df.withColumn("parent", col("roots")[0]), "roots")
        parent_dfs.append(roots_df.select("node", "parent"))
        edges_df = roots_df.select(
            col("parent").alias("a"),
            explode(F.slice("roots", 2, size("roots"))).alias("b"),
        )
        remaining_edge_count = edges_df.count()
        if not remaining_edge_count:
            break
        edges_df = (
            edges_df.coalesce(1)
            if remaining_edge_count <= _LINKS_PER_CHUNK
            else _partition_by_node(edges_df)
        )

    labels_df = parent_dfs.pop()
    for parents_df in reversed(parent_dfs):
        ancestors_df = labels_df.select(
            col("node").alias("parent"), col("parent").alias("_ancestor")
        )
        resolved_df = attach(parents_df, ancestors_df, ["parent"])
        labels_df = stored(
            resolved_df.select("node", coalesce("_ancestor", "parent").alias("parent")),
            "labels",
        )
    components_df = labels_df.groupBy("parent").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return attach(labels_df, components_df, ["parent"]).drop("parent")


def _partition_by_node(edges_df: DataFrame) -> DataFrame:
    """Emit each edge in both directions and rebalance partitions by source node."""
    bidirectional_df = edges_df.select(
        inline(
            expr("array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a))")
        )
    )
    return bidirectional_df.hint("rebalance", "a")


def _find_local_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)`` for every node in every chunk."""
    node_type = edges_df.schema["a"].dataType.simpleString()
    prioritised_df = edges_df.select(
        "a",
        "b",
        xxhash64("a", lit(seed)).alias("a_priority"),
        xxhash64("b", lit(seed)).alias("b_priority"),
    )
    return prioritised_df.mapInArrow(
        _merge_chunks, f"node {node_type}, root {node_type}"
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, row_count = [], 0
    for batch in batches:
        if row_count >= _LINKS_PER_CHUNK:
            yield pa.Table.from_batches(chunk)
            chunk, row_count = [], 0
        chunk.append(batch)
        row_count += len(batch)
    if chunk:
        yield pa.Table.from_batches(chunk)


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _iter_chunks(batches):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priority[codes] = np.concatenate(
            [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
        )

        priority_order = np.argsort(priority, kind="stable")
        nodes = endpoints.dictionary.take(priority_order)
        src, dst = np.split(np.argsort(priority_order)[codes], 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(compute_component_labels(src, dst, len(nodes))),
            }
        )


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the minimum node index in each node's component, for nodes indexed from 0."""
    root = np.arange(node_count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        is_unmerged = root[src] != root[dst]
        src = root[src][is_unmerged]
        dst = root[dst][is_unmerged]
    return root
