"""Connected components by iterative graph contraction.

Each task finds the components of its local edges and labels each with a root node. A node seen by
several tasks has several roots; linking those gives a much smaller graph with the same components,
which is contracted in turn. Roots are chosen by hash, so even a long chain shrinks by a constant
factor per iteration. Edges are never grouped by node, so high-degree nodes don't cause skew.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, lit, xxhash64

from skyledger.operators.skew import get_max_rows_per_task
from skyledger.storage import materialize, materialize_with_count

# Arrow batches that a task contracts at a time: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def with_components(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add a `component` column identifying the connected component of each row's `node_col`.

    Node ids are longs, and `edges_df` has two columns of them. Each component is labelled with an
    arbitrary member's id. Fewer iterations are needed when adjacent nodes have nearby ids.
    """
    return _relabel(df, node_col, component_labels(edges_df)).withColumnRenamed(
        "label", "component"
    )


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Return a materialised table of `node` and `label` for every node with an edge to another."""
    root_mappings = []
    while True:
        edges_df, edge_count = materialize_with_count(
            edges_df.toDF("a", "b").filter("a <> b").distinct()
        )
        rank_cols = (
            xxhash64(endpoint, lit(len(root_mappings))).alias(f"rank_{endpoint}")
            for endpoint in ("a", "b")
        )
        ranked_df = edges_df.select("a", "b", *rank_cols)
        if edge_count <= get_max_rows_per_task(edges_df):
            break
        roots_df = materialize(
            ranked_df.repartitionByRange("a", "b")
            .mapInArrow(_contract_in_chunks, "node long, root long")
            .groupBy("node")
            # A node has at most one root per chunk, which bounds the size of this set.
            .agg(F.min("root").alias("root"), collect_set("root").alias("all_roots"))
        )
        root_mappings.append(roots_df.select("node", "root"))
        edges_df = roots_df.select("root", explode("all_roots"))

    final_roots_df = ranked_df.coalesce(1).mapInArrow(_contract, "node long, root long")
    labels_df = materialize(final_roots_df.toDF("node", "label"))
    for mapping_df in reversed(root_mappings):
        labels_df = materialize(
            _relabel(mapping_df, "root", labels_df).select("node", "label")
        )
    return labels_df


def _relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Add each node's `label`, defaulting to the node id if it is missing from `labels_df`."""
    labelled_df = df.join(labels_df.toDF(node_col, "label"), node_col, "left")
    return labelled_df.withColumn("label", coalesce("label", node_col))


def _contract_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield from _contract(chunk)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if chunk := list(batches):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[rank_a, rank_b][first_indices], kind="stable")
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints]
        roots = nodes[union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots})


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges (a, b) to a union-find forest mapping each node to its lowest connected node."""
    roots = roots.copy()
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
