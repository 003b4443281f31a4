"""Connected components of a near-duplicate graph, where one component may hold most of the rows."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from alphaloom.llm.scratch import Scratch, store

_BATCHES_PER_CHUNK = 100


def with_component_leaders(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `leader` column with the minimum `rank` in the connected component of each `node`.

    `edges` holds (node, root) pairs, where root is the smaller id. A row with a null node is its
    own leader. Each join reads materialized tables, so that adaptive query execution can split
    partitions skewed by a very common node or component.
    """
    with Scratch() as scratch:
        components = df.join(stars(edges, scratch), "node", "left")
        components = store(
            components.withColumn("root", coalesce("root", "node")), "components"
        )
    leaders = store(
        components.groupBy("root").agg(F.min("rank").alias("leader")), "leaders"
    )
    joined = components.join(leaders, "root", "left")
    return joined.withColumn("leader", coalesce("leader", "rank")).drop("root")


def stars(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Rewrite (node, root) edges until each node points only to its component's minimum node.

    Uses the alternating star steps of Kiveris et al. (2014), which need a polylogarithmic number of
    iterations and never add edges. Between iterations, each task contracts its edges locally.
    """
    edges = edges.hint("rebalance", "node")
    while True:
        edges = scratch.store(
            edges.mapInArrow(_contract, "node long, root long"), "links"
        )
        root_markers = edges.select(col("root").alias("node"), lit(None).alias("root"))
        unconverged = (
            edges.unionByName(root_markers)
            .groupBy("node")
            .agg(
                F.min("root").alias("least"),
                F.max("root").alias("greatest"),
                bool_or(col("root").isNull()).alias("is_root"),
            )
            .filter(col("least").isNotNull())
            .filter(col("is_root") | (col("least") < col("greatest")))
        )
        unconverged = scratch.store(unconverged.select("node", "least"), "unsettled")
        if unconverged.isEmpty():
            return scratch.store(edges.distinct(), "stars")

        # Attach each node's other roots to its minimum root. Then apply pointer jumping to skip
        # any root that has a root of its own.
        is_non_min_root = col("root") > col("least")
        edges = edges.join(unconverged, "node", "left").select(
            when(is_non_min_root, col("root")).otherwise(col("node")).alias("node"),
            coalesce("least", "root").alias("root"),
        )
        edges = edges.join(unconverged.toDF("root", "least"), "root", "left").select(
            "node", coalesce("least", "root").alias("root")
        )


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.stack([edges["node"], edges["root"]]), return_inverse=True
        )
        roots = union_components(np.arange(len(nodes)), *endpoints)
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return `roots`, each node's minimum connected node, after adding the (left, right) edges."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
