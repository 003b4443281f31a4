"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from alphaloom.plans.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `edges` must contain (node, neighbour) in both directions. In each iteration a node takes the
    minimum label among its neighbours, propagates it to its previous parent, and performs one step
    of pointer jumping. Long chains therefore converge in a logarithmic number of iterations.
    """
    labels = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("component")
    )
    while True:
        labels = materialize(labels, "components")
        label_updates = (
            edges.join(labels, "node")
            .join(labels.toDF("neighbour", "offer"), "neighbour")
            .filter(col("offer") < col("component"))
        )
        if label_updates.isEmpty():
            return labels
        parents = (
            label_updates.select(explode(array("node", "component")), "offer")
            .toDF("node", "component")
            .unionByName(labels)
            .groupBy("node")
            .agg(F.min("component").alias("pointer"))
        )
        labels = parents.join(parents.toDF("pointer", "component"), "pointer").drop(
            "pointer"
        )
