"""Distributed union-find for graphs with more edges than fit on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.graphs import connected_components
from wardhouse.sources.scratch import materialize

EDGES_PER_TASK = 1 << 20


def union_find(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``node`` to the lowest node of its ``component``, omitting those lowest nodes.

    ``links`` is an edge list with two long columns. Each task reduces a bounded shard of the edges
    to a forest of depth one, and star contraction then merges the trees that share a node.
    """
    links = materialize(links.toDF("left", "right"))
    num_shards = max(-(-links.count() // edges_per_task), 1)
    forests = (
        links.withColumn(
            "share", F.pmod(F.xxhash64("left", "right"), F.lit(num_shards))
        )
        .groupBy("share")
        .applyInArrow(_build_forest, "node long, root long")
    )
    return connected_components(forests)


def _build_forest(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["left"].to_numpy(), links["right"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "root": nodes[parents]})
