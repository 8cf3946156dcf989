"""Connected components, terminal nodes and PageRank, implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates the lineage and means a lost
executor costs at most the current iteration. Intermediate results are deleted once no longer read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import coalesce_zero
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import iterate, materialize, scratch_scope


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, omitting that minimum node.

    ``edges_df`` has two id columns. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    stars_df = iterate(
        oriented_df.filter(F.col("high") > F.col("low")).distinct(),
        lambda df: _small_star(materialize(_large_star(df))),
        until=_is_star_forest,
    )
    return stars_df.toDF("node", "component")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(links).withColumnRenamed("high", "low")
    joined_df = lookup(links, min_neighbours_df, "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(links, _min_neighbours(links), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("leaf")
    )
    return degrees_df.filter((F.col("leaf") == 1) & (F.col("links") > 1)).isEmpty()


def find_terminal_nodes(successors_df: DataFrame) -> DataFrame:
    """Return the terminal node (``last``) and hop count (``steps``) of each node with a successor.

    ``successors_df`` holds (node, next node) and must be acyclic. Uses pointer jumping: each
    iteration doubles the distance covered, and only nodes that may not have reached their terminal
    node stay active.
    """
    with scratch_scope(successors_df.sparkSession) as retain:
        return retain(_run_pointer_jumping(successors_df))


def _run_pointer_jumping(successors_df: DataFrame) -> DataFrame:
    active_df = materialize(
        successors_df.toDF("node", "last").withColumn("steps", F.lit(1))
    )
    resolved_dfs: list[DataFrame] = []
    max_steps = 1
    while not active_df.isEmpty():
        pointers_df = union_all([active_df, *resolved_dfs]).toDF(
            "last", "further", "more_steps"
        )
        jumped_df = materialize(
            lookup(active_df, pointers_df, "last", "left").select(
                "node",
                F.coalesce("further", "last").alias("last"),
                (F.col("steps") + coalesce_zero("more_steps")).alias("steps"),
            )
        )
        max_steps *= 2
        resolved_dfs.append(jumped_df.filter(F.col("steps") < max_steps))
        active_df = jumped_df.filter(F.col("steps") == max_steps)
    return union_all([active_df, *resolved_dfs])


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over a fixed number of iterations.

    ``nodes_df`` has one id column and ``edges_df`` holds (source, target, weight); both are read
    twice. Dangling nodes distribute their score evenly across all nodes. That contribution and the
    teleport term are the same for every node, so they are tracked as one scalar, separately from
    the contributions received along edges.
    """
    nodes_df = nodes_df.toDF("node")
    edges_df = edges_df.toDF("node", "target", "weight")
    with scratch_scope(nodes_df.sparkSession) as retain:
        return retain(_propagate_scores(nodes_df, edges_df, iterations, damping))


def _propagate_scores(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    node_count = max(nodes_df.count(), 1)
    out_weights_df = edges_df.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transitions_df = materialize(
        lookup(edges_df, out_weights_df, "node").select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )
    received_df = nodes_df.withColumn("received", F.lit(0.0)).limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        contribution = (coalesce_zero("received") + base_score) * F.col("share")
        received_df = materialize(
            lookup(transitions_df, received_df, "node", "left")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(contribution).alias("received"))
        )
        base_score = (
            1 - received_df.agg(coalesce_zero(F.sum("received"))).first()[0]
        ) / node_count
    scored_df = nodes_df.join(received_df, "node", "left")
    return scored_df.select(
        "node", (coalesce_zero("received") + base_score).alias("score")
    )
