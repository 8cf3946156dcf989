"""Cluster candidate texts into connected components of verified similar texts.

A *cell* is any group produced by candidate generation. Pairs are verified within each task, which
emits only the edges that merge two components, so the full list of pairs is never materialized.

A cell of any size is split into blocks of bounded weight, and a task processes a pair of blocks,
called a *tile*. The first pass compares every block with the cell's first block. This takes linear
work and merges large groups of near duplicates. The second pass compares the members outside the
cell's largest component (by weight) with every block, which finds all remaining edges.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import rebatch_by_bytes
from wardhouse.llm.frames import join_materialized
from wardhouse.llm.union_find import union_find
from wardhouse.sources.scratch import materialize

# A member's weight is its byte length plus a constant, bounding both bytes and rows per block.
BLOCK_WEIGHT = 1 << 21
_MEMBER_WEIGHT = 1 << 10

# Maps a member's position in its tile to the earlier positions that may hold a similar set.
CandidateLookup = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class Matcher:
    """The similarity threshold, shingling function and candidate index used to match texts.

    ``index`` receives the shingle sets and ``hint`` values of a tile's members.
    """

    threshold: Fraction
    shingle_sets: Callable[[pa.Array], list[np.ndarray]]
    index: Callable[[tuple[np.ndarray, ...], tuple], CandidateLookup]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sets meet the Jaccard threshold, using exact arithmetic."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        union_size = len(left) + len(right) - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity to a fraction so that pairs exactly at the threshold still match."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, not at {similarity}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def cluster_similar_texts(
    cells: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the lowest node connected to it.

    ``cells`` has one row per ``cell`` and ``node``, with a ``hint`` for the matcher's index.
    ``texts`` contains every ``node`` with its ``text``, and may contain duplicates.
    """
    cells = materialize(cells)
    nodes = materialize(cells.select("node").distinct())
    texts = join_materialized(
        texts.select("node", "text"), F.col("node"), nodes, "left_semi"
    )
    members = materialize(
        cells.join(texts.dropDuplicates(["node"]), "node").withColumn(
            "weight", F.octet_length("text").cast("long") + _MEMBER_WEIGHT
        )
    )
    large_cells = materialize(
        members.groupBy("cell")
        .agg(F.ceil(F.sum("weight") / block_weight).alias("blocks"))
        .filter(F.col("blocks") > 2)
    )
    components = union_find(
        _find_tile_edges(_assign_first_pass_tiles(members, large_cells), matcher)
    )
    if large_cells.isEmpty():
        return components
    members = join_materialized(members, F.col("cell"), large_cells, "left_semi")
    new_edges = _find_tile_edges(
        _assign_second_pass_tiles(members, components, block_weight), matcher
    )
    return union_find(components.union(new_edges))


def _assign_first_pass_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    n_blocks = F.coalesce("blocks", F.lit(1))
    return join_materialized(members, F.col("cell"), large_cells, "left").withColumns(
        {
            "label": F.col("node"),
            "tiles": _tiles_for_block(_spread(n_blocks), F.lit(1), n_blocks),
        }
    )


def _assign_second_pass_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    labelled = join_materialized(members, F.col("node"), components, "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    layout = materialize(
        labelled.groupBy("cell", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("heaviest"),
            F.ceil(F.max("weight") / block_weight).alias("inside"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outside"),
        )
        .filter(F.col("outside") > 0)
    )
    n_inside = F.col("inside")
    n_outside = F.col("outside")
    block = F.when(F.col("label") == F.col("heaviest"), n_outside + _spread(n_inside))
    return join_materialized(labelled, F.col("cell"), layout, "inner").withColumn(
        "tiles",
        _tiles_for_block(
            block.otherwise(_spread(n_outside)), n_outside, n_outside + n_inside
        ),
    )


def _spread(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _tiles_for_block(block: Column, n_probes: Column, n_blocks: Column) -> Column:
    """Return the tile ids for ``block``, pairing the first ``n_probes`` blocks with all others."""
    others = F.sequence(
        F.lit(0), F.when(block < n_probes, n_blocks).otherwise(n_probes) - 1
    )
    paired_blocks = F.when(n_blocks > 1, F.array_remove(others, block)).otherwise(
        others
    )
    return F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
    )


def _find_tile_edges(members: DataFrame, matcher: Matcher) -> DataFrame:
    return (
        members.select(
            "cell", F.explode("tiles").alias("tile"), "node", "label", "hint", "text"
        )
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile", "node")
        .mapInArrow(partial(_match_tile_batches, matcher), "left long, right long")
    )


def _match_tile_batches(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        member
        for chunk in rebatch_by_bytes(batches)
        for member in zip(
            *(
                chunk[name].to_pylist()
                for name in ("cell", "tile", "node", "label", "hint")
            ),
            matcher.shingle_sets(chunk["text"]),
        )
    )
    edges: list[tuple[int, int]] = []
    for _, tile in groupby(members, itemgetter(0, 1)):
        _, _, nodes, labels, hints, sets = zip(*tile)
        tile_edges = _find_spanning_edges(
            matcher, sets, np.array(labels), matcher.index(sets, hints)
        )
        edges.extend((nodes[left], nodes[right]) for left, right in tile_edges)
        if len(edges) >= 1 << 16:
            yield _edges_to_batch(edges)
            edges = []
    yield _edges_to_batch(edges)


def _find_spanning_edges(
    matcher: Matcher,
    sets: tuple[np.ndarray, ...],
    labels: np.ndarray,
    get_candidates: CandidateLookup,
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between positions, skipping pairs already in the same component."""
    for position in range(1, len(sets)):
        candidates = get_candidates(position)
        while len(candidates := candidates[labels[candidates] != labels[position]]):
            for n_checked, candidate in enumerate(candidates.tolist(), 1):
                if matcher.links(sets[position], sets[candidate]):
                    yield position, candidate
                    labels[labels == labels[position]] = labels[candidate]
                    break
            candidates = candidates[n_checked:]


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"left": left, "right": right})
