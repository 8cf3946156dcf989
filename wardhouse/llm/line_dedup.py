"""Remove exact and near-duplicate lines across a corpus.

Lines that share a MinHash band are candidates, verified by exact Jaccard similarity. A distributed
union-find computes the connected components, and the first line of each is kept. Lines are
identified by a 64-bit hash, so text is shuffled only for near-duplicate candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import WHITESPACE
from wardhouse.llm.clustering import (
    BLOCK_WEIGHT,
    Matcher,
    exact_threshold,
    cluster_similar_texts,
)
from wardhouse.llm.frames import (
    document_key,
    join_materialized,
    text_or_empty,
    working_space,
)
from wardhouse.llm.minhash import Banding
from wardhouse.llm.postings import find_shared_keys
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize

SIMILARITY = 0.8
BANDING = Banding()


def dedup_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    banding: Banding = BANDING,
    block_weight: int = BLOCK_WEIGHT,
    column: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their line numbers in ``column``.

    Lines are split on line feeds and numbered from 0. Two lines match if the Jaccard similarity of
    their character shingles is at least ``similarity``. ``banding.recall`` gives the probability
    of detecting a match; exact duplicates are always detected. Each connected component keeps the
    line with the lowest ``doc_id`` (nulls first), with ties going to the earliest line.

    Blank lines are always kept, null text stays null, and text with every line removed becomes
    empty. Rows with the same ID and text are treated as one document and get the same result. All
    other columns pass through.
    """
    with working_space(docs.sparkSession) as persist:
        duplicates = persist(
            _find_duplicate_lines(
                docs, exact_threshold(similarity), banding, block_weight
            )
        )
    removed_lines = F.col(column)
    duplicates = duplicates.withColumnRenamed("removed_lines", column)
    return join_materialized(
        docs.drop(column), document_key(), duplicates, "left"
    ).withColumns(
        {
            "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
                _remove_lines(removed_lines)
            ),
            column: F.coalesce(removed_lines, F.array().cast("array<int>")),
        }
    )


def is_blank(text: Column | str) -> Column:
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def _find_duplicate_lines(
    docs: DataFrame, threshold: Fraction, banding: Banding, block_weight: int
) -> DataFrame:
    """Return ``removed_lines`` for each ``document`` that has duplicate lines to remove."""
    lines = (
        docs.select(
            document_key().alias("document"),
            F.split(text_or_empty(), "\n").alias("lines"),
        )
        .select("document", F.posexplode("lines").alias("number", "text"))
        .filter(~is_blank("text"))
        .withColumn("node", F.xxhash64("text"))
    )
    occurrences = materialize(
        lines.select("node", F.struct("document", "number").alias("place"))
    )
    shared_keys = materialize(
        find_shared_keys(lines, banding.keys, occurrences.count() * banding.bands)
    )
    # Key each LSH bucket by its minimum line hash, so a pair sharing several bands can be compared once.
    buckets = (
        lookup(
            shared_keys,
            shared_keys.groupBy("key").agg(F.min("node").alias("cell")),
            "key",
        )
        .groupBy("cell", "node")
        .agg(F.collect_list("key").alias("hint"))
    )
    matcher = Matcher(
        threshold, banding.shingle_sets, lambda _, keys: banding.index(keys)
    )
    components = cluster_similar_texts(buckets, lines, matcher, block_weight)
    labelled_lines = join_materialized(
        occurrences, F.col("node"), components, "left"
    ).select(F.coalesce("component", "node").alias("component"), "place")
    first_occurrences = (
        labelled_lines.groupBy("component")
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    return (
        lookup(labelled_lines, first_occurrences, "component")
        .filter(F.col("place") != F.col("first"))
        .select("place.*")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return ``text`` without the lines at ``line_numbers``, which must be sorted ascending."""

    def slice_retained_lines(lines: Column) -> Column:
        return F.zip_with(
            F.array_prepend(line_numbers, -1),
            F.array_append(line_numbers, F.size(lines)),
            lambda prev_removed, next_removed: F.slice(
                lines, prev_removed + 2, next_removed - prev_removed - 1
            ),
        )

    # Wrap the lines in a single-element array so the text is split once, not once per segment.
    segments = F.transform(F.array(F.split("text", "\n")), slice_retained_lines)[0]
    return F.array_join(F.flatten(segments), "\n")
