"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from count-vector R-trees (:mod:`wardhouse.llm.count_tree`) and are then
verified. A tree cannot span executors, so documents are first assigned to cells such that any two
similar documents share at least one cell. Each tile of a cell gets its own tree.

Cell assignment uses prefix filtering, with shingles ordered by document frequency. Two sets with
similarity ``t`` share a shingle that is not among the ``ceil(t * size) - 1`` most frequent of
either set, so a text is assigned only to the cells of its remaining shingles. This excludes
frequent boilerplate. A shingle's cell is the lowest node containing it, so near duplicates are
compared once rather than once per shingle.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import word_shingle_sets
from wardhouse.llm.clustering import (
    BLOCK_WEIGHT,
    Matcher,
    exact_threshold,
    cluster_similar_texts,
)
from wardhouse.llm.count_tree import CountTree
from wardhouse.llm.frames import (
    document_key,
    join_materialized,
    apply_text_udf,
    text_or_empty,
    working_space,
)
from wardhouse.llm.postings import find_shared_keys
from wardhouse.operators.joins import semi_join, lookup
from wardhouse.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    produces one shingle. Two documents match if their Jaccard similarity is at least
    ``similarity``, and ``component_id`` is the lowest id in the connected component. There are no
    false negatives; texts and shingles are compared by 64-bit hashes.

    A null text, or one with no words, has no shingles and matches nothing. Duplicate rows each
    get a result and count towards the size. Null ids are ignored when choosing ``component_id``.
    Other columns are ignored.
    """
    with working_space(docs.sparkSession) as persist_result:
        clustered = _assign_components(
            docs, shingle_words, exact_threshold(similarity), block_weight
        )
        return persist_result(
            clustered.select(
                "document.doc_id",
                "n_shingles",
                F.coalesce("lowest_id", "document.doc_id").alias("component_id"),
                F.coalesce("documents", F.lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the lowest-id document of each :func:`jaccard_components` component, with all columns.

    Null ids sort first. Ties between rows with the same id and text are broken arbitrarily, so
    each component yields exactly one row. Documents with no words are always kept.
    """
    with working_space(docs.sparkSession) as persist_result:
        clustered = _assign_components(
            docs, shingle_words, exact_threshold(similarity), BLOCK_WEIGHT
        )
        duplicates = persist_result(
            clustered.filter(F.col("documents") > 1)
            .groupBy(
                "document",
                (F.col("document") == F.col("first_document")).alias("is_first"),
            )
            .count()
            .filter(~F.col("is_first") | (F.col("count") > 1))
        )
    unique_docs = join_materialized(
        docs, document_key(), duplicates.select("document"), "left_anti"
    )
    tied_keys = duplicates.filter("is_first").select("document")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_materialized(docs, document_key(), tied_keys, "left_semi")
    return unique_docs.union(tied_docs.dropDuplicates(["doc_id", "text"]))


def _assign_components(
    docs: DataFrame, width: int, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Return each ``document`` with its component's statistics, or nulls if it has no words."""
    shingle_sets = partial(word_shingle_sets, width=width)

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array([len(hashes) for hashes in shingle_sets(texts)], pa.int64())

    texts = docs.select(
        document_key().alias("document"),
        F.xxhash64(text_or_empty()).alias("node"),
        text_or_empty().alias("text"),
    )
    set_sizes = materialize(
        texts.select(
            "document",
            "node",
            apply_text_udf(count_shingles, "long").alias("n_shingles"),
        )
    )
    matcher = Matcher(
        threshold,
        shingle_sets,
        lambda sets, _: CountTree(sets, threshold).earlier_candidates,
    )
    cells = _build_prefix_cells(texts, set_sizes, width, threshold)
    components = cluster_similar_texts(cells, texts, matcher, block_weight)
    labelled = join_materialized(
        set_sizes, F.col("node"), components, "left"
    ).withColumn("component", F.coalesce("component", "node"))
    component_stats = (
        labelled.filter(F.col("n_shingles") > 0)
        .groupBy("component")
        .agg(
            F.min("document").alias("first_document"),
            F.min("document.doc_id").alias("lowest_id"),
            F.count("*").alias("documents"),
        )
    )
    return lookup(labelled, component_stats, "component", "left")


def _build_prefix_cells(
    texts: DataFrame, set_sizes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Assign texts to cells by their rarest shingles, keeping cells with at least two texts."""

    def extract_shingles(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = word_shingle_sets(chunk, width)
        return np.concatenate(sets), np.array([len(hashes) for hashes in sets])

    n_postings = set_sizes.agg(F.sum("n_shingles")).first()[0] or 0
    postings = materialize(find_shared_keys(texts, extract_shingles, n_postings))
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("texts"), F.min("node").alias("cell")
    )
    # Duplicate rows can only assign a text to extra cells, so no match is lost.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "cell")
    cells = materialize(
        lookup(postings, key_stats, "key")
        .groupBy("node", "texts", "cell")
        .count()
        .withColumn("passed", F.sum("count").over(frequency_window))
        .join(set_sizes.select("node", "n_shingles").dropDuplicates(["node"]), "node")
        .filter(
            F.col("passed") * threshold.denominator
            >= F.col("n_shingles") * threshold.numerator
        )
        .select("cell", "node")
        .distinct()
    )
    shared_cells = (
        cells.groupBy("cell").count().filter(F.col("count") > 1).select("cell")
    )
    return semi_join(cells, shared_cells).withColumn("hint", F.lit(0))
