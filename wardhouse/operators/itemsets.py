"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few identical baskets of 100 items would make it
enumerate 2^100 itemsets. This implementation searches level by level up to the maximum size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize


def frequent_itemsets(
    baskets_df: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` ``items`` found in at least ``min_support`` baskets.

    The result is exact. ``baskets_df`` has one column: a sorted array of each basket's distinct
    items, ideally prefiltered to frequent items. An itemset is only extended with items that are
    frequent together with its prefix, and identical candidates are merged into one weighted row.
    """
    (items_col,) = baskets_df.columns
    candidates_df = baskets_df.select(
        F.slice(items_col, 1, 0).alias("prefix"),
        F.col(items_col).alias("tail"),
        F.lit(1).alias("support"),
    )
    itemset_dfs = []
    for _ in range(2, max_size + 1):
        candidates_df = materialize(_extend_prefixes(candidates_df))
        frequent_df = materialize(
            candidates_df.select("prefix", F.explode("tail").alias("item"), "support")
            .groupBy("prefix", "item")
            .agg(F.sum("support").alias("support"))
            .filter(F.col("support") >= min_support)
        )
        itemset_dfs.append(
            frequent_df.select(
                F.array_append("prefix", F.col("item")).alias("items"), "support"
            )
        )
        # The list collected for each prefix is bounded by the number of frequent items.
        extensions_df = frequent_df.groupBy("prefix").agg(
            F.collect_list("item").alias("extensions")
        )
        candidates_df = lookup(
            candidates_df.filter(F.size("tail") > 1), extensions_df, "prefix"
        ).withColumn("tail", F.sort_array(F.array_intersect("extensions", "tail")))
    return union_all(itemset_dfs)


def _extend_prefixes(candidates_df: DataFrame) -> DataFrame:
    """Extend each prefix with each item of its tail, keeping the later items as the new tail."""
    return (
        candidates_df.select(
            "prefix", "tail", "support", F.posexplode("tail").alias("position", "item")
        )
        .filter(F.col("position") + 1 < F.size("tail"))
        .groupBy(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
        )
        .agg(F.sum("support").alias("support"))
    )
