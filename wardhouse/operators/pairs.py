"""Co-occurrence counts: the number of groups containing each pair of items of two types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardhouse.operators.frames import union_all

# Maximum number of items of each type in a tile.
TILE_SIZE = 64

# Groups whose ids differ only in this many low bits belong to the same block.
_BLOCK_BITS = 13


def build_baskets(
    left_df: DataFrame, right_df: DataFrame, on: str, *, by_item: bool = False
) -> DataFrame:
    """Return one row per group that has both item types, with an array of distinct items per type.

    Each input has the group column ``on`` and one item column, which gives the array its name. Rows
    containing nulls are ignored. Items are deduplicated before the shuffle, so array sizes are
    bounded by item cardinality, however many rows a group has.

    Set ``by_item`` if the inputs have no duplicates and are sorted by item, then by an integer
    group id. Adjacent rows then differ by only a byte or two and compress far better than sets,
    so they are shuffled without partial aggregation, partitioned by block of group ids.
    """
    item_columns = [
        name for name in (*left_df.columns, *right_df.columns) if name != on
    ]
    df = union_all([left_df.dropna(), right_df.dropna()])
    keys = [on]
    if by_item:
        # Set the partition count explicitly, or Spark would coalesce partitions based on their
        # small compressed size and give each task too many rows.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        block = F.shiftright(on, _BLOCK_BITS)
        df = df.repartition(num_partitions, block).withColumn("_block", block)
        keys = [on, "_block"]
    return (
        df.groupBy(*keys)
        .agg(*(F.collect_set(item).alias(item) for item in item_columns))
        .select(on, *item_columns)
        .filter(_has_both_item_types(item_columns))
    )


def count_pairs(baskets_df: DataFrame, on: str, count_column: str) -> DataFrame:
    """Count the groups containing each (left, right) item pair in :func:`build_baskets` output.

    Pairs are partially aggregated within each task, so only their counts are shuffled. Large
    baskets are split into tiles so that no single task explodes a whole one: the first tile is
    counted locally, and the rest are shuffled with the partial counts and exploded afterwards. Any
    additional columns of ``baskets_df`` become grouping keys.
    """
    item_columns = [
        field.name
        for field in baskets_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    keys = baskets_df.drop(on).columns
    start_columns = [f"_{item}_start" for item in item_columns]
    tiles_df = baskets_df
    for item, start in zip(item_columns, start_columns):
        tiles_df = tiles_df.selectExpr(
            "*", f"explode(sequence(1, size({item}), {TILE_SIZE})) AS {start}"
        )
        tiles_df = tiles_df.withColumn(item, F.slice(item, start, TILE_SIZE))
    deferred_tile = F.when(F.greatest(*start_columns) > 1, F.struct(on, *item_columns))
    local_df = tiles_df.withColumn("_tile", deferred_tile)
    for item in item_columns:
        local_df = local_df.withColumn(
            item, F.explode_outer(F.when(F.isnull("_tile"), F.col(item)))
        )
    shuffled_df = local_df.groupBy(*keys, "_tile").agg(F.count("*").alias(count_column))
    for item in item_columns:
        shuffled_df = shuffled_df.withColumn(
            item, F.explode(F.coalesce(f"_tile.{item}", F.array(item)))
        )
    return shuffled_df.groupBy(*keys).agg(F.sum(count_column).alias(count_column))


def count_pair_changes(
    before: Sequence[DataFrame], after: Sequence[DataFrame], on: str, count_column: str
) -> DataFrame:
    """Compute the signed pair count deltas from ``before`` to ``after``.

    Both are (left, right) inputs as for :func:`build_baskets`, and only need to contain the changed
    groups. Only pairs with an added or removed item are counted, so adding one item to a large
    group does not recompute its full cross product.
    """
    left_column, right_column = item_columns = [
        name for df in after for name in df.columns if name != on
    ]
    states_df = union_all(
        df.dropna().withColumn("_state", F.lit(state))
        for state, dfs in (("before", before), ("after", after))
        for df in dfs
    )
    sets_df = states_df.groupBy(on).agg(
        *(
            F.collect_set(F.when(F.col("_state") == state, F.col(item))).alias(
                f"{item}_{state}"
            )
            for item in item_columns
            for state in ("before", "after")
        )
    )

    def diff_pairs(state: str, other_state: str, sign: int) -> list[Column]:
        left_sets, right_sets = (
            (f"{item}_{state}", f"{item}_{other_state}") for item in item_columns
        )
        delta_baskets = [
            (F.array_except(*left_sets), F.col(f"{right_column}_{state}")),
            (F.array_intersect(*left_sets), F.array_except(*right_sets)),
        ]
        sign_column = F.lit(sign).alias("_sign")
        return [
            F.struct(left.alias(left_column), right.alias(right_column), sign_column)
            for left, right in delta_baskets
        ]

    delta_baskets = F.array(
        *diff_pairs("after", "before", 1), *diff_pairs("before", "after", -1)
    )
    deltas_df = count_pairs(
        sets_df.select(on, F.inline(delta_baskets)).filter(
            _has_both_item_types(item_columns)
        ),
        on,
        count_column,
    )
    return deltas_df.select(
        *item_columns, (F.col(count_column) * F.col("_sign")).alias(count_column)
    )


def add_counts(dfs: list[DataFrame], count_column: str) -> DataFrame:
    """Sum signed counts by key across DataFrames, dropping keys whose total is 0."""
    keys = [name for name in dfs[0].columns if name != count_column]
    totals_df = (
        union_all(dfs).groupBy(*keys).agg(F.sum(count_column).alias(count_column))
    )
    return totals_df.filter(F.col(count_column) != 0)


def _has_both_item_types(item_columns: Sequence[str]) -> Column:
    return F.least(*map(F.size, item_columns)) > 0
