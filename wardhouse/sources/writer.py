"""Write DataFrames as Parquet using a table's declared schema and layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.model.table import SHARD, Layout, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.keys import assign_surrogate_keys, shard_id

# Parquet v2 uses delta encoding, which stores sorted keys compactly.
DENSE_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def write_table(
    df: DataFrame,
    table: Table,
    path: str,
    last_key: int = 0,
    retained_rows: DataFrame | None = None,
) -> StructType:
    """Write ``df`` to a new folder and return the stored schema.

    Rows without a surrogate key are assigned one above ``last_key``. A value that overflows its
    declared type fails the write, regardless of ANSI mode. ``retained_rows`` are existing rows,
    read from the table's own folders, to write along with ``df``.
    """
    layout = table.layout
    if table.fields:
        df = apply_defaults(df, table).to(table.schema)
        retained_rows = (
            None if retained_rows is None else retained_rows.to(table.schema)
        )
    df = cluster(df, layout, retained_rows)
    if table.surrogate_key:
        df = assign_surrogate_keys(df, table.surrogate_key, last_key)
    writer = df.write.option("parquet.bloom.filter.adaptive.enabled", True)
    if layout.dense:
        writer = writer.options(**DENSE_PARQUET_OPTIONS)
    for column in layout.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.parquet(path, partitionBy=layout.folder_column)
    return df.schema.toNullable()


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a default value. Nulls in existing columns are preserved."""
    missing_fields = [
        f for f in table.fields if f.default is not None and f.name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(field.default) for field in missing_fields}
    )


def with_shard(df: DataFrame, layout: Layout) -> DataFrame:
    """Add the shard column if the layout is sharded and ``df`` contains the shard key."""
    if layout.shard_by not in df.columns:
        return df
    return df.withColumn(SHARD, shard_id(layout.shard_by))


def cluster(
    df: DataFrame, layout: Layout, retained_rows: DataFrame | None = None
) -> DataFrame:
    """Repartition and sort rows so that each output partition has a few sorted files.

    Both rebalancing and range partitioning can split a skewed partition across tasks: a month
    with a third of the rows gets a third of the tasks. ``retained_rows`` come from files that are
    already partitioned, so they are shuffled only if the layout requires disjoint files.
    """
    df = with_shard(df, layout)
    partition_columns = [layout.folder_column] if layout.folder_column else []
    sort_columns = [*partition_columns, *layout.sort_by]
    if partition_columns and not layout.disjoint_files:
        df = df.hint("rebalance", *partition_columns)
    if retained_rows is not None:
        df = union_all([df, with_shard(retained_rows, layout)])
    if layout.disjoint_files:
        df = df.repartitionByRange(*sort_columns)
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df
