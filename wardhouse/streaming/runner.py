"""Read a landing directory as a stream and publish each micro-batch as one warehouse version."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.model.source import SOURCE_TABLES
from wardhouse.model.table import Table
from wardhouse.plans.maintenance import LOADED_TABLES, compact
from wardhouse.plans.publishing import checked_draft
from wardhouse.sources.reader import with_declared_schema
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Snapshot, Warehouse

# Struct column holding each row's source ``table_name`` and ``file``.
_ORIGIN = "_origin"


def read_landing(
    spark: SparkSession, landing_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<table_name>`` using the table's schema."""
    file_path = F.col("_metadata.file_path").alias("file")
    return (
        spark.readStream.schema(SOURCE_TABLES[table_name].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips a file that is a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
        .parquet(f"{landing_dir}/{table_name}")
        .withColumn(_ORIGIN, F.struct(F.lit(table_name).alias("table_name"), file_path))
    )


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    *,
    every: str | None,
    growing: Sequence[Table] = (),
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and publish its writes atomically.

    A file missing a declared column fails the query with :class:`SchemaError`.

    ``process_batch`` must be idempotent: a batch is replayed if the query stops between
    publishing and Spark's checkpoint commit. ``every`` is the trigger interval, such as
    "5 minutes"; without it, the query ends after processing all available data. ``growing``
    lists additional tables that need periodic compaction.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with checked_draft(warehouse) as draft:
            materialized_df = materialize(batch_df, warehouse.spark)
            if _ORIGIN in materialized_df.columns:
                _validate_file_schemas(materialized_df)
            process_batch(draft, materialized_df.drop(_ORIGIN))
            compact(draft, (*LOADED_TABLES, *growing))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}"
        )
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )


def _validate_file_schemas(batch_df: DataFrame) -> None:
    """Check that every source file in the batch contains its table's declared columns.

    Spark reads a missing column as nulls, so files with an all-null column are reopened to check
    their schema. Only one row per file is collected, and a batch has a bounded number of files.
    """
    non_null_counts = [
        F.count(name).alias(name) for name in batch_df.columns if name != _ORIGIN
    ]
    for file_stats in batch_df.groupBy(_ORIGIN).agg(*non_null_counts).collect():
        table_name, path = file_stats[_ORIGIN]
        table = SOURCE_TABLES[table_name]
        if not all(file_stats[name] for name in table.columns):
            with_declared_schema(
                batch_df.sparkSession.read.parquet(unquote(path)), table
            )


def read_batch_state(snapshot: Snapshot, table: Table, keys: DataFrame) -> DataFrame:
    """Materialize the stored rows matching ``keys``, reading only the relevant partitions."""
    return materialize(
        snapshot.matching(table, materialize(keys.distinct())).select(*table.columns)
    )
