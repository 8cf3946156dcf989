"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardhouse.llm.arrays import iter_text_slices
from wardhouse.sources.files import size
from wardhouse.sources.scratch import scratch_scope

# Broadcast materialized lookup tables up to this size to avoid shuffling the texts.
BROADCAST_BYTES = 8 << 20

# Spark's default batch sizes assume small rows. Both the JVM and the Python worker hold each Arrow
# batch off-heap.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Once a step is materialized, its upstream shuffle files are never read again.
_SESSION_CONF = SMALL_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(text: Column | str = "text") -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by id, nulls first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text: Column | str = "text",
) -> Column:
    """Apply an Arrow array function to a text column in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[part]) for texts in batches for part in iter_text_slices(texts)
        )

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with cloudpickle to include its class definitions, as task closures do."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope with session settings that reduce disk and memory usage."""
    with session_settings(spark, _SESSION_CONF), scratch_scope(spark) as persist_result:
        yield persist_result


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_materialized(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join ``rows`` on ``key`` to the first column of a materialized table, then drop that column.

    The table is broadcast if its files fit in :data:`BROADCAST_BYTES`. Its keys are incompressible
    hashes, so file size also bounds the row count. Larger tables use a shuffle join, where adaptive
    query execution handles skewed keys.
    """
    folders = {path.rpartition("/")[0] for path in lookup_df.inputFiles()}
    name = unique_column_name(rows, "_key")
    right_df = lookup_df.withColumnRenamed(lookup_df.columns[0], name)
    if sum(size(rows.sparkSession, folder) for folder in folders) <= BROADCAST_BYTES:
        right_df = F.broadcast(right_df)
    return rows.join(right_df, key == F.col(name), how).drop(name)


def shard_count(spark: SparkSession, items: int, per_shard: int) -> int:
    """Return the shard count for ``per_shard`` items each, at least the shuffle partition count."""
    return max(
        -(-items // per_shard), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
