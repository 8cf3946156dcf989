"""Scratch storage for intermediate results that a job reads more than once.

Results are written under ``spark.checkpoint.dir``, which is shared across the cluster, so they
survive executor loss. Any remaining files are deleted when the application exits.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.files import resolve_hadoop_path
from wardhouse.sources.writer import DENSE_PARQUET_OPTIONS

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must already be configured."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint directory, deleted on application exit."""
    folder = _unique_scratch_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, dense: bool = False
) -> DataFrame:
    """Write ``rows`` and read them back to truncate lineage and give Spark size statistics.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or otherwise on
    application exit. ``spark`` is the session to read them in and defaults to the DataFrame's own.
    ``dense`` writes more compact Parquet files, which suits large tables of keys but not data
    that Spark might then broadcast based on its file size.
    """
    return _write_and_read(
        rows, spark or rows.sparkSession, _scoped_folders.get(), dense
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that :func:`materialize` wrote inside the block.

    Yields a function that materializes a result in the parent scope so it outlives the block.
    """
    created_folders: list[str] = []
    parent_scope = _scoped_folders.get()
    token = _scoped_folders.set(created_folders)
    try:
        yield lambda rows: _write_and_read(rows, spark, parent_scope)
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _remove(spark, folder)


def iterate(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until the result satisfies ``until``, storing two iterations at a time."""
    spark = start.sparkSession
    iteration_folders: list[str] = []
    try:
        state = _write_and_read(start, spark, iteration_folders)
        while not until(state):
            with scratch_scope(spark):
                state = _write_and_read(step(state), spark, iteration_folders)
            _remove(spark, iteration_folders.pop(0))
        return state
    finally:
        for folder in iteration_folders:
            _register_cleanup(spark, folder, _scoped_folders.get())


def _unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark)}/wardhouse/{purpose}-{uuid4().hex}"


def _write_and_read(
    rows: DataFrame, spark: SparkSession, scope: list[str] | None, dense: bool = False
) -> DataFrame:
    folder = _unique_scratch_path(spark, "step")
    try:
        rows.write.options(**(DENSE_PARQUET_OPTIONS if dense else {})).parquet(folder)
    finally:
        _register_cleanup(spark, folder, scope)
    return spark.read.schema(rows.schema).parquet(folder)


def _register_cleanup(
    spark: SparkSession, folder: str, scope: list[str] | None
) -> None:
    if scope is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.append(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
