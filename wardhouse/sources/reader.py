"""Read source tables from files, the catalog or DataFrames, enforcing their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from functools import cache
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
)

from wardhouse.functions.dates import start_of_day
from wardhouse.model.source import CHILD_TABLES, ENCOUNTERS, SOURCE_TABLES
from wardhouse.model.table import Table
from wardhouse.operators.frames import empty_frame
from wardhouse.operators.joins import (
    semi_join,
    key_range_predicate,
    build_bitmap_filter,
)
from wardhouse.sources.warehouse import Warehouse

SourceLike = str | PathLike | Mapping[str, DataFrame]

_INTEGERS = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaError(ValueError):
    """A declared column is missing from a source table or has an incompatible type."""


class Source(Mapping[str, DataFrame]):
    """A mapping from source table name to DataFrame.

    Each table is opened once, on first access, so all steps of a job see the same files.
    """

    def __init__(self, spark: SparkSession, read: Callable[[Table], DataFrame]) -> None:
        self.spark = spark
        self._read = cache(read)
        self._opening = {name: Lock() for name in SOURCE_TABLES}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            return self._read(SOURCE_TABLES[name])

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def arrived(self, since: date | None = None, before: date | None = None) -> Source:
        """Filter rows by arrival date, from ``since`` (inclusive) to ``before`` (exclusive).

        Tables without an ``arrived_at`` column are not filtered.
        """
        condition = F.lit(True)
        if since:
            condition &= F.col("arrived_at") >= start_of_day(since)
        if before:
            condition &= F.col("arrived_at") < start_of_day(before)
        timestamped = [
            table for table in SOURCE_TABLES.values() if "arrived_at" in table.columns
        ]
        return self._override(
            timestamped, lambda table: self[table.name].filter(condition)
        )

    def for_encounters(self, encounters: DataFrame) -> Source:
        """Filter encounters and their code links and claims to these ``encounter_id`` values."""
        ids = encounters.select("encounter_id")
        in_range = key_range_predicate(ids)
        bitmap_filter = build_bitmap_filter(ids)
        return self._override(
            (ENCOUNTERS, *CHILD_TABLES),
            lambda table: semi_join(
                bitmap_filter(self[table.name].filter(in_range)), ids
            ),
        )

    def without(self, *tables: Table) -> Source:
        """Return a copy with the given tables empty; their underlying data is never read."""
        return self._override(
            tables, lambda table: empty_frame(self.spark, table.schema)
        )

    def replacing(self, table: Table, df: DataFrame) -> Source:
        """Return a copy with the contents of ``table`` replaced by ``df``."""
        return self._override([table], lambda _: with_declared_schema(df, table))

    def _override(
        self, tables: Iterable[Table], read: Callable[[Table], DataFrame]
    ) -> Source:
        names = {table.name for table in tables}
        return Source(
            self.spark,
            lambda table: read(table) if table.name in names else self[table.name],
        )


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Open a folder of ``<table>.parquet``, a staging folder, or a name-to-DataFrame mapping."""
    if isinstance(source, Source):
        return source
    if not isinstance(source, Mapping):
        source = Warehouse(spark, source).current() or source

    def read(table: Table) -> DataFrame:
        if isinstance(source, Mapping):
            return with_declared_schema(source[table.name], table)
        return with_declared_schema(
            spark.read.parquet(f"{source}/{table.name}.parquet"), table
        )

    return Source(spark, read)


def open_database(spark: SparkSession, database: str) -> Source:
    """Open the source tables in a Spark catalog database."""
    return Source(
        spark,
        lambda table: with_declared_schema(
            spark.table(f"{database}.{table.name}"), table
        ),
    )


def with_declared_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the table's declared schema, widening narrower numeric types.

    Spark would fill a missing column with nulls, so this validates the schema first and raises
    :class:`SchemaError` on a mismatch.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in table.fields:
        if field.name not in actual_types:
            raise SchemaError(f"{table.name} has no column {field.name}")
        if not _is_compatible_type(actual_types[field.name], field.dtype):
            raise SchemaError(
                f"{table.name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dtype.simpleString()}"
            )
    return df.to(table.schema)


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if actual in _INTEGERS and declared in _INTEGERS:
        return _INTEGERS.index(actual) <= _INTEGERS.index(declared)
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        return (
            actual.scale <= declared.scale
            and actual.precision - actual.scale <= declared.precision - declared.scale
        )
    return actual == declared
