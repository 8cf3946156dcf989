"""Classes for the table definitions that drive loads, data quality checks and the catalog."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# Partition directory levels under a table: the load that wrote the rows, and their id range.
LOAD, SHARD = "load", "shard"

# Name suffix of a table whose rows supersede its base table's rows, matched on the first column.
UPDATES = "_updates"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` names the referenced table."""

    name: str
    dtype: DataType
    comment: str
    required: bool = True
    max_length: int | None = None
    between: tuple[int, int] | None = None
    parent: str | None = None
    default: bool | int | None = None


@dataclass(frozen=True)
class Layout:
    """A table's storage layout, which determines how much data a read can skip.

    A table is partitioned either by the values of ``partition_by`` or by id ranges of
    ``shard_by``. Rows are sorted by ``sort_by`` within each file, and across files too if
    ``disjoint_files`` is set. ``dense`` files are stored more compactly, which is unsuitable for
    dimensions because Spark uses file size to decide whether to broadcast a table.
    """

    partition_by: str | None = None
    shard_by: str | None = None
    sort_by: tuple[str, ...] = ()
    disjoint_files: bool = False
    bloom_filters: tuple[str, ...] = ()
    dense: bool = False

    @property
    def folder_column(self) -> str | None:
        return SHARD if self.shard_by else self.partition_by


@dataclass(frozen=True)
class Table:
    """A table definition. Without ``fields``, the table takes its schema from the written data."""

    name: str
    comment: str
    fields: tuple[Field, ...] = ()
    natural_key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def primary_key(self) -> str:
        """The column referenced by other tables' foreign keys."""
        return self.surrogate_key or self.natural_key[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(f.name, f.dtype, metadata={"comment": f.comment})
                for f in self.fields
            ]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        by_name = {field.name: field for field in self.fields}
        return tuple(by_name[name] for name in names)
