"""Register a published warehouse version in the Spark catalog for SQL access.

Each table is exposed as a view over an external table that lists exactly that version's
partitions. A new version gets new external tables in a separate database, and the views are then
repointed one at a time, so a view never exposes a partially updated table.
"""

from __future__ import annotations

import hashlib
import re
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardhouse.model.table import LOAD, SHARD, TEXT, UPDATES
from wardhouse.sources import files

if TYPE_CHECKING:
    from wardhouse.sources.warehouse import Snapshot

_EXTERNAL_NAME = re.compile(r"(\w+)__[0-9a-f]{16}")


def register_tables(snapshot: Snapshot, database: str) -> None:
    """Register the snapshot's tables as views in ``database``, with their comments.

    Only tables that changed since the last registration are updated. Data files are untouched.
    """
    spark = snapshot.spark
    root = snapshot.warehouse.root
    view_db = _quote_identifier(database)
    external_db = _quote_identifier(f"{database}_files")
    for name in (view_db, external_db):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(f'{root}/_catalog')}"
        )
    existing_views = _table_names(spark, view_db)
    existing_tables = set(
        filter(_EXTERNAL_NAME.fullmatch, _table_names(spark, external_db))
    )
    targets = {name: _external_name(snapshot, name) for name in snapshot}
    changed = {
        _EXTERNAL_NAME.fullmatch(name)[1]
        for name in existing_tables ^ set(targets.values())
    }
    view_names = {name.removesuffix(UPDATES) for name in targets}
    for name in sorted(
        {name.removesuffix(UPDATES) for name in changed} | (view_names - existing_views)
    ):
        view = f"{view_db}.{_quote_identifier(name)}"
        if name not in targets:
            spark.sql(f"DROP VIEW IF EXISTS {view}")
            continue
        parts = {
            part: f"{external_db}.{targets[part]}"
            for part in {name, name + UPDATES} & {*targets}
        }
        for part, table in parts.items():
            _create_external_table(snapshot, part, table)
        query = _current_rows_sql(snapshot, name, parts)
        comment = snapshot.stored[name].comment
        if name in existing_views:
            spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            spark.sql(
                f"CREATE VIEW {view} COMMENT {_quote_literal(comment)} AS {query}"
            )
    for name in existing_tables - set(targets.values()):
        if spark.catalog.getTable(f"{external_db}.{name}").tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {external_db}.{name}")
    files.append_text(spark, f"{root}/_served/{database}", str(snapshot.version))


def get_registered_versions(spark: SparkSession, root: str) -> set[int]:
    """Return the warehouse versions most recently registered in each database."""
    folder = f"{root}/_served"
    databases = files.list_names(spark, folder)
    return {
        int(files.read_latest_text(spark, f"{folder}/{name}") or 0)
        for name in databases
    }


def _table_names(spark: SparkSession, database: str) -> set[str]:
    return {
        table.tableName for table in spark.sql(f"SHOW TABLES IN {database}").collect()
    }


def _external_name(snapshot: Snapshot, name: str) -> str:
    columns = _schema(snapshot, name).simpleString()
    hash_input = repr((snapshot.warehouse.root, columns, snapshot.folders(name)))
    return f"{name}__{hashlib.sha256(hash_input.encode()).hexdigest()[:16]}"


def _schema(snapshot: Snapshot, name: str) -> StructType:
    return StructType.fromJson(snapshot.stored[name].schema)


def _create_external_table(snapshot: Snapshot, name: str, table: str) -> None:
    spark = snapshot.spark
    metadata = snapshot.stored[name]
    ddl = _schema(snapshot, name).add(LOAD, TEXT).toDDL()
    partition_cols = ", ".join(
        column for column in (LOAD, metadata.folder_column) if column
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet PARTITIONED BY ({partition_cols}) "
        f"LOCATION {_quote_literal(f'{snapshot.warehouse.root}/{name}')}"
    )
    if metadata.folders:
        partitions = " ".join(map(_partition_clause, metadata.folders))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")


def _current_rows_sql(snapshot: Snapshot, name: str, tables: dict[str, str]) -> str:
    columns = [
        _quote_identifier(column)
        for column in _schema(snapshot, name).names
        if column != SHARD
    ]
    select = f"SELECT {', '.join(columns)} FROM"
    updates = tables.get(name + UPDATES)
    merge_clause = (
        f" ANTI JOIN {updates} USING ({columns[0]}) UNION ALL {select} {updates}"
    )
    return f"{select} {tables[name]}{merge_clause if updates else ''}"


def _partition_clause(folder: str) -> str:
    spec = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_quote_literal(value)}' for name, value in spec)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
