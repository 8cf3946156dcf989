"""Helpers that read warehouse files directly, bypassing the code under test."""

import shutil

import duckdb

from tests.comparing import in_order
from wardhouse import Snapshot, Warehouse
from wardhouse.model.star import STAR_TABLES
from wardhouse.model.table import Table


def read_stored_rows(snapshot: Snapshot, table_name: str) -> list[dict]:
    files = [
        f"{snapshot.warehouse.root}/{table_name}/{folder}/*.parquet"
        for folder in snapshot.folders(table_name)
    ]
    if not files:
        return []
    cursor = duckdb.connect().execute(
        "SELECT * EXCLUDE (load) FROM read_parquet(?, hive_partitioning = true)",
        [files],
    )
    columns = [column for column, *_ in cursor.description]
    return [dict(zip(columns, values)) for values in cursor.fetchall()]


def read_column_by_key(
    snapshot: Snapshot, table_name: str, key_col: str, value_col: str
) -> dict:
    """Return a mapping from `key_col` to `value_col`, asserting that the keys are unique."""
    rows = read_stored_rows(snapshot, table_name)
    values_by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def read_surrogate_keys(snapshot: Snapshot, table: Table) -> dict:
    """Return a table's mapping from natural key to surrogate key."""
    return read_column_by_key(
        snapshot, table.name, table.natural_key[0], table.surrogate_key
    )


def read_comparable_tables(
    snapshot: Snapshot, *table_names: str
) -> dict[str, list[tuple]]:
    """Read star tables, replacing surrogate keys with natural keys to compare across warehouses."""
    natural_keys = {
        name: read_column_by_key(
            snapshot, name, table.surrogate_key, table.natural_key[0]
        )
        for name, table in STAR_TABLES.items()
        if table.surrogate_key
    }

    def normalize_row(table_name: str, row: dict) -> tuple:
        table = STAR_TABLES[table_name]
        return tuple(
            (
                natural_keys[f.parent][row[f.name]]
                if f.parent in natural_keys
                else row[f.name]
            )
            for f in table.fields
            if f.name != table.surrogate_key
        )

    return {
        name: in_order(
            normalize_row(name, row) for row in read_stored_rows(snapshot, name)
        )
        for name in table_names or STAR_TABLES
    }


def copy_snapshot(warehouse: Warehouse, snapshot: Snapshot) -> Snapshot:
    """Copy a shared warehouse into the test's warehouse and return its current snapshot."""
    shutil.copytree(snapshot.warehouse.root, warehouse.root)
    return warehouse.current()
