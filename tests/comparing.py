"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same files."""

import math
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB, registering the tables in ``source_dir`` as views and Spark's ``crc32``."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for path in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query(source_dir: str | Path, sql: str) -> list[tuple]:
    return connect(source_dir).execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_matches_sql(
    df: DataFrame, source_dir: str | Path, sql: str, ordered: bool = False
) -> int:
    """Assert that column names, types and rows match the query result, and return the row count.

    Doubles are compared with a small tolerance.
    """
    cursor = connect(source_dir).execute(sql)
    assert df.dtypes == [
        (name, _to_spark_type(dtype)) for name, dtype, *_ in cursor.description
    ]
    normalize = list if ordered else in_order
    actual = normalize(map(tuple, df.collect()))
    expected = normalize(cursor.fetchall())
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)
    return len(actual)


def _to_spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower()
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-15)
    return found == expected
