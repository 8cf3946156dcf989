"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small constant DataFrame, such as report labels, without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute named SQL aggregates for several columns in one pass; one row per ``column_name``."""
    structs = [
        f"struct('{column}' AS column_name, "
        + ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
        + ")"
        for column, aggregates in metrics.items()
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS figures").selectExpr(
        "inline(figures)"
    )


def row_counts(
    spark: SparkSession, tables: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each of its DataFrames."""
    metrics = list(dict.fromkeys(metric for dfs in tables.values() for metric in dfs))
    labelled_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"'{metric}' AS figure")
        for name, dfs in tables.items()
        for metric, df in dfs.items()
    )
    names_df = literal_frame(
        spark, [{"table_name": name} for name in tables], "table_name string"
    )
    return (
        union_all([labelled_df, names_df])
        .groupBy("table_name")
        .agg(
            *(F.count_if(F.col("figure") == metric).alias(metric) for metric in metrics)
        )
    )
