"""Count key, not-null and range constraint violations, since Parquet enforces no constraints.

Rules of the same type are tagged with an id and unioned, so any number of them share one shuffle.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.model.table import TEXT, Table
from wardhouse.operators.frames import aggregate_per_column, literal_frame, union_all


class UniqueKey(NamedTuple):
    """A unique constraint on one or more columns of a table."""

    table_name: str
    columns: tuple[str, ...]


class Limit(NamedTuple):
    """A range constraint on a SQL expression over a column, such as its length."""

    column_name: str
    measure: str
    lowest: int | Decimal
    highest: int | Decimal


def count_repeats(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]
) -> DataFrame:
    """Return ``rows_checked``, ``repeated_values`` and the duplicate row count for each key.

    Rows with a null in the key are never duplicates and are not checked.
    """

    def select_key_values(rule_id: int, key: UniqueKey) -> DataFrame:
        df = tables[key.table_name].select(*key.columns).dropna()
        aliases = [
            f"{field.dataType.typeName()}_{i}" for i, field in enumerate(df.schema)
        ]
        return df.toDF(*aliases).withColumn("number", F.lit(rule_id))

    unioned_df = union_all(
        select_key_values(rule_id, key) for rule_id, key in enumerate(keys)
    )
    counts_df = (
        unioned_df.groupBy(*unioned_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("number")
        .agg(
            F.sum("copies").alias("rows_checked"),
            F.count_if(F.col("copies") > 1).alias("repeated_values"),
            F.sum(F.col("copies") - 1).alias("violation_count"),
        )
    )
    labels = [
        {"table_name": key.table_name, "rule": ",".join(key.columns)} for key in keys
    ]
    return _attach_rule_labels(labels, counts_df)


def count_repeated_ids(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]
) -> DataFrame:
    """Compute only the ``violation_count`` of :func:`count_repeats` for one-column integer keys.

    Each block of 64 consecutive values is aggregated to a bitmask and a row count before the
    shuffle, so sequentially assigned keys shuffle 1/64 as many rows.
    """
    unioned_df = union_all(
        tables[name].selectExpr(f"{rule_id} AS number", f"bigint({column}) AS id")
        for rule_id, (name, (column,)) in enumerate(keys)
    )
    counts_df = (
        unioned_df.dropna()
        .groupBy("number", F.shiftright("id", 6))
        .agg(
            F.expr(
                "count(*) - bit_count(bit_or(shiftleft(1L, int(id & 63)))) AS surplus"
            )
        )
        .groupBy("number")
        .agg(F.sum("surplus").alias("violation_count"))
    )
    labels = [{"table_name": name, "rule": column} for name, (column,) in keys]
    return _attach_rule_labels(labels, counts_df)


def count_duplicate_int_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]
) -> DataFrame:
    """Compute only the ``violation_count`` of :func:`count_repeats` for two-column integer keys.

    Rows that differ only in the low 15 bits of the first column are shuffled as one set of those
    bits, so each row takes two bytes and no set exceeds 32,768 elements.
    """
    unioned_df = union_all(
        tables[name].selectExpr(
            f"{rule_id} AS number", f"bigint({a}) AS a", f"bigint({b}) AS b"
        )
        for rule_id, (name, (a, b)) in enumerate(keys)
    )
    counts_df = (
        unioned_df.dropna()
        .groupBy("b", "number", F.shiftright("a", 15))
        .agg(F.expr("count(*) - size(collect_set(smallint(a & 32767))) AS surplus"))
        .groupBy("number")
        .agg(F.sum("surplus").alias("violation_count"))
    )
    labels = [
        {"table_name": key.table_name, "rule": ",".join(key.columns)} for key in keys
    ]
    return _attach_rule_labels(labels, counts_df)


def count_orphans(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    table_defs: Mapping[str, Table],
) -> DataFrame:
    """Count nulls, orphan rows and missing parent ids for each foreign key of ``children``.

    Children are matched to parents with a union and aggregation rather than a join, so a hot key
    is reduced to one row per task before the shuffle.
    """
    rules = [
        (name, field) for name in children for field in table_defs[name].foreign_keys
    ]

    def unpivot_ids(df: DataFrame, columns: dict[int, str], side: str) -> DataFrame:
        pairs = ", ".join(
            f"{rule_id}, bigint({name})" for rule_id, name in columns.items()
        )
        return df.selectExpr(
            f"stack({len(columns)}, {pairs}) AS (number, id)", f"1 AS {side}"
        )

    fk_columns: dict[str, dict[int, str]] = {}
    pk_columns: dict[str, dict[int, str]] = {}
    for rule_id, (name, field) in enumerate(rules):
        fk_columns.setdefault(name, {})[rule_id] = field.name
        pk_columns.setdefault(field.parent, {})[rule_id] = table_defs[
            field.parent
        ].primary_key
    unioned_df = union_all(
        [
            unpivot_ids(children[name], columns, "child")
            for name, columns in fk_columns.items()
        ]
        + [
            unpivot_ids(parents[name], columns, "parent")
            for name, columns in pk_columns.items()
        ]
    )
    is_orphan = F.isnotnull("id") & (F.col("parents") == 0)
    counts_df = (
        unioned_df.groupBy("number", "id")
        .agg(F.count("child").alias("children"), F.count("parent").alias("parents"))
        .groupBy("number")
        .agg(
            F.sum(F.when(F.isnull("id"), F.col("children"))).alias("null_count"),
            F.sum(F.when(is_orphan, F.col("children"))).alias("violation_count"),
            F.count_if(is_orphan).alias("missing_ids"),
        )
    )
    labels = [
        {"table_name": name, "column_name": field.name, "parent_table": field.parent}
        for name, field in rules
    ]
    return _attach_rule_labels(labels, counts_df)


def has_orphans(child_df: DataFrame, parent_df: DataFrame) -> bool:
    """Return whether any child row with a non-null ``id`` has no parent matching on all columns.

    Each block of 64 consecutive ids is aggregated to two bitmasks before the shuffle. This is exact
    and far cheaper than :func:`count_orphans`, but cannot count the orphan rows.
    """
    bit = F.expr("shiftleft(1L, int(id & 63))")
    unioned_df = union_all(
        [child_df.withColumn("named", bit), parent_df.withColumn("held", bit)]
    )
    blocks_df = (
        unioned_df.filter(F.isnotnull("id"))
        .groupBy(*child_df.drop("id").columns, F.shiftright("id", 6))
        .agg(F.expr("bit_or(named) & ~ifnull(bit_or(held), 0L) AS missing"))
    )
    return blocks_df.filter("missing <> 0").count() > 0


def count_nulls(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and blank strings (empty or only spaces), returning one row per column."""
    string_columns = {field.name for field in df.schema if field.dataType == TEXT}
    metrics = {
        name: {
            "rows_checked": "count(*)",
            "violation_count": f"count(*) - count({name})",
            "blank_count": (
                f"count_if(trim({name}) = '')" if name in string_columns else "0L"
            ),
        }
        for name in columns
    }
    return aggregate_per_column(df, metrics).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def count_limit_violations(
    table_name: str, df: DataFrame, limits: Sequence[Limit]
) -> DataFrame:
    """Return the non-null count, out-of-range count and maximum absolute value for each limit."""
    metrics = {
        column: {
            "values_checked": f"count({expr})",
            "violation_count": f"count_if({expr} < {min_value} OR {expr} > {max_value})",
            "largest": f"greatest(max({expr})::decimal(22, 2), -min({expr})::decimal(22, 2))",
        }
        for column, expr, min_value, max_value in limits
    }
    return aggregate_per_column(df, metrics).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def _attach_rule_labels(
    labels: list[dict[str, str]], counts_df: DataFrame
) -> DataFrame:
    """Replace rule ids with their labels. Rules with no input rows get zero counts."""
    label_rows = [{"number": rule_id, **label} for rule_id, label in enumerate(labels)]
    schema = ", ".join(["number int", *(f"{name} string" for name in labels[0])])
    return (
        union_all(
            [literal_frame(counts_df.sparkSession, label_rows, schema), counts_df]
        )
        .groupBy("number")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*labels[0], *counts_df.drop("number").columns)
            )
        )
        .drop("number")
        .fillna(0)
    )
