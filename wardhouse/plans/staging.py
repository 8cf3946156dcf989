"""Copy the source into staging tables that satisfy the source database's declared constraints.

The staging directory can then be used as the source of any job that does not need a change log.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.model.source import (
    BASE_TABLES,
    TABLES_BY_DEPENDENCY_LEVEL,
    PATIENTS,
    SOURCE_TABLES,
)
from wardhouse.model.table import Table
from wardhouse.operators.constraints import UniqueKey, count_repeated_ids
from wardhouse.operators.frames import row_counts, union_all
from wardhouse.operators.joins import lookup
from wardhouse.operators.screening import REASONS, accepted, length_rules, screen
from wardhouse.plans import quarantine
from wardhouse.plans.publishing import IntegrityError, open_load
from wardhouse.session import run_concurrently
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.warehouse import Draft, Snapshot


def require_primary_keys(source: Source) -> None:
    """Raise :class:`IntegrityError` if any table has a null or duplicate primary key.

    Ids are counted using bitmasks, so each task holds one entry per block of ids, not per row.
    """
    keys = [UniqueKey(table.name, (table.primary_key,)) for table in BASE_TABLES]
    duplicates = (
        count_repeated_ids(source, keys)
        .filter("violation_count > 0")
        .select("table_name")
    )
    nulls = [
        source[name].filter(F.isnull(column)).select(F.lit(name).alias("table_name"))
        for name, (column,) in keys
    ]
    invalid_tables = sorted(
        row.table_name for row in union_all([duplicates, *nulls]).distinct().collect()
    )
    if invalid_tables:
        raise IntegrityError(
            f"null or repeated primary key in {', '.join(invalid_tables)}"
        )


def validate_table(df: DataFrame, table: Table, staged: Snapshot) -> DataFrame:
    """Flag length violations, MRNs already used by a lower patient id, and orphaned foreign keys.

    Foreign keys are checked against the ``staged`` rows, so rejections cascade to child rows.
    """
    rules = length_rules(table)
    if table == PATIENTS:
        min_id_by_mrn = df.groupBy("mrn").agg(F.min("patient_id").alias("first_holder"))
        df = lookup(df, min_id_by_mrn, "mrn", "left")
        rules["repeated mrn"] = "first_holder < patient_id"
    for field in table.foreign_keys:
        found_col = f"{field.name}_found"
        parent_ids = staged[field.parent].select(
            SOURCE_TABLES[field.parent].primary_key
        )
        parents = parent_ids.toDF(field.name).withColumn(found_col, F.lit(True))
        df = lookup(df, parents, field.name, "left")
        rules[f"dangling {field.name}"] = (
            f"{field.name} IS NOT NULL AND {found_col} IS NULL"
        )
    return screen(df, rules).select(*table.columns, REASONS)


def stage_table(draft: Draft, source: Source, table: Table) -> None:
    """Validate a source table and overwrite its staging and quarantine tables."""
    screened = materialize(validate_table(source[table.name], table, draft))
    run_concurrently(
        draft.spark,
        [
            partial(draft.replace, table, accepted(screened)),
            partial(quarantine.replace, draft, table, screened),
        ],
    )


def stage_source_tables(
    spark: SparkSession, source: SourceLike, staging_dir: str | None = None
) -> DataFrame:
    """Stage the ten source tables and return read, written and rejected row counts for each."""
    tables, staging = open_load(spark, source, staging_dir)
    require_primary_keys(tables)
    draft = staging.draft()
    for level_tables in TABLES_BY_DEPENDENCY_LEVEL:
        with scratch_scope(spark):
            run_concurrently(
                spark, [partial(stage_table, draft, tables, t) for t in level_tables]
            )
    staged = draft.publish()
    dfs_to_count = {
        table.name: {
            "rows_read": tables[table.name],
            "rows_written": staged[table.name],
            "rows_rejected": staged.read(quarantine.quarantine_table(table)),
        }
        for table in BASE_TABLES
    }
    return row_counts(spark, dfs_to_count)
