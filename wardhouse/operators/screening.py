"""Tag rows with the validation rules they fail, and split them into accepted and rejected."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.model.table import Table

REASONS = "reasons"

# Maps each rule name to a SQL condition that is true when a row violates the rule.
ValidationRules = dict[str, str]


def not_null_rules(columns: Iterable[str]) -> ValidationRules:
    """Build a not-null rule for each required column."""
    return {f"null {name}": f"{name} IS NULL" for name in columns}


def length_rules(table: Table) -> ValidationRules:
    """Build a rule for each string column with a declared maximum length, in code points."""
    return {
        f"overlong {field.name}": f"length({field.name}) > {field.max_length}"
        for field in table.fields
        if field.max_length
    }


def range_rules(table: Table) -> ValidationRules:
    """Build a rule for each numeric column with a declared range."""
    return {
        f"out-of-range {field.name}": "{} NOT BETWEEN {} AND {}".format(
            field.name, *field.between
        )
        for field in table.fields
        if field.between
    }


def screen(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Add a ``reasons`` column listing the failed rules in order, or null for a valid row."""
    if not rules:
        return df.withColumn(REASONS, F.lit(None).cast("array<string>"))
    any_violation = " OR ".join(f"({condition})" for condition in rules.values())
    reasons_sql = ", ".join(
        f"if({condition}, array('{name}'), array())"
        for name, condition in rules.items()
    )
    return df.withColumn(
        REASONS, F.expr(f"if({any_violation}, concat({reasons_sql}), null)")
    )


def nullify_quarantine_columns(
    validated_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Set quarantine-only columns to null in valid rows to save space."""
    is_invalid = F.isnotnull(REASONS)
    return validated_df.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in columns}
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(f"{REASONS} IS NULL").drop(REASONS)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return validated_df.filter(f"{REASONS} IS NOT NULL")
