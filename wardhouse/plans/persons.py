"""Match duplicate patient registrations and remap patient keys using stored merges."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.model.source import PATIENTS
from wardhouse.model.star import DIM_PATIENT
from wardhouse.model.table import BIGINT, Field, Table
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup

MERGED_PATIENTS = Table(
    "merged_patients",
    "The registrations whose facts count under another registration of the same person.",
    (
        *PATIENTS.pick("patient_id"),
        Field("survivor_id", BIGINT, "The registration that stays."),
    ),
    natural_key=("patient_id",),
)


def matching_registrations(patients: DataFrame) -> DataFrame:
    """Return edges from each matched ``patient_id`` to the ``lowest`` id in its match group.

    Registrations match on MRN, or on first name, last name and date of birth, ignoring case and
    surrounding spaces. The edge count is linear in group size rather than quadratic, which matters
    when many rows share a placeholder value.
    """
    normalized = patients.withColumns(
        {name: _normalized(name) for name in ("mrn", "first_name", "last_name")}
    )

    def build_edges(*match_cols: str) -> DataFrame:
        candidates = normalized.select("patient_id", *match_cols).dropna()
        groups = candidates.groupBy(*match_cols).agg(
            F.min("patient_id").alias("lowest"), F.count("*").alias("size")
        )
        duplicate_groups = groups.filter(F.col("size") > 1)
        return lookup(candidates, duplicate_groups, match_cols).select(
            "patient_id", "lowest"
        )

    return union_all(
        [build_edges("mrn"), build_edges("first_name", "last_name", "date_of_birth")]
    )


def survivor_keys(star: Mapping[str, DataFrame]) -> DataFrame:
    """Map each merged ``patient_key`` to the ``survivor_key`` that replaces it."""
    patient_keys = star[DIM_PATIENT.name].select("patient_id", "patient_key")
    return (
        star[MERGED_PATIENTS.name]
        .join(patient_keys, "patient_id")
        .join(patient_keys.toDF("survivor_id", "survivor_key"), "survivor_id")
        .select("patient_key", "survivor_key")
    )


def with_surviving_patients(df: DataFrame, star: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each merged ``patient_key`` with the surviving patient's key."""
    if MERGED_PATIENTS.name not in star:
        return df
    joined = lookup(df, survivor_keys(star), "patient_key", "left")
    return joined.withColumn(
        "patient_key", F.coalesce("survivor_key", "patient_key")
    ).drop("survivor_key")


def _normalized(col_name: str) -> Column:
    return F.lower(F.nullif(F.trim(col_name), F.lit("")))
