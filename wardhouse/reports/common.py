"""Joins and definitions shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS
from wardhouse.operators.intervals import with_follow_up
from wardhouse.operators.joins import lookup
from wardhouse.sources.reader import Source


def with_specialty_name(encounters: DataFrame, source: Source) -> DataFrame:
    """Add ``specialty_name``, dropping rows with no matching provider or specialty."""
    providers = source["providers"].select("provider_id", "specialty_id")
    specialties = source["specialties"].select("specialty_id", "specialty_name")
    return lookup(encounters, providers, "provider_id").join(
        specialties, "specialty_id"
    )


def claims_by_specialty(source: Source) -> DataFrame:
    """Join claims to :func:`with_specialty_name` encounters for specialty and encounter type."""
    encounters = with_specialty_name(source["encounters"], source)
    encounter_attrs = encounters.select(
        "encounter_id", "specialty_name", "encounter_type"
    )
    return lookup(source["billing"], encounter_attrs, "encounter_id")


def with_readmitted(
    stays: DataFrame, encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``readmitted``: whether the patient has any encounter within ``days`` after discharge.

    Compares exact timestamps. A stay that ends before it starts can match as its own readmission.
    """
    starts = encounters.select(
        "patient_id", F.col("encounter_date").alias("return_date")
    )
    joined = with_follow_up(
        stays, starts, "patient_id", "discharge_date", "return_date", days
    )
    return joined.withColumn("readmitted", F.isnotnull("return_date")).drop(
        "return_date"
    )


def code_links(source: Source) -> tuple[DataFrame, DataFrame]:
    """Return the diagnosis and procedure links as (encounter, code id) rows, dropping nulls."""
    return (
        source["encounter_diagnoses"].select("encounter_id", "diagnosis_id").dropna(),
        source["encounter_procedures"].select("encounter_id", "procedure_id").dropna(),
    )
