"""Encounter features for the models. Missing inputs yield nulls; no rows are dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.ages import completed_years
from wardhouse.functions.clinical import primary_diagnosis_value
from wardhouse.functions.numbers import coalesce_zero
from wardhouse.operators.joins import lookup
from wardhouse.sources.reader import Source

# Ages above this come from placeholder birth dates and are treated as unknown.
MAX_AGE = 110


def with_patient(encounters: DataFrame, source: Source) -> DataFrame:
    """Add the patient's ``gender`` and ``age`` (in decades) at the start of the encounter."""
    patients = source["patients"].select("patient_id", "date_of_birth", "gender")
    age_years = completed_years("date_of_birth", "encounter_date")
    age_decades = F.when(age_years.between(0, MAX_AGE), age_years / 10)
    return lookup(encounters, patients, "patient_id", "left").withColumn(
        "age", age_decades
    )


def with_specialty(encounters: DataFrame, source: Source) -> DataFrame:
    """Add the provider's ``specialty_id``."""
    providers = source["providers"].select("provider_id", "specialty_id")
    return lookup(encounters, providers, "provider_id", "left")


def with_diagnoses(encounters: DataFrame, source: Source) -> DataFrame:
    """Add ``main_diagnosis`` and the ``diagnoses`` count; both are null for uncoded encounters."""
    diagnosis_summary = (
        source["encounter_diagnoses"]
        .groupBy("encounter_id")
        .agg(
            primary_diagnosis_value("diagnosis_id").alias("main_diagnosis"),
            F.count("diagnosis_id").alias("diagnoses"),
        )
    )
    return encounters.join(diagnosis_summary, "encounter_id", "left")


def with_earlier_visits(encounters: DataFrame, source: Source) -> DataFrame:
    """Add the patient's ``visits_in_month`` and ``visits_in_year`` before the encounter date."""
    day = F.to_date("encounter_date").alias("day")
    patient_window = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))

    def count_prior_visits(lookback_days: int) -> Column:
        return coalesce_zero(
            F.sum("count").over(patient_window.rangeBetween(-lookback_days, -1))
        )

    history = (
        source["encounters"]
        .groupBy("patient_id", day)
        .count()
        .dropna()
        .select(
            "patient_id",
            "day",
            count_prior_visits(30).alias("visits_in_month"),
            count_prior_visits(365).alias("visits_in_year"),
        )
    )
    return lookup(
        encounters.select("*", day), history, ["patient_id", "day"], "left"
    ).drop("day")


def log_scale(value: Column | str) -> Column:
    """Log-transform the magnitude of a count or amount so that outliers don't dominate."""
    return F.log1p(F.abs(value))
