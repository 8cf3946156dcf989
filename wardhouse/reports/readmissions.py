"""Readmission reports: rates by diagnosis and age group, and readmission chains."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS
from wardhouse.functions.ages import age_columns
from wardhouse.functions.clinical import (
    diagnosis_category,
    is_discharged_stay,
    is_inpatient,
    primary_diagnosis_value,
)
from wardhouse.functions.numbers import coalesce_zero, rate
from wardhouse.operators.frames import union_all
from wardhouse.operators.graphs import find_terminal_nodes
from wardhouse.operators.intervals import follows_within
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import asof_join, first_after, with_running
from wardhouse.reports.common import with_readmitted
from wardhouse.sources.reader import SourceLike, open_source
from wardhouse.sources.scratch import materialize


def readmission_by_primary_diagnosis(
    spark: SparkSession, source: SourceLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the readmission rate per primary diagnosis ICD-10 category (null if uncoded)."""
    tables = open_source(spark, source)
    categories = tables["diagnosis_codes"].select(
        "diagnosis_id", diagnosis_category().alias("category")
    )
    primary_diagnoses = (
        tables["encounter_diagnoses"]
        .join(categories.dropna(), "diagnosis_id", "left_semi")
        .groupBy("encounter_id")
        .agg(primary_diagnosis_value("diagnosis_id").alias("diagnosis_id"))
    )
    stays = tables["encounters"].filter(is_discharged_stay())
    return (
        with_readmitted(stays, tables["encounters"], days)
        .join(primary_diagnoses, "encounter_id", "left")
        .join(categories, "diagnosis_id", "left")
        .groupBy("category")
        .agg(F.count("*").alias("stays"), F.count_if("readmitted").alias("readmitted"))
        .withColumn("readmission_rate", rate("readmitted", "stays"))
    )


def readmission_by_age_group(
    spark: SparkSession,
    source: SourceLike,
    as_of: date | None = None,
    windows: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Count return visits (any type and inpatient) per age group, gender and window in days."""
    tables = open_source(spark, source)
    encounters = tables["encounters"]
    encounter_starts = encounters.dropna(
        subset=["patient_id", "encounter_date"]
    ).select(
        "patient_id",
        "encounter_id",
        F.col("encounter_date").alias("moment"),
        F.lit(False).alias("is_discharge"),
        is_inpatient().alias("is_admission"),
    )
    discharges = encounters.filter(is_discharged_stay()).select(
        "patient_id",
        "encounter_id",
        F.col("discharge_date").alias("moment"),
        F.lit(True).alias("is_discharge"),
    )
    stays = with_running(
        union_all([encounter_starts, discharges]),
        ["patient_id"],
        ["moment", "is_discharge", "encounter_id"],
        next_visit=first_after(F.when(~F.col("is_discharge"), F.col("moment"))),
        next_stay=first_after(F.when(F.col("is_admission"), F.col("moment"))),
    ).filter("is_discharge")
    patients = (
        tables["patients"]
        .dropna(subset="date_of_birth")
        .withColumns(age_columns(as_of))
    )
    window_metrics = [
        F.struct(
            F.lit(days).alias("window_days"),
            F.count("*").alias("stays"),
            F.count_if(follows_within("moment", "next_visit", days)).alias("returned"),
            F.count_if(follows_within("moment", "next_stay", days)).alias(
                "returned_inpatient"
            ),
        )
        for days in windows
    ]
    return (
        lookup(stays, patients, "patient_id")
        .groupBy("age_group", "gender")
        .agg(F.array(*window_metrics).alias("windows"))
        .select("age_group", "gender", F.inline("windows"))
        .withColumn("return_rate", rate("returned", "stays"))
    )


def readmission_chains(
    spark: SparkSession, source: SourceLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Link each inpatient stay to the next and last stays in its readmission chain.

    A stay's successor is the patient's earliest stay that starts within ``days`` days after its
    discharge, with ties broken by the lowest encounter id.
    """
    stays = (
        open_source(spark, source)["encounters"]
        .filter(
            is_discharged_stay() & (F.col("discharge_date") >= F.col("encounter_date"))
        )
        .select("encounter_id", "patient_id", "encounter_date", "discharge_date")
    )
    admissions = stays.groupBy(
        "patient_id", F.col("encounter_date").alias("next_start")
    ).agg(F.min("encounter_id").alias("next_encounter_id"))
    successor = F.when(
        follows_within("discharge_date", "next_start", days), F.col("next_encounter_id")
    )
    joined = asof_join(
        stays, admissions, "patient_id", "discharge_date", "next_start", forward=True
    )
    linked_stays = materialize(
        joined.withColumn("next_encounter_id", successor).drop("next_start")
    )
    terminal_nodes = find_terminal_nodes(
        linked_stays.select("encounter_id", "next_encounter_id").dropna()
    )
    chains = linked_stays.join(
        terminal_nodes.withColumnRenamed("node", "encounter_id"), "encounter_id", "left"
    ).withColumn("last_encounter_id", F.coalesce("last", "encounter_id"))
    discharges = stays.select("encounter_id", "discharge_date").toDF(
        "last_encounter_id", "closed"
    )
    return lookup(chains, discharges, "last_encounter_id").select(
        "encounter_id",
        "patient_id",
        "next_encounter_id",
        "last_encounter_id",
        coalesce_zero("steps").alias("readmissions_ahead"),
        F.datediff("closed", "encounter_date").alias("chain_days"),
    )
