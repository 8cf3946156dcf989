"""Detect duplicate claims, overlapping stays and duplicate patient registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS
from wardhouse.functions.clinical import is_discharged_stay
from wardhouse.operators.graphs import connected_components
from wardhouse.operators.intervals import follows_within
from wardhouse.operators.joins import semi_join, lookup
from wardhouse.operators.ordered import (
    asof_join,
    max_before,
    min_before,
    sum_before,
    with_running,
)
from wardhouse.plans.persons import matching_registrations
from wardhouse.reports.common import with_readmitted
from wardhouse.sources.reader import SourceLike, open_source
from wardhouse.sources.scratch import materialize


def duplicate_claims(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return claims with the same encounter and positive amount as an earlier claim.

    The original is the earliest by claim date (nulls last), with ties broken by lowest id.
    """
    match_cols = ["encounter_id", "claim_amount"]
    claims = (
        open_source(spark, source)["billing"]
        .filter(F.isnotnull("encounter_id") & (F.col("claim_amount") > 0))
        .select("billing_id", *match_cols, "allowed_amount", "claim_date")
    )
    duplicate_keys = (
        claims.groupBy(*match_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(*match_cols)
    )
    order_cols = ["undated", "claim_date", "billing_id"]
    ranked = with_running(
        semi_join(claims, duplicate_keys).withColumn("undated", F.isnull("claim_date")),
        match_cols,
        order_cols,
        earlier=sum_before(F.lit(1)),
        original=min_before(F.struct(*order_cols)),
    )
    return ranked.filter(F.col("earlier") > 0).select(
        "billing_id",
        *match_cols,
        "allowed_amount",
        F.col("original.billing_id").alias("original_billing_id"),
        F.datediff("claim_date", "original.claim_date").alias("days_after"),
        (F.col("earlier") + 1).cast("int").alias("copy_number"),
    )


def overlapping_inpatient_stays(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return inpatient stays that begin before an earlier stay of the same patient has ended."""
    stays = (
        open_source(spark, source)["encounters"]
        .filter(
            is_discharged_stay() & (F.col("discharge_date") > F.col("encounter_date"))
        )
        .select("encounter_id", "patient_id", "encounter_date", "discharge_date")
    )
    # Invert the id so that the max breaks discharge date ties by lowest id.
    discharge_sort_key = F.struct(
        "discharge_date", F.bitwise_not("encounter_id").alias("inverted_id")
    )
    covered_until = F.col("cover.discharge_date")
    order_cols = ["encounter_date", "encounter_id"]
    return (
        with_running(
            stays, ["patient_id"], order_cols, cover=max_before(discharge_sort_key)
        )
        .filter(F.col("encounter_date") < covered_until)
        .select(
            "encounter_id",
            "patient_id",
            F.bitwise_not("cover.inverted_id").alias("covering_encounter_id"),
            covered_until.alias("covered_until"),
            (F.col("discharge_date") <= covered_until).alias("contained"),
        )
    )


def link_duplicate_patients(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group registrations into persons, each identified by its lowest ``patient_id``.

    Registrations match on MRN, or on first name, last name and date of birth, ignoring case and
    surrounding spaces. Matching is transitive.
    """
    patients = open_source(spark, source)["patients"]
    duplicates = connected_components(matching_registrations(patients)).toDF(
        "patient_id", "person_id"
    )
    group_sizes = duplicates.groupBy("person_id").agg(
        (F.count("*") + 1).alias("registrations")
    )
    persons = patients.join(duplicates, "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id")
    )
    return lookup(persons, group_sizes, "person_id", "left").fillna(
        1, ["registrations"]
    )


def cross_registration_readmissions(
    spark: SparkSession, source: SourceLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return stays whose patient was readmitted only under a different registration.

    The readmission reports miss these because they match on ``patient_id``.
    """
    tables = open_source(spark, source)
    duplicate_patients = link_duplicate_patients(spark, tables).filter(
        F.col("registrations") > 1
    )
    encounters = materialize(
        lookup(tables["encounters"], duplicate_patients, "patient_id")
    )
    stays = with_readmitted(encounters.filter(is_discharged_stay()), encounters, days)
    return_visits = encounters.groupBy(
        "person_id", F.col("encounter_date").alias("return_date")
    ).agg(F.min("encounter_id").alias("return_encounter_id"))
    unflagged_stays = stays.filter(~F.col("readmitted"))
    return (
        asof_join(
            unflagged_stays,
            return_visits,
            "person_id",
            "discharge_date",
            "return_date",
            forward=True,
        )
        .filter(follows_within("discharge_date", "return_date", days))
        .select(
            "encounter_id",
            "patient_id",
            "person_id",
            "return_encounter_id",
            "return_date",
        )
    )
