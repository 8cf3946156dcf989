"""Shared business rules for encounters, diagnoses and claims."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected encounter types and claim statuses. Source data may contain other values.
OUTPATIENT, INPATIENT, EMERGENCY = ENCOUNTER_TYPES = ("Outpatient", "Inpatient", "ER")
PAID, DENIED, PENDING = CLAIM_STATUSES = ("Paid", "Denied", "Pending")


def is_inpatient() -> Column:
    """Check whether the encounter type is exactly ``Inpatient``."""
    return F.col("encounter_type") == INPATIENT


def is_emergency() -> Column:
    """Check whether the encounter type is exactly ``ER``."""
    return F.col("encounter_type") == EMERGENCY


def is_discharged_stay() -> Column:
    """Check whether an encounter is a discharged inpatient stay eligible for readmission."""
    return is_inpatient() & F.isnotnull("patient_id") & F.isnotnull("discharge_date")


def length_of_stay_days() -> Column:
    """Return the days from encounter start to discharge; 0 if negative or either date is null."""
    return F.greatest(F.datediff("discharge_date", "encounter_date"), F.lit(0))


def has_claim_status(status: str) -> Column:
    """Check whether a claim has ``status``, ignoring case and surrounding spaces. Never null."""
    return F.lower(F.trim("claim_status")).eqNullSafe(status.lower())


def diagnosis_category() -> Column:
    """Return the ICD-10 category: the first three characters of the trimmed, upper-cased code."""
    return F.substring(F.upper(F.trim("icd10_code")), 1, 3)


def primary_diagnosis_value(value: Column | str) -> Column:
    """Aggregate an encounter's diagnoses to the ``value`` of the row with the lowest sequence.

    The lowest ``encounter_diagnosis_id`` breaks ties; rows with a null sequence or value are
    ignored. The sequence and ID are packed into one decimal so Spark can use hash aggregation,
    whereas a struct would require sort aggregation.
    """
    sort_key = F.expr("diagnosis_sequence * 1E20BD + encounter_diagnosis_id")
    return F.min_by(value, F.when(F.isnotnull(value), sort_key))
