"""The four core reports, computed from the star schema.

Each report reads the warehouse at ``warehouse_dir``. If nothing is loaded there, it first loads
the tables it needs from ``source``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS, TOP_PAIRS
from wardhouse.functions.clinical import INPATIENT
from wardhouse.functions.dates import date_key, date_from_key
from wardhouse.functions.numbers import rate
from wardhouse.model.star import DIM_PATIENT, DIM_SPECIALTY
from wardhouse.operators.intervals import with_follow_up
from wardhouse.operators.ordered import asof_join
from wardhouse.plans.facts import with_source_ids
from wardhouse.plans.marts import open_star
from wardhouse.sources.reader import SourceLike

# Child tables whose dates also determine the end of the date dimension.
_DATED_CHILD_TABLES = ("billing", "encounter_procedures")

_MONTH = ("year", "month_number", "month_name")


def star_monthly_encounters(
    spark: SparkSession,
    source: SourceLike | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count encounters and distinct patients by month, specialty and encounter type."""
    star = open_star(spark, source, warehouse_dir)
    return (
        _facts_with_date_and_specialty(star)
        .join(star["dim_encounter_type"], "encounter_type_key")
        .groupBy(*_MONTH, "specialty_name", "encounter_type_name")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
        )
        .orderBy("year", "month_number", "specialty_name", "encounter_type_name")
    )


def star_top_pairs(
    spark: SparkSession,
    source: SourceLike | None = None,
    warehouse_dir: str | None = None,
    top: int = TOP_PAIRS,
) -> DataFrame:
    """Return the diagnosis and procedure pairs with the highest precomputed encounter counts.

    Pairs are keyed by ID, so the same codes may appear more than once.
    """
    star = open_star(spark, source, warehouse_dir, pairs=True)
    return (
        star["fact_diag_proc_pairs"]
        .join(star["dim_diagnosis"], "diagnosis_key")
        .join(star["dim_procedure"], "procedure_key")
        .select("icd10_code", "cpt_code", "encounter_count")
        .orderBy(F.desc("encounter_count"), "icd10_code", "cpt_code")
        .limit(top)
    )


def star_readmission_rate(
    spark: SparkSession,
    source: SourceLike | None = None,
    warehouse_dir: str | None = None,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Compute the :func:`inpatient_cohort` readmission rate per specialty, using calendar days."""
    star = open_star(spark, source, warehouse_dir, dated=_DATED_CHILD_TABLES)
    encounter_starts = star["fact_encounters"].select(
        "patient_key", date_from_key("encounter_date_key").alias("return_day")
    )
    cohort = inpatient_cohort(star, days)
    return (
        with_follow_up(
            cohort, encounter_starts, "patient_key", "discharge_day", "return_day", days
        )
        .join(star["dim_specialty"], "specialty_key")
        .groupBy("specialty_name")
        .agg(
            F.count("return_day").alias("readmissions"),
            F.count("*").alias("inpatient_discharges"),
        )
        .withColumn("readmission_rate", rate("readmissions", "inpatient_discharges"))
        .orderBy(F.desc("readmission_rate"), "specialty_name")
    )


def star_readmission_flags(
    spark: SparkSession,
    source: SourceLike | None = None,
    warehouse_dir: str | None = None,
    days: int = READMISSION_DAYS,
) -> DataFrame:
    """Return each :func:`inpatient_cohort` stay with its readmission flag and next encounter.

    Only encounters up to the cutoff date count. Same-day ties go to the lowest encounter ID.
    """
    star = open_star(spark, source, warehouse_dir, dated=_DATED_CHILD_TABLES)
    visit_days = (
        star["fact_encounters"]
        .groupBy("patient_key", F.col("encounter_date_key").alias("next_date_key"))
        .agg(F.min("encounter_id").alias("next_encounter_id"))
    )
    cohort = inpatient_cohort(star, days)
    cohort_with_next_visit = asof_join(
        cohort,
        visit_days,
        "patient_key",
        "discharge_date_key",
        "next_date_key",
        forward=True,
    )
    is_readmitted = (F.col("next_date_key") <= F.col("cutoff_date_key")).eqNullSafe(
        True
    )
    return with_source_ids(
        cohort_with_next_visit, star, DIM_SPECIALTY, DIM_PATIENT
    ).select(
        "encounter_id",
        "patient_id",
        "specialty_id",
        "discharge_date_key",
        "cutoff_date_key",
        is_readmitted.alias("is_readmitted"),
        F.when(is_readmitted, F.col("next_date_key")).alias("next_date_key"),
        F.when(is_readmitted, F.col("next_encounter_id")).alias("next_encounter_id"),
    )


def star_monthly_revenue(
    spark: SparkSession,
    source: SourceLike | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Sum the allowed amounts of billed encounters by encounter month and specialty."""
    star = open_star(spark, source, warehouse_dir, measured=["billing"])
    return (
        _facts_with_date_and_specialty(star)
        .filter("has_billing")
        .groupBy(*_MONTH, "specialty_name")
        .agg(F.sum("total_allowed_amount").alias("total_allowed_amount"))
        .orderBy(
            "year", "month_number", F.desc("total_allowed_amount"), "specialty_name"
        )
    )


def inpatient_cohort(
    star: Mapping[str, DataFrame], days: int = READMISSION_DAYS
) -> DataFrame:
    """Return discharged inpatient stays whose cutoff (discharge + ``days``) is in ``dim_date``.

    Later discharges are excluded even if already readmitted: their follow-up window is
    incomplete, so counting only their early readmissions would bias the rate.
    """
    # The date dimension has no gaps, so checking against its maximum date is sufficient.
    dim_date = star["dim_date"].coalesce(1)
    max_discharge_key = dim_date.agg(date_key(F.date_sub(F.max("calendar_date"), days)))
    inpatient_type = star["dim_encounter_type"].filter(
        F.col("encounter_type_name") == INPATIENT
    )
    cutoff = F.date_add("discharge_day", days)
    return (
        star["fact_encounters"]
        .join(inpatient_type, "encounter_type_key", "left_semi")
        .withColumn("discharge_day", date_from_key("discharge_date_key"))
        .filter(F.col("discharge_date_key") <= max_discharge_key.scalar())
        .select(
            "encounter_id",
            "patient_key",
            "specialty_key",
            "discharge_date_key",
            "discharge_day",
            date_key(cutoff).alias("cutoff_date_key"),
        )
    )


def _facts_with_date_and_specialty(star: Mapping[str, DataFrame]) -> DataFrame:
    encounter_dates = star["dim_date"].withColumnRenamed(
        "date_key", "encounter_date_key"
    )
    return (
        star["fact_encounters"]
        .join(encounter_dates, "encounter_date_key")
        .join(star["dim_specialty"], "specialty_key")
    )
