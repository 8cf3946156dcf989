"""The four core reports, computed directly from the source tables.

These reports need no warehouse load and count every row that has a specialty. The star schema
reports differ by design; :mod:`wardhouse.quality.reconciliation` explains each difference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS, TOP_PAIRS
from wardhouse.functions.clinical import is_inpatient
from wardhouse.functions.dates import month_label, month_start
from wardhouse.functions.numbers import rate
from wardhouse.operators.pairs import build_baskets, count_pairs
from wardhouse.reports.common import (
    claims_by_specialty,
    code_links,
    with_readmitted,
    with_specialty_name,
)
from wardhouse.sources.reader import SourceLike, open_source

MONTHLY_GROUP = ("month_start", "specialty_name", "encounter_type")


def source_monthly_encounters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count encounters and distinct patients by month, specialty and type, keeping null groups."""
    tables = open_source(spark, source)
    return (
        with_specialty_name(tables["encounters"], tables)
        .withColumn("month_start", month_start("encounter_date"))
        .groupBy(*MONTHLY_GROUP)
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .orderBy(*map(F.asc_nulls_last, MONTHLY_GROUP))
    )


def source_top_pairs(
    spark: SparkSession, source: SourceLike, top: int = TOP_PAIRS
) -> DataFrame:
    """Return the diagnosis and procedure code pairs that co-occur in the most encounters.

    IDs that share a code are counted together, and null is treated as a distinct code.
    """
    tables = open_source(spark, source)
    diagnoses, procedures = code_links(tables)
    baskets = build_baskets(
        _canonicalize_code_ids(
            diagnoses, tables["diagnosis_codes"], "diagnosis_id", "icd10_code"
        ),
        _canonicalize_code_ids(
            procedures, tables["procedure_codes"], "procedure_id", "cpt_code"
        ),
        "encounter_id",
    )
    return (
        count_pairs(baskets, "encounter_id", "encounter_count")
        .join(tables["diagnosis_codes"], "diagnosis_id")
        .join(tables["procedure_codes"], "procedure_id")
        .select("icd10_code", "cpt_code", "encounter_count")
        .orderBy(
            F.desc("encounter_count"),
            *map(F.asc_nulls_last, ("icd10_code", "cpt_code")),
        )
        .limit(top)
    )


def source_readmission_rate(
    spark: SparkSession, source: SourceLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the inpatient readmission rate per specialty, using exact timestamps.

    Stays without a discharge count in the denominator but are never flagged as readmitted.
    """
    tables = open_source(spark, source)
    stays = with_specialty_name(tables["encounters"].filter(is_inpatient()), tables)
    return (
        with_readmitted(stays, tables["encounters"], days)
        .groupBy("specialty_name")
        .agg(
            F.count("*").alias("inpatient_discharges"),
            F.count_if("readmitted").alias("readmitted_in_30d"),
        )
        .withColumn(
            "readmission_rate", rate("readmitted_in_30d", "inpatient_discharges")
        )
        .orderBy(F.desc("readmission_rate"), F.asc_nulls_last("specialty_name"))
    )


def source_monthly_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum allowed amounts by claim month and specialty, regardless of claim status.

    The total is null if every amount in the group is null.
    """
    return (
        claims_by_specialty(open_source(spark, source))
        .withColumns(
            {"month": month_start("claim_date"), "speciality": F.col("specialty_name")}
        )
        .groupBy("month", "speciality")
        .agg(F.sum("allowed_amount").alias("total_allowed_amount"))
        .withColumn("month", month_label("month"))
        .orderBy(
            F.asc_nulls_last("month"),
            F.desc_nulls_first("total_allowed_amount"),
            "speciality",
        )
    )


def _canonicalize_code_ids(
    links: DataFrame, codes: DataFrame, id_col: str, code_col: str
) -> DataFrame:
    """Map each ID to the lowest ID for its code; integers aggregate much faster than strings."""
    # The code tables don't grow, and a single partition lets the window run without a shuffle.
    canonical_ids = codes.coalesce(1).selectExpr(
        id_col, f"min({id_col}) OVER (PARTITION BY {code_col}) AS lowest"
    )
    return links.join(canonical_ids, id_col).selectExpr(
        "encounter_id", f"lowest AS {id_col}"
    )
