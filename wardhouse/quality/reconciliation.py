"""Reconcile the source reports against the star schema reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS, TOP_PAIRS
from wardhouse.functions.clinical import is_inpatient
from wardhouse.functions.dates import month_label, month_start
from wardhouse.functions.numbers import money_sum
from wardhouse.operators.intervals import with_follow_up
from wardhouse.operators.joins import semi_join, lookup
from wardhouse.operators.pairs import build_baskets, count_pairs
from wardhouse.operators.screening import REASONS, accepted
from wardhouse.plans.bridges import DIAGNOSES, PROCEDURES, Bridge
from wardhouse.plans.calendar import date_bounds, event_days
from wardhouse.plans.facts import validate_encounters
from wardhouse.reports.common import with_readmitted
from wardhouse.reports.source import MONTHLY_GROUP, source_top_pairs
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.scratch import materialize


def reconcile_monthly_encounters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare the source and star monthly encounter reports, counting rows the fact load drops."""
    has_patient_id = F.isnotnull("patient_id")
    return (
        _reported_encounters(open_source(spark, source))
        .groupBy(*MONTHLY_GROUP, "patient_id")
        .agg(F.count("*").alias("encounters"), F.count_if("is_fact").alias("facts"))
        .groupBy(*MONTHLY_GROUP)
        .agg(
            F.sum("encounters").alias("source_encounters"),
            F.sum("facts").alias("star_encounters"),
            F.count_if(has_patient_id).alias("source_patients"),
            F.count_if(F.col("facts") > 0).alias("star_patients"),
        )
        .withColumn(
            "dropped_encounters", F.col("source_encounters") - F.col("star_encounters")
        )
    )


def reconcile_monthly_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile revenue by claim month with revenue by encounter month, to the cent.

    In every row, ``star_amount = source_amount - dropped_amount - moved_out + moved_in``.
    """
    tables = open_source(spark, source)
    encounters = _reported_encounters(tables).select(
        "encounter_id",
        "specialty_name",
        F.expr("if(is_fact, month_start, null) AS fact_month"),
    )
    revenue = (
        lookup(tables["billing"], encounters, "encounter_id")
        .groupBy(
            "specialty_name",
            month_start("claim_date").alias("claim_month"),
            "fact_month",
        )
        .agg(F.sum("allowed_amount").alias("amount"))
    )
    is_fact = F.isnotnull("fact_month")
    is_star_side = F.col("side") == 1
    month_differs = is_fact & ~F.col("fact_month").eqNullSafe(F.col("claim_month"))
    conditions = {
        "source_amount": ~is_star_side,
        "dropped_amount": ~is_fact,
        "moved_out": ~is_star_side & month_differs,
        "moved_in": is_star_side & month_differs,
        "star_amount": is_star_side,
    }
    return (
        revenue.select(
            "*",
            F.posexplode(F.array("claim_month", "fact_month")).alias("side", "month"),
        )
        .filter(is_fact | ~is_star_side)
        .groupBy(month_label("month").alias("month"), "specialty_name")
        .agg(
            *(
                money_sum(F.when(cond, F.col("amount"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def reconcile_readmission_flags(
    spark: SparkSession, source: SourceLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return inpatient stays whose source and star readmission flags differ, with the reason.

    The source report compares timestamps across all encounters. The star report compares dates
    across fact rows, and its flag is null for stays outside its cohort.
    """
    tables = open_source(spark, source)
    encounters = materialize(
        _reported_encounters(tables).select(
            "encounter_id",
            "patient_id",
            "discharge_date",
            "is_fact",
            is_inpatient().alias("is_stay"),
            F.to_date("encounter_date").alias("return_day"),
        )
    )
    stays = encounters.filter("is_stay").drop("return_day")
    flagged_stays = with_follow_up(
        with_readmitted(stays, tables["encounters"], days).withColumn(
            "discharge_day", F.to_date("discharge_date")
        ),
        encounters.filter("is_fact").select("patient_id", "return_day"),
        "patient_id",
        "discharge_day",
        "return_day",
        days,
    )
    calendar_end = date_bounds(event_days(tables)).select("last_day").scalar()
    exclusion_reason = (
        F.when(~F.col("is_fact"), "not_fact")
        .when(F.isnull("discharge_day"), "undischarged")
        .when(F.date_add("discharge_day", days) > calendar_end, "beyond_calendar")
    )
    mismatch_reason = F.when(F.col("readmitted"), "source_only").otherwise("star_only")
    return (
        flagged_stays.withColumn("outside_cohort", exclusion_reason)
        .select(
            "encounter_id",
            F.col("readmitted").alias("source_flag"),
            F.when(F.isnull("outside_cohort"), F.isnotnull("return_day")).alias(
                "star_flag"
            ),
            F.coalesce("outside_cohort", mismatch_reason).alias("reason"),
        )
        .filter(~F.col("source_flag").eqNullSafe(F.col("star_flag")))
    )


def reconcile_top_pairs(
    spark: SparkSession, source: SourceLike, top: int = TOP_PAIRS
) -> DataFrame:
    """Reconcile the source's top diagnosis-procedure pair counts against the star schema.

    ``dropped_encounters`` counts encounters that have the pair only through links excluded from
    the bridge tables. The rest are split across ``id_pairs`` rows of the star report, and
    ``star_count`` is the highest count among those rows.
    """
    tables = open_source(spark, source)
    join_keys = ["icd10_code", "cpt_code"]
    top_pairs = materialize(source_top_pairs(spark, tables, top))

    def get_top_code_links(bridge: Bridge, code_col: str) -> DataFrame:
        (id_col,) = bridge.codes.table.natural_key
        members = semi_join(bridge.codes.members(tables), top_pairs.select(code_col))
        links = tables[bridge.origin.name].dropna(subset=[id_col, *bridge.required])
        item = F.struct(id_col, code_col).alias(bridge.codes.table.name)
        return lookup(links, members, id_col).select("encounter_id", item)

    facts = accepted(validate_encounters(tables)).select("encounter_id")
    top_links = get_top_code_links(DIAGNOSES, "icd10_code"), get_top_code_links(
        PROCEDURES, "cpt_code"
    )
    id_baskets = materialize(
        semi_join(build_baskets(*top_links, "encounter_id"), facts)
    )
    code_baskets = id_baskets.select(
        "encounter_id",
        F.array_distinct("dim_diagnosis.icd10_code").alias("icd10_code"),
        F.array_distinct("dim_procedure.cpt_code").alias("cpt_code"),
    )
    star_counts = (
        count_pairs(id_baskets, "encounter_id", "facts")
        .groupBy("dim_diagnosis.icd10_code", "dim_procedure.cpt_code")
        .agg(F.count("*").alias("id_pairs"), F.max("facts").alias("star_count"))
    )
    return (
        top_pairs.join(
            count_pairs(code_baskets, "encounter_id", "bridged"), join_keys, "left"
        )
        .join(star_counts, join_keys, "left")
        .fillna(0)
        .select(
            *join_keys,
            F.col("encounter_count").alias("source_count"),
            (F.col("encounter_count") - F.col("bridged")).alias("dropped_encounters"),
            "id_pairs",
            "star_count",
        )
    )


def _reported_encounters(source: Source) -> DataFrame:
    """Return the encounters the source reports count, flagging valid fact rows with ``is_fact``."""
    encounters = lookup(
        validate_encounters(source), source["specialties"], "specialty_id"
    )
    return encounters.withColumns(
        {"is_fact": F.isnull(REASONS), "month_start": month_start("encounter_date")}
    )
