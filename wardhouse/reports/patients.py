"""Patient utilization and cost reports.

Rows are aggregated to one per day or month before any per-patient window is applied, so partition
size is bounded by the date range regardless of how many encounters a patient has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.clinical import is_emergency, is_inpatient, length_of_stay_days
from wardhouse.functions.dates import month_start, calendar_months_between
from wardhouse.functions.numbers import money_sum, coalesce_zero, share
from wardhouse.model.table import MONEY_SUM, Table
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import sum_after, sum_before, with_running
from wardhouse.plans.measures import with_billing
from wardhouse.reports.common import with_specialty_name
from wardhouse.sources.reader import Source, SourceLike, open_source
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Warehouse

PATIENT_SKETCHES = Table(
    "monthly_patient_sketches",
    "Per month and specialty, the encounters and a mergeable HyperLogLog sketch of the patients.",
)

# 2^14 buckets: at most 16 KiB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def utilization_per_patient(source: Source) -> DataFrame:
    """Aggregate visits, inpatient days and cost for each ``patient_id`` that has encounters."""
    start_day = F.to_date("encounter_date")
    return (
        with_billing(
            source["encounters"].filter(F.isnotnull("patient_id")), source["billing"]
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_if(is_inpatient()).alias("inpatient_count"),
            F.count_if(is_emergency()).alias("er_count"),
            coalesce_zero(F.sum(F.when(is_inpatient(), length_of_stay_days()))).alias(
                "inpatient_days"
            ),
            F.count_distinct("provider_id").alias("provider_count"),
            F.min(start_day).alias("first_day"),
            F.max(start_day).alias("last_day"),
            money_sum("total_allowed_amount").alias("total_allowed_amount"),
        )
    )


def patient_utilization_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize visits, inpatient days, providers, diagnoses and cost per registered patient."""
    tables = open_source(spark, source)
    encounter_patients = tables["encounters"].select("encounter_id", "patient_id")
    diagnosis_counts = (
        lookup(tables["encounter_diagnoses"], encounter_patients, "encounter_id")
        .groupBy("patient_id")
        .agg(F.count_distinct("diagnosis_id").alias("diagnosis_count"))
    )
    return (
        tables["patients"]
        .join(utilization_per_patient(tables), "patient_id", "left")
        .join(diagnosis_counts, "patient_id", "left")
        .select(
            "patient_id",
            "encounter_count",
            "inpatient_count",
            "er_count",
            "inpatient_days",
            "provider_count",
            "diagnosis_count",
            "first_day",
            "last_day",
            "total_allowed_amount",
        )
        .fillna(0)
    )


def patient_cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly retention for patient cohorts defined by month of first encounter."""
    active_counts = materialize(
        _visit_days(open_source(spark, source)["encounters"])
        .groupBy("patient_id")
        .agg(F.collect_set(month_start("day")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_patients"))
    )
    month_spine = (
        active_counts.filter(F.col("month") == F.col("cohort_month"))
        .select(
            "cohort_month",
            F.col("active_patients").alias("cohort_size"),
            active_counts.agg(F.max("month")).scalar().alias("last_month"),
        )
        .withColumn(
            "months_since",
            F.explode(
                F.sequence(
                    F.lit(0), calendar_months_between("cohort_month", "last_month")
                )
            ),
        )
        .withColumn("month", F.add_months("cohort_month", "months_since"))
    )
    return (
        month_spine.join(active_counts, ["cohort_month", "month"], "left")
        .select("cohort_month", "months_since", "cohort_size", "active_patients")
        .fillna(0)
        .withColumn("retention", share("active_patients", "cohort_size"))
    )


def frequent_er_visitors(
    spark: SparkSession, source: SourceLike, min_visits: int = 4, span_days: int = 365
) -> DataFrame:
    """Return patients with at least ``min_visits`` ER visits in any ``span_days``-day window."""
    visits = _visit_days(
        open_source(spark, source)["encounters"].filter(is_emergency())
    )
    patient_window = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))
    rolling_window = patient_window.rangeBetween(1 - span_days, 0)
    meets_threshold = F.col("recent_visits") >= min_visits
    return (
        visits.groupBy("patient_id", "day")
        .agg(F.count("*").alias("visits"))
        .withColumn("recent_visits", F.sum("visits").over(rolling_window))
        .groupBy("patient_id")
        .agg(
            F.min(F.when(meets_threshold, F.col("day"))).alias("first_reached"),
            F.max("recent_visits").alias("peak_visits"),
            F.min_by("day", F.struct(-F.col("recent_visits"), "day")).alias("peak_day"),
            F.sum("visits").alias("total_visits"),
        )
        .filter(F.isnotnull("first_reached"))
    )


def patient_cost_concentration(
    spark: SparkSession,
    source: SourceLike,
    percents: Sequence[int] = (1, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Compute the exact cost share of the costliest N% of patients, for each N in ``percents``.

    Only patients with a positive cost are included.
    """
    costs = utilization_per_patient(open_source(spark, source)).select(
        F.col("total_allowed_amount").alias("cost")
    )
    histogram = (
        costs.filter(F.col("cost") > 0)
        .groupBy("cost")
        .agg(F.count("*").alias("patients"), money_sum("cost").alias("amount"))
    )
    cumulative = with_running(
        histogram,
        [],
        [F.desc("cost")],
        patients_above=sum_before("patients"),
        patients_below=sum_after("patients"),
        amount_above=sum_before("amount"),
        amount_below=sum_after("amount"),
    )
    top_count = F.expr(
        "((patients_above + patients + patients_below) * top_percent + 99) div 100"
    )
    count_at_cutoff = F.col("patient_count") - F.col("patients_above")
    return (
        cumulative.withColumn("top_percent", F.explode(F.lit(list(percents))))
        .withColumn("patient_count", top_count)
        .filter(count_at_cutoff.between(1, F.col("patients")))
        .withColumn(
            "allowed_amount", F.col("amount_above") + count_at_cutoff * F.col("cost")
        )
        .withColumn(
            "all_cost", F.col("amount_above") + F.col("amount") + F.col("amount_below")
        )
        .select(
            "top_percent",
            "patient_count",
            F.col("allowed_amount").cast(MONEY_SUM),
            F.col("cost").alias("lowest_cost"),
            share("allowed_amount", "all_cost").alias("cost_share"),
        )
    )


def rolling_active_patients(
    spark: SparkSession, source: SourceLike, spans: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Compute exact daily distinct patient counts over rolling windows of ``spans`` days.

    A visit keeps its patient active until the window expires or the next visit starts. Each visit
    day therefore emits a +1 and a -1 delta, and a running sum by date gives the counts without
    exploding each visit into one row per day of the window.
    """
    metric_names = ["encounter_count", *(f"patients_{span}d" for span in spans)]
    intervals = [
        F.struct(F.col("visits").alias("weight"), F.date_add("day", 1).alias("until"))
    ] + [
        F.struct(
            F.lit(1).alias("weight"),
            F.least(F.date_add("day", span), "next").alias("until"),
        )
        for span in spans
    ]
    deltas = (
        _visit_days(open_source(spark, source)["encounters"])
        .groupBy("patient_id", "day")
        .agg(F.count("*").alias("visits"))
        .withColumn(
            "next", F.lead("day").over(Window.partitionBy("patient_id").orderBy("day"))
        )
        .select("day", F.posexplode(F.array(*intervals)).alias("series", "stretch"))
        .select("day", "series", "stretch.*")
        .withColumn("up", F.explode(F.lit([True, False])))
        .groupBy("series", F.expr("if(up, day, until)").alias("day"))
        .agg(F.expr("sum(if(up, weight, -weight))").alias("step"))
    )
    series_window = Window.partitionBy("series").orderBy("day")
    return (
        deltas.withColumn("level", F.sum("step").over(series_window))
        .withColumn("through", F.date_sub(F.lead("day").over(series_window), 1))
        .withColumn("calendar_date", F.explode(F.sequence("day", "through")))
        .groupBy("calendar_date")
        .agg(
            *(
                F.max(F.when(F.col("series") == index, F.col("level"))).alias(name)
                for index, name in enumerate(metric_names)
            )
        )
        .filter(F.isnotnull("encounter_count"))
    )


def approx_unique_patients(
    spark: SparkSession, source: SourceLike, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per month, quarter and year from stored monthly sketches.

    Rows with a null ``specialty_name`` are totals across all specialties.
    """
    tables = open_source(spark, source)
    monthly_sketches = (
        with_specialty_name(tables["encounters"], tables)
        .dropna(subset=["encounter_date", "patient_id", "specialty_name"])
        .groupBy(month_start("encounter_date").alias("month_start"), "specialty_name")
        .agg(
            F.count("*").alias("encounters"),
            F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
        )
    )
    published = Warehouse(spark, warehouse_dir).publish_table(
        PATIENT_SKETCHES, monthly_sketches
    )
    return roll_up_sketches(published)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches by month, quarter and year without rescanning encounters."""
    return (
        sketches.withColumn("grain", F.explode(F.lit(["month", "quarter", "year"])))
        .withColumn("specialty_name", F.explode(F.array("specialty_name", F.lit(None))))
        .withColumn("period_start", F.expr("trunc(month_start, grain)"))
        .groupBy("grain", "period_start", "specialty_name")
        .agg(
            F.sum("encounters").alias("total_encounters"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def _visit_days(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "patient_id", F.to_date("encounter_date").alias("day")
    ).dropna()
