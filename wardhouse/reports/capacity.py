"""Length-of-stay and department occupancy reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.clinical import is_inpatient, length_of_stay_days
from wardhouse.functions.numbers import coalesce_zero, share
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import first_after, sum_before, with_running
from wardhouse.reports.common import with_specialty_name
from wardhouse.sources.reader import SourceLike, open_source


def length_of_stay_percentiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute exact length-of-stay percentiles and days above p90 per specialty and encounter type.

    Lengths of stay are whole days, so only a small histogram needs to be sorted.
    """
    tables = open_source(spark, source)
    group_cols = ["specialty_name", "encounter_type"]
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        with_specialty_name(tables["encounters"], tables)
        .dropna(subset=["encounter_date", "discharge_date"])
        .groupBy(*group_cols, length_of_stay_days().alias("days"))
        .agg(F.count("*").alias("stays"))
        .withColumn("place", F.sum("stays").over(group_window.orderBy("days")))
        .withColumn("total", F.sum("stays").over(group_window))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("place") * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_percentile, F.col("days"))).over(group_window)

    percentiles = {f"p{percent}_days": percentile(percent) for percent in (50, 90, 99)}
    excess_days = F.greatest(F.col("days") - F.col("p90_days"), F.lit(0))
    return (
        histogram.withColumns(percentiles)
        .groupBy(*group_cols)
        .agg(
            F.sum("stays").alias("encounter_count"),
            (F.sum(F.col("days") * F.col("stays")) / F.sum("stays")).alias("mean_days"),
            *(F.max(name).alias(name) for name in percentiles),
            F.max("days").alias("max_days"),
            F.sum(excess_days * F.col("stays")).alias("excess_days"),
        )
    )


def department_daily_census(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily inpatient admissions, discharges and overnight occupancy per department.

    Stays are aggregated to daily admission and discharge counts, so long stays cost no more to
    process than short ones and each window partition has at most one row per day.
    """
    tables = open_source(spark, source)
    stays = tables["encounters"].filter(
        is_inpatient() & (F.col("discharge_date") >= F.col("encounter_date"))
    )
    window = Window.partitionBy("department_id").orderBy("day")
    forward_fill_end = F.when(
        F.col("occupied") > 0, F.date_sub(F.lead("day").over(window), 1)
    )
    return (
        _occupancy_deltas(stays)
        .groupBy("department_id", F.to_date("moment").alias("day"))
        .agg(
            F.count_if(F.col("step") > 0).alias("admissions"),
            F.count_if(F.col("step") < 0).alias("discharges"),
        )
        .withColumn(
            "occupied", F.sum(F.col("admissions") - F.col("discharges")).over(window)
        )
        .withColumn("last_day", F.coalesce(forward_fill_end, "day"))
        .join(tables["departments"], "department_id")
        .select(
            "*",
            F.posexplode(F.sequence("day", "last_day")).alias("days_on", "census_date"),
        )
        .select(
            "department_id",
            "census_date",
            *(
                F.when(F.col("days_on") == 0, F.col(name)).otherwise(0).alias(name)
                for name in ("admissions", "discharges")
            ),
            "occupied",
            F.when(F.col("capacity") > 0, share("occupied", "capacity")).alias(
                "utilization"
            ),
        )
    )


def department_peak_occupancy(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute peak concurrent encounters and hours over capacity per department."""
    tables = open_source(spark, source)
    departments = tables["departments"].select("department_id", "capacity")
    encounters = tables["encounters"].filter(
        F.col("discharge_date") > F.col("encounter_date")
    )
    # Discharges sort first on timestamp ties, so back-to-back encounters don't count as concurrent.
    occupancy = with_running(
        _occupancy_deltas(encounters),
        ["department_id"],
        ["moment", "step", "encounter_id"],
        earlier=sum_before("step"),
        until=first_after("moment"),
    ).withColumn("present", F.col("earlier") + F.col("step"))
    seconds = (F.col("until") - F.col("moment")).cast("decimal(18,6)")
    peaks = (
        lookup(occupancy, departments, "department_id")
        .groupBy("department_id")
        .agg(
            F.max("present").alias("peak_present"),
            F.min_by("moment", F.struct(-F.col("present"), "moment")).alias("peak_at"),
            F.sum(F.when(F.col("present") > F.col("capacity"), seconds)).alias(
                "seconds_over"
            ),
        )
    )
    hours_over_capacity = coalesce_zero("seconds_over").cast("double") / 3600
    return departments.join(peaks, "department_id", "left").select(
        "department_id",
        "capacity",
        coalesce_zero("peak_present").alias("peak_present"),
        "peak_at",
        F.when(F.col("capacity") >= 0, hours_over_capacity).alias(
            "hours_over_capacity"
        ),
    )


def _occupancy_deltas(encounters: DataFrame) -> DataFrame:
    """Explode each encounter into two ``(moment, step)`` events: +1 at its start, -1 at its end."""
    events = [
        F.struct(F.col(column).alias("moment"), F.lit(delta).alias("step"))
        for column, delta in (("encounter_date", 1), ("discharge_date", -1))
    ]
    with_department = encounters.filter(F.isnotnull("department_id"))
    return with_department.select(
        "department_id", "encounter_id", F.inline(F.array(*events))
    )
