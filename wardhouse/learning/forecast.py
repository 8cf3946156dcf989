"""Forecast daily encounters per specialty for the coming weeks.

Most specialties have too little daily volume to fit their own trend. The forecast is therefore
the product of three estimates, each made at a level with enough data: the recent overall weekly
volume, the specialty's share of that volume, and the specialty's day-of-week seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.defaults import start_of_trailing_months
from wardhouse.learning.evaluation import compute_error_metrics, evaluation_table
from wardhouse.learning.features import with_specialty
from wardhouse.model.table import Table
from wardhouse.plans.publishing import checked_draft, open_load
from wardhouse.sources.reader import SourceLike
from wardhouse.sources.scratch import materialize

FORECAST = Table(
    "encounter_forecast", "Predicted and actual encounters per specialty and day."
)

# Exponential decay half-lives, in weeks, for the overall volume and for a specialty's share.
_VOLUME_HALF_LIFE, _SHARE_HALF_LIFE = 4, 26

# Prior weight, in encounters, that shrinks a specialty's weekday pattern toward the overall one.
_SEASONALITY_PRIOR = 200


def forecast_daily_encounters(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Forecast ``days`` days using encounters before ``first_day``, and join the actual counts."""
    tables, warehouse = open_load(spark, source, warehouse_dir)
    first_day = first_day or start_of_trailing_months(months=1)
    with checked_draft(warehouse) as draft:
        daily_counts = materialize(
            with_specialty(tables["encounters"], tables)
            .groupBy("specialty_id", F.to_date("encounter_date").alias("day"))
            .agg(F.count("*").alias("encounters"))
            .dropna()
        )
        actual = daily_counts.toDF("specialty_id", "forecast_date", "actual_encounters")
        predicted = predict_days(
            daily_counts.filter(F.col("day") < first_day), first_day, days
        )
        forecast = draft.replace(
            FORECAST,
            predicted.join(actual, ["specialty_id", "forecast_date"], "left").fillna(0),
        )
        metrics = compute_error_metrics(
            forecast, "actual_encounters", "predicted_encounters", F.col("daily_mean")
        )
        draft.replace(evaluation_table(FORECAST.name), metrics)
    return forecast.select(
        "specialty_id", "forecast_date", "actual_encounters", "predicted_encounters"
    )


def predict_days(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """Predict each forecast day from historical ``encounters`` per specialty and ``day``.

    ``daily_mean`` is the specialty's unweighted average, used as the evaluation baseline.
    """
    days_ago = F.datediff(F.lit(first_day), "day")
    weeks_ago = F.floor((days_ago - 1) / 7)

    def decayed_sum(half_life: int) -> Column:
        return F.sum(F.col("encounters") * F.pow(0.5, weeks_ago / half_life))

    decay = 0.5 ** (1 / _VOLUME_HALF_LIFE)
    effective_weeks = (1 - F.pow(decay, F.max(days_ago) / 7)) / (1 - decay)
    overall_stats = history.agg(
        F.struct(
            (decayed_sum(_VOLUME_HALF_LIFE) / effective_weeks).alias("weekly_volume"),
            decayed_sum(_SHARE_HALF_LIFE).alias("recent"),
            F.sum("encounters").alias("encounters"),
            F.max(days_ago).alias("days"),
        )
    )
    specialty_totals = history.groupBy("specialty_id").agg(
        F.sum("encounters").alias("encounters"),
        decayed_sum(_SHARE_HALF_LIFE).alias("recent"),
    )
    weekday_totals = history.groupBy(
        "specialty_id", F.weekday("day").alias("weekday")
    ).agg(F.sum("encounters").alias("on_weekday"))
    prior = F.sum("on_weekday").over(Window.partitionBy("weekday")) / F.col(
        "group.encounters"
    )
    smoothed_total = F.col("encounters") + _SEASONALITY_PRIOR
    weekday_share = (F.col("on_weekday") + _SEASONALITY_PRIOR * prior) / smoothed_total
    weekly_forecast = F.col("group.weekly_volume") * F.try_divide(
        "recent", "group.recent"
    )
    day_offset = F.pmod(F.col("weekday") - first_day.weekday(), F.lit(7))
    week_starts = [
        first_day + timedelta(days=days_ahead) for days_ahead in range(0, days, 7)
    ]
    return (
        specialty_totals.withColumn("group", overall_stats.scalar())
        .withColumn("weekday", F.explode(F.lit(list(range(7)))))
        .join(weekday_totals, ["specialty_id", "weekday"], "left")
        .fillna(0, ["on_weekday"])
        .withColumn("predicted_encounters", weekly_forecast * weekday_share)
        .withColumn("week_start", F.explode(F.lit(week_starts)))
        .select(
            "specialty_id",
            F.date_add("week_start", day_offset).alias("forecast_date"),
            "predicted_encounters",
            (F.col("encounters") / F.col("group.days")).alias("daily_mean"),
        )
        .filter(F.col("forecast_date") < first_day + timedelta(days=days))
    )
