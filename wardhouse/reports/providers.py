"""Provider performance and referral network reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import READMISSION_DAYS
from wardhouse.functions.clinical import is_discharged_stay
from wardhouse.functions.numbers import money_sum, rate
from wardhouse.operators.graphs import page_rank
from wardhouse.operators.ordered import last_before, with_rank, with_running
from wardhouse.plans.measures import with_billing
from wardhouse.reports.common import with_readmitted
from wardhouse.sources.reader import SourceLike, open_source
from wardhouse.sources.scratch import materialize


def provider_scorecard(
    spark: SparkSession, source: SourceLike, days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute each provider's volume, revenue, readmissions and revenue rank within specialty."""
    tables = open_source(spark, source)
    encounters = tables["encounters"]
    volume = (
        with_billing(encounters, tables["billing"])
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
            money_sum("total_allowed_amount").alias("total_allowed_amount"),
        )
    )
    readmissions = (
        with_readmitted(encounters.filter(is_discharged_stay()), encounters, days)
        .groupBy("provider_id")
        .agg(F.count("*").alias("stays"), F.count_if("readmitted").alias("readmitted"))
    )
    scorecards = materialize(
        tables["providers"]
        .select("provider_id", "specialty_id")
        .join(volume, "provider_id", "left")
        .join(readmissions, "provider_id", "left")
        .fillna(0, [*volume.columns, *readmissions.columns])
        .withColumn("readmission_rate", rate("readmitted", "stays"))
    )
    ranked = with_rank(
        scorecards, ["specialty_id"], "total_allowed_amount", "provider_id"
    )
    return ranked.withColumnRenamed("rank", "revenue_rank")


def provider_referral_rank(
    spark: SparkSession,
    source: SourceLike,
    days: int = 30,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score providers by weighted PageRank on the graph of patient handovers.

    A handover is two consecutive encounters of the same patient with different providers, at most
    ``days`` days apart.
    """
    visits = (
        open_source(spark, source)["encounters"]
        .select("patient_id", "encounter_date", "encounter_id", "provider_id")
        .dropna()
    )
    in_window = F.col("encounter_date") <= F.col("previous_start") + F.make_dt_interval(
        F.lit(days)
    )
    referrer = F.when(
        in_window & (F.col("previous") != F.col("provider_id")), F.col("previous")
    )
    # Keep non-handover visits, with a null sender, so that every provider appears in the graph.
    visit_counts = materialize(
        with_running(
            visits,
            ["patient_id"],
            ["encounter_date", "encounter_id"],
            previous=last_before("provider_id"),
            previous_start=last_before("encounter_date"),
        )
        .groupBy(referrer.alias("sender"), "provider_id")
        .agg(F.count("*").alias("visits"))
    )
    handovers = visit_counts.dropna()
    inbound = handovers.groupBy("provider_id").agg(
        F.sum("visits").alias("handovers_in")
    )
    outbound = handovers.groupBy(F.col("sender").alias("provider_id")).agg(
        F.sum("visits").alias("handovers_out")
    )
    return (
        page_rank(
            visit_counts.select("provider_id").distinct(),
            handovers,
            iterations,
            damping,
        )
        .withColumnRenamed("node", "provider_id")
        .join(inbound, "provider_id", "left")
        .join(outbound, "provider_id", "left")
        .select("provider_id", "handovers_in", "handovers_out", "score")
        .fillna(0)
    )
