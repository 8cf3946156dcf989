"""Predict readmissions, length of stay and claim denials using a time-based train/score split."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.defaults import (
    READMISSION_DAYS,
    SCORED_MONTHS,
    start_of_trailing_months,
    today,
)
from wardhouse.functions.clinical import (
    DENIED,
    PAID,
    has_claim_status,
    is_discharged_stay,
    is_inpatient,
    length_of_stay_days,
)
from wardhouse.functions.dates import start_of_day
from wardhouse.learning.evaluation import (
    compute_error_metrics,
    evaluation_table,
    compute_risk_metrics,
)
from wardhouse.learning.features import (
    log_scale,
    with_diagnoses,
    with_earlier_visits,
    with_patient,
    with_specialty,
)
from wardhouse.learning.linear import ESTIMATE, LinearModel
from wardhouse.operators.joins import lookup
from wardhouse.plans.measures import with_link_count
from wardhouse.plans.publishing import open_load
from wardhouse.reports.common import with_readmitted
from wardhouse.sources.reader import Source, SourceLike
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Draft, Warehouse


def stays_with_case_mix(source: Source, as_of: date | None) -> DataFrame:
    """Return discharged stays with case-mix features and the ``readmitted`` label.

    The label is null for stays whose readmission window is still open at the end of ``as_of``.
    """
    stays = with_readmitted(
        source["encounters"].filter(is_discharged_stay()), source["encounters"]
    )
    for add_features in (with_patient, with_diagnoses, with_earlier_visits):
        stays = add_features(stays, source)
    censoring_cutoff = (as_of or today()) - timedelta(days=READMISSION_DAYS - 1)
    is_window_closed = F.col("discharge_date") < start_of_day(censoring_cutoff)
    return stays.withColumn("readmitted", F.when(is_window_closed, F.col("readmitted")))


def case_mix_numeric_features() -> dict[str, Column]:
    """Return the numeric feature expressions for the output of :func:`stays_with_case_mix`."""
    return {
        "age": F.col("age"),
        "diagnoses": log_scale("diagnoses"),
        "visits_in_month": log_scale("visits_in_month"),
        "visits_in_year": log_scale("visits_in_year"),
    }


def predict_readmission(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    score_from: date | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Predict 30-day readmission risk for each stay discharged on or after ``score_from``.

    The training period ends early enough that all its labels are known before scoring begins.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    score_from = score_from or start_of_trailing_months(SCORED_MONTHS, as_of)
    stays = with_specialty(stays_with_case_mix(tables, as_of), tables)
    stays = materialize(
        with_link_count(stays, tables["encounter_procedures"], "procedures")
    )
    model = LinearModel(
        "readmission",
        is_binary=True,
        numbers={
            **case_mix_numeric_features(),
            "days": log_scale(length_of_stay_days()),
            "procedures": log_scale("procedures"),
        },
        categories=("gender", "main_diagnosis", "specialty_id"),
    )
    discharge_date = F.col("discharge_date")
    training_cutoff = score_from - timedelta(days=READMISSION_DAYS + 1)
    training_df = stays.filter(discharge_date < start_of_day(training_cutoff))
    scoring_df = stays.filter(discharge_date >= start_of_day(score_from))
    scored = _fit_and_score_risk(
        warehouse, model, training_df, scoring_df, "readmitted"
    )
    return scored.select("encounter_id", "readmitted", "risk")


def predict_claim_denial(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    score_from: date | None = None,
) -> DataFrame:
    """Predict denial risk for each claim dated on or after ``score_from``, including pending ones.

    The allowed amount is excluded from the features because it would leak the label.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    score_from = score_from or start_of_trailing_months(SCORED_MONTHS)
    encounters = with_diagnoses(with_specialty(tables["encounters"], tables), tables)
    is_denied = F.when(has_claim_status(DENIED), True).when(
        has_claim_status(PAID), False
    )
    claims = tables["billing"].select(
        "billing_id",
        "encounter_id",
        "claim_amount",
        "claim_date",
        is_denied.alias("denied"),
    )
    categorical_cols = ("encounter_type", "main_diagnosis", "specialty_id")
    claims = materialize(
        lookup(
            claims.filter(F.isnotnull("claim_date")), encounters, "encounter_id", "left"
        ).select(
            *claims.columns,
            *categorical_cols,
            "diagnoses",
            F.datediff(
                "claim_date", F.coalesce("discharge_date", "encounter_date")
            ).alias("delay"),
        )
    )
    model = LinearModel(
        "claim_denial",
        is_binary=True,
        numbers={
            "amount": log_scale("claim_amount"),
            "reversal": F.col("claim_amount") < 0,
            "delay": log_scale("delay"),
            "diagnoses": log_scale("diagnoses"),
        },
        categories=categorical_cols,
    )
    is_recent = F.col("claim_date") >= score_from
    training_df = claims.filter(~is_recent & F.isnotnull("denied"))
    scored = _fit_and_score_risk(
        warehouse, model, training_df, claims.filter(is_recent), "denied"
    )
    return scored.select("billing_id", "denied", "risk")


def predict_length_of_stay(
    spark: SparkSession,
    source: SourceLike,
    warehouse_dir: str | None = None,
    score_from: date | None = None,
) -> DataFrame:
    """Predict the length in days of each inpatient stay starting on or after ``score_from``.

    The target is log-transformed, so the model estimates the typical stay rather than a mean
    skewed by a few very long ones.
    """
    tables, warehouse = open_load(spark, source, warehouse_dir)
    score_from = score_from or start_of_trailing_months(SCORED_MONTHS)
    stays = tables["encounters"].filter(is_inpatient() & F.isnotnull("encounter_date"))
    for add_features in (with_patient, with_specialty, with_diagnoses):
        stays = add_features(stays, tables)
    is_closed = F.col("discharge_date") >= F.col("encounter_date")
    stays = materialize(
        stays.withColumn("actual_days", F.when(is_closed, length_of_stay_days()))
    )
    model = LinearModel(
        "length_of_stay",
        is_binary=False,
        numbers={
            "age": F.col("age"),
            "diagnoses": log_scale("diagnoses"),
            "time_of_day": F.hour("encounter_date") / 24,
        },
        categories=("gender", "main_diagnosis", "specialty_id"),
    )
    training_df = stays.filter(
        is_closed & (F.col("discharge_date") < start_of_day(score_from))
    )
    draft = warehouse.draft()
    training_rows = model.fit(draft, training_df, F.log1p("actual_days"))
    scoring_df = stays.filter(F.col("encounter_date") >= start_of_day(score_from))
    scored = model.score(draft, scoring_df).select(
        "encounter_id",
        "actual_days",
        F.greatest(F.expm1(ESTIMATE), F.lit(0.0)).alias("predicted_days"),
    )
    (median_days,) = training_df.agg(F.percentile_approx("actual_days", 0.5)).first()
    metrics = compute_error_metrics(
        scored, "actual_days", "predicted_days", F.lit(median_days)
    )
    _publish_evaluation(draft, model, metrics, training_rows)
    return scored


def _fit_and_score_risk(
    warehouse: Warehouse,
    model: LinearModel,
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
) -> DataFrame:
    draft = warehouse.draft()
    training_rows = model.fit(draft, training_df, F.col(label_col))
    scored = model.score(draft, scoring_df).withColumnRenamed(ESTIMATE, "risk")
    _publish_evaluation(
        draft, model, compute_risk_metrics(scored, label_col), training_rows
    )
    return scored


def _publish_evaluation(
    draft: Draft, model: LinearModel, metrics: DataFrame, training_rows: int
) -> None:
    evaluation = metrics.withColumn("training_rows", F.lit(training_rows).cast("long"))
    draft.replace(evaluation_table(model.name), evaluation)
    draft.publish()
