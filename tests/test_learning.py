"""Test that models beat their baselines on out-of-time data without data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, query, collect_sorted_rows
from tests.hospitals import row, write_source
from tests.stored import read_stored_rows
from wardhouse import open_source
from wardhouse.definitions import load_job_sql
from wardhouse.learning.forecast import forecast_daily_encounters, predict_days
from wardhouse.learning.predictions import (
    predict_claim_denial,
    predict_length_of_stay,
    predict_readmission,
    stays_with_case_mix,
)
from wardhouse.learning.risk_adjustment import risk_adjusted_provider_readmission
from wardhouse.learning.segments import segment_patients
from wardhouse.model.source import BILLING, ENCOUNTERS

AS_OF = date(2026, 2, 28)
SCORE_FROM = date(2025, 9, 1)
FORECAST_FROM = date(2026, 2, 1)


def area_under_curve(labelled, label_col):
    is_positive = labelled[label_col].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (labelled.risk.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize(
    ("job", "model", "outcome"),
    [
        (predict_readmission, "readmission", "readmitted"),
        (predict_claim_denial, "claim_denial", "denied"),
    ],
)
def test_risk_scores_meet_auc_and_calibration_thresholds(
    spark, warehouse, sample_source, job, model, outcome
):
    scored = job(spark, sample_source, warehouse.root).toPandas()
    labelled = scored.dropna()
    assert scored.risk.between(0, 1).all() and len(labelled) < len(scored)
    assert area_under_curve(labelled, outcome) >= 0.68
    assert labelled.risk.mean() == pytest.approx(labelled[outcome].mean(), abs=0.05)
    (metrics,) = read_stored_rows(warehouse.current(), f"{model}_evaluation")
    assert metrics["auc"] == pytest.approx(
        area_under_curve(labelled, outcome), abs=0.001
    )
    assert metrics["evaluated_rows"] == len(labelled)


def test_readmission_outcome_is_null_until_window_closes(spark, awkward_source):
    scored = predict_readmission(spark, awkward_source)
    sql = f"""
        SELECT encounter_id, if(discharge_date < '2026-01-30', readmitted, NULL) AS readmitted
        FROM ({load_job_sql("discharged_stays")}) WHERE discharge_date >= '2025-09-01'
    """
    assert_matches_sql(scored.drop("risk"), awkward_source, sql)
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(scored, "risk"))


def test_case_mix_ignores_later_encounters(spark, awkward_source):
    source = open_source(spark, awkward_source)
    before_cutoff = F.to_date("encounter_date") < date(2025, 3, 1)
    truncated_source = source.replacing(
        ENCOUNTERS, source["encounters"].where(before_cutoff)
    )
    full_df, truncated_df = (
        stays_with_case_mix(s, AS_OF).drop("readmitted")
        for s in (source, truncated_source)
    )
    assert (
        collect_sorted_rows(full_df.where(before_cutoff))
        == collect_sorted_rows(truncated_df)
        != []
    )


def test_denial_risk_ignores_allowed_amounts_and_scored_statuses(spark, awkward_source):
    source = open_source(spark, awkward_source)
    training_status = F.when(F.col("claim_date") < SCORE_FROM, F.col("claim_status"))
    masked_df = source["billing"].withColumns(
        {"claim_status": training_status, "allowed_amount": F.col("claim_amount")}
    )
    original_risks, masked_risks = (
        dict(
            collect_sorted_rows(
                predict_claim_denial(spark, tables), "billing_id", "risk"
            )
        )
        for tables in (source, source.replacing(BILLING, masked_df))
    )
    assert original_risks and masked_risks == pytest.approx(original_risks, abs=1e-6)


def test_length_of_stay_model_beats_training_median(spark, warehouse, sample_source):
    scored = predict_length_of_stay(spark, sample_source, warehouse.root).toPandas()
    ((median,),) = query(
        sample_source,
        "SELECT median(discharge_date::DATE - encounter_date::DATE) FROM encounters WHERE "
        "encounter_type = 'Inpatient' AND discharge_date BETWEEN encounter_date AND '2025-09-01'",
    )
    assert (
        np.isfinite(scored.predicted_days).all() and (scored.predicted_days >= 0).all()
    )
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.92 * (scored.actual_days - median).abs().mean()
    (metrics,) = read_stored_rows(warehouse.current(), "length_of_stay_evaluation")
    assert metrics["mean_absolute_error"] == pytest.approx(mae)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_explain_most_of_the_variance(spark, warehouse, data_dir, scale):
    patients = segment_patients(spark, str(data_dir / scale), warehouse.root).toPandas()
    log_features = np.log1p(
        patients.drop(columns=["patient_id", "segment"]).astype(float)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(patients.segment).transform("mean")
    assert set(patients.segment) == set(range(6))
    assert ((scaled - centroids) ** 2).to_numpy().sum() <= 0.32 * (
        scaled**2
    ).to_numpy().sum()
    segments = read_stored_rows(warehouse.current(), "patient_segments")
    assert {s["segment"]: s["patients"] for s in segments} == dict(
        patients.segment.value_counts()
    )


def test_forecast_beats_daily_mean_without_leakage(spark, warehouse, data_dir):
    source = open_source(spark, data_dir / "sf0.1")
    forecast = forecast_daily_encounters(spark, source, warehouse.root)
    (metrics,) = read_stored_rows(warehouse.current(), "encounter_forecast_evaluation")
    assert metrics["mean_absolute_error"] <= 0.8 * metrics["baseline_error"]
    sql = """
        SELECT specialty_id, count(*) / (DATE '2026-02-01' - DATE '2024-01-01')
        FROM encounters JOIN providers USING (provider_id)
        WHERE encounter_date >= '2024-01-01' AND encounter_date < '2026-02-01' GROUP BY ALL
    """
    forecast_pdf = forecast.toPandas()
    daily_mean = forecast_pdf.specialty_id.map(dict(query(data_dir / "sf0.1", sql)))
    error = abs(
        forecast_pdf.actual_encounters - forecast_pdf.predicted_encounters
    ).sum()
    assert error <= 0.8 * abs(forecast_pdf.actual_encounters - daily_mean).sum()
    history = source["encounters"].where(F.to_date("encounter_date") < FORECAST_FROM)
    history_only_forecast = forecast_daily_encounters(
        spark, source.replacing(ENCOUNTERS, history)
    )
    assert {r[:2]: r[3] for r in history_only_forecast.collect()} == pytest.approx(
        {r[:2]: r[3] for r in forecast.collect()}
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    start_date = date(2025, 1, 1)
    past_dates = [start_date - timedelta(days=offset) for offset in range(1, 71)]
    counts = [(1, day, 10 + day.weekday()) for day in past_dates]
    history = spark.createDataFrame(
        counts, "specialty_id long, day date, encounters long"
    )
    forecast = predict_days(history, start_date, 10)
    predicted = dict(
        collect_sorted_rows(forecast, "forecast_date", "predicted_encounters")
    )
    future_dates = [start_date + timedelta(days=offset) for offset in range(10)]
    assert predicted == pytest.approx({day: 10 + day.weekday() for day in future_dates})


def test_risk_adjustment_separates_case_mix_from_provider_effect(spark, tmp_path):
    # Synthetic cohort: provider 0 sees only elderly patients; provider 1 has excess readmissions.
    rng = random.Random(1)
    start = datetime(2025, 1, 1)
    providers = [row("providers", provider_id) for provider_id in range(21)]
    hospital = {"providers": providers, "patients": [], "encounters": []}
    for patient_id in range(4_005):
        provider_id = patient_id // 200
        is_elderly = provider_id == 0 or rng.random() < 0.3
        risk = (0.6 if is_elderly else 0.1) + (0.3 if provider_id == 1 else 0)
        birth_date = date(1940 if is_elderly else 2000, 1, 1)
        hospital["patients"].append(
            row("patients", patient_id, date_of_birth=birth_date)
        )
        visits = [("Inpatient", start, start), ("ER", start + timedelta(days=5))]
        for visit in visits[: 1 + (rng.random() < risk)]:
            encounter_id = len(hospital["encounters"])
            hospital["encounters"].append(
                row("encounters", encounter_id, patient_id, provider_id, *visit)
            )

    result = risk_adjusted_provider_readmission(spark, write_source(tmp_path, hospital))
    geriatric, outlier, *others, low_volume = result.orderBy("provider_id").collect()
    assert geriatric.observed_rate > 2 * max(0.2, min(p.observed_rate for p in others))
    assert (outlier.verdict, low_volume.verdict) == ("higher", "too_few_stays")
    assert {provider.verdict for provider in (geriatric, *others)} == {"as_expected"}
    assert outlier.adjusted_rate > 1.3 * geriatric.adjusted_rate


@pytest.mark.parametrize(
    "job",
    [
        predict_readmission,
        predict_length_of_stay,
        predict_claim_denial,
        segment_patients,
        forecast_daily_encounters,
        risk_adjusted_provider_readmission,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()


def test_model_returns_default_score_without_training_rows(spark, small_source):
    scored = predict_claim_denial(spark, small_source, score_from=date(2020, 1, 1))
    assert collect_sorted_rows(scored, "risk") == [(0.5,)] * 5
