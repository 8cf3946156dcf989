"""Test the report diagnostic and reconciliation jobs against hand-calculated results."""

from tests.comparing import collect_sorted_rows
from tests.hospitals import at, on, row, make_small_hospital, write_source
from wardhouse.plans.calendar import event_date_bounds
from wardhouse.quality.duplicates import cross_registration_readmissions
from wardhouse.quality.reconciliation import reconcile_top_pairs


def test_claim_date_sets_calendar_upper_bound(spark, small_source):
    assert collect_sorted_rows(event_date_bounds(spark, small_source)) == [
        ("claim_date", on("01-05"), on("03-20")),
        ("discharge_date", on("01-03"), on("03-14")),
        ("encounter_date", on("01-01"), on("03-15")),
        ("procedure_date", on("01-02"), on("01-06")),
    ]


def test_reconciles_pair_with_rejected_encounter_and_split_ids(spark, tmp_path):
    hospital = make_small_hospital()
    hospital["encounter_diagnoses"].append(row("encounter_diagnoses", 6, 9, 3, 1))
    hospital["encounter_procedures"].append(row("encounter_procedures", 4, 9, 1))
    assert collect_sorted_rows(
        reconcile_top_pairs(spark, write_source(tmp_path, hospital))
    ) == [
        ("A01", "P1", 3, 1, 2, 2),
        ("A01", "P2", 1, 0, 2, 1),
        ("B02", "P1", 1, 0, 1, 1),
    ]


def test_detects_readmission_under_duplicate_registration(spark, tmp_path):
    hospital = make_small_hospital()
    hospital["patients"][4]["mrn"] = "m2 "
    # Patient 2 returns six hours past the readmission window; patient 5 is seen after five days.
    assert collect_sorted_rows(
        cross_registration_readmissions(spark, write_source(tmp_path, hospital))
    ) == [(3, 2, 2, 8, at("01-15 10:00"))]
