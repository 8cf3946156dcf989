"""Test updates to previously loaded encounters and patients."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.hospitals import at, row, make_small_hospital, write_source
from tests.stored import read_stored_rows
from wardhouse.model.star import DIM_PATIENT
from wardhouse.plans.backfill import backfill_encounter_months
from wardhouse.plans.dimensions import load_dim_patient

FACT_TABLES = (
    "fact_encounters",
    "bridge_encounter_diagnoses",
    "bridge_encounter_procedures",
    "fact_diag_proc_pairs",
)


def make_encounter_change(*values, changed_at="04-01"):
    return row("encounter_changes", *values, changed_at=at(changed_at))


@pytest.fixture
def renamed(tmp_path):
    """Write a source where patient 1's two name changes arrive out of order; patient 6 is new."""

    def make_change(change_id, patient_id, name, changed_at, arrived_at):
        attributes = (name, "One", date(2000, 1, 1), "F", "M1")
        return row(
            "patient_changes",
            change_id,
            patient_id,
            *attributes,
            at(changed_at),
            at(arrived_at)
        )

    hospital = make_small_hospital()
    hospital["patient_changes"] = [
        make_change(1, 1, "Newest", "03-01", "03-02"),
        make_change(2, 1, "Older", "02-01", "09-01"),
        make_change(3, 6, "Flo", "02-01", "09-01"),
        *[make_change(4, 2, "N" * 101, "02-01", "09-01")] * 2,
    ]
    return write_source(tmp_path, hospital)


def test_overlong_text_is_reported_once_and_not_truncated(spark, warehouse, tmp_path):
    hospital = make_small_hospital()
    hospital["patients"][0]["mrn"] = "M" * 21
    source = write_source(tmp_path, hospital)
    for _ in range(2):
        assert ("M" * 21,) in collect_sorted_rows(
            load_dim_patient(spark, source, warehouse.root), "mrn"
        )
        violations = read_stored_rows(warehouse.current(), "overlong_text")
        assert [tuple(violation.values()) for violation in violations] == [
            ("patients", 1, "mrn", 21, 20)
        ]
