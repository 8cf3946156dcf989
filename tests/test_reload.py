"""Tests for the full reload: stored output, rejected input and resuming a run."""

import pytest
from tests.hospitals import row, make_small_hospital, write_source
from wardhouse.plans.bridges import load_pair_counts
from wardhouse.plans.dimensions import load_lookup_dimensions
from wardhouse.plans.facts import load_fact_encounters


def test_load_fails_on_numeric_overflow(spark, warehouse, tmp_path):
    hospital = make_small_hospital()
    hospital["billing"] += [
        row("billing", billing_id, 1, 9_000_000_000) for billing_id in (6, 7)
    ]
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        load_fact_encounters(
            spark, write_source(tmp_path / "total", hospital), warehouse.root
        )
    hospital["departments"][0]["floor"] = 40_000
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        load_lookup_dimensions(
            spark, write_source(tmp_path / "floor", hospital), warehouse.root
        )
    assert not warehouse.current()
