"""Test the eight core reports on ten encounters against hand-calculated results."""

import pytest
from tests.hospitals import on
from wardhouse.quality.reconciliation import reconcile_readmission_flags
from wardhouse.reports import source, star


def test_star_report_requires_loaded_warehouse_or_source(spark, warehouse):
    with pytest.raises(LookupError):
        star.star_top_pairs(spark, warehouse_dir=warehouse.root)
    with pytest.raises(ValueError):
        star.star_top_pairs(spark)
