"""Test the shuffle and write volume of loads, which only matters at scale."""

from collections import Counter
from collections.abc import Callable
from itertools import product
from pathlib import Path
from random import Random
from uuid import uuid4

import duckdb
import pytest

from tests.hospitals import at, on, row, write_source
from tests.stored import read_stored_rows
from wardhouse import open_source
from wardhouse.model.star import BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES
from wardhouse.operators import joins
from wardhouse.operators.constraints import UniqueKey, count_duplicate_int_keys
from wardhouse.plans import dimensions, facts
from wardhouse.plans.backfill import backfill_encounter_months
from wardhouse.plans.pair_counts import pair_counts
from wardhouse.plans.publishing import IntegrityError
from wardhouse.plans.staging import require_primary_keys

LARGE_ROW_COUNT = 4_000


@pytest.fixture
def stages_of(spark, configure) -> Callable[[Callable[[], object]], list]:
    """Run an action and return its stage metrics, broadcasting only tables known to be tiny."""
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def collect_stage_metrics(action: Callable[[], object]) -> list:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        status_store = sc._jsc.sc().statusStore()
        tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
        return [
            status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids
        ]

    return collect_stage_metrics


@pytest.fixture
def shuffled_rows(stages_of) -> Callable[[Callable[[], object]], int]:
    return lambda action: sum(
        stage.shuffleWriteRecords() for stage in stages_of(action)
    )


@pytest.fixture
def shuffled_bytes(stages_of) -> Callable[[Callable[[], object]], int]:
    return lambda action: sum(stage.shuffleWriteBytes() for stage in stages_of(action))


@pytest.fixture
def every_third(spark):
    """Return every third encounter ID, too many for an IN list or a broadcast join."""
    return spark.range(100, 100 + LARGE_ROW_COUNT, 3).toDF("encounter_id")


@pytest.fixture
def many_links(spark, tmp_path):
    """Return a source with one link per encounter, plus two duplicates with a null encounter ID."""
    links = [
        row("encounter_diagnoses", id_, id_, 1, 1)
        for id_ in range(100, 100 + LARGE_ROW_COUNT)
    ]
    links += [row("encounter_diagnoses", 99, None, 1, 1)] * 2
    return open_source(
        spark, write_source(tmp_path / "links", {"encounter_diagnoses": links})
    )


def test_counts_duplicate_composite_keys_exactly_with_small_shuffle(
    spark, shuffled_rows
):
    edge_cases = [None, 0, -1, 2**15, 2**15 - 1, 2**16, 2**63 - 1, -(2**63)]
    pairs = [(a, a % 3) for a in range(LARGE_ROW_COUNT)] + [
        (a, b) for a in edge_cases for b in edge_cases
    ] * 2
    tables = {"t": spark.createDataFrame(pairs, "a long, b long")}
    counts = count_duplicate_int_keys(tables, [UniqueKey("t", ("a", "b"))])
    assert 0 < shuffled_rows(counts.collect) < LARGE_ROW_COUNT / 10
    non_null_pairs = [pair for pair in pairs if None not in pair]
    assert counts.first().violation_count == len(non_null_pairs) - len(
        set(non_null_pairs)
    )


def test_validates_primary_keys_with_small_shuffle(spark, shuffled_rows, tmp_path):
    hospital = {"billing": [row("billing", id_) for id_ in range(LARGE_ROW_COUNT)]}
    source = open_source(spark, write_source(tmp_path / "sound", hospital))
    assert (
        0 < shuffled_rows(lambda: require_primary_keys(source)) < LARGE_ROW_COUNT / 10
    )
    hospital["billing"].append(row("billing", 63))
    hospital["patients"] = [row("patients", None)]
    with pytest.raises(IntegrityError, match="in billing, patients$"):
        require_primary_keys(
            open_source(spark, write_source(tmp_path / "faulty", hospital))
        )


def test_unmatched_links_are_filtered_before_shuffle(
    many_links, every_third, shuffled_rows
):
    links = many_links.for_encounters(every_third)["encounter_diagnoses"]
    assert (
        0 < shuffled_rows(links.collect) < LARGE_ROW_COUNT
    ), "a third of the links, and their ids"
    assert sorted(r.encounter_id for r in links.collect()) == list(
        range(100, 100 + LARGE_ROW_COUNT, 3)
    )


def test_bitmap_filter_has_no_false_negatives(spark):
    ids = [i << 33 for i in range(-LARGE_ROW_COUNT, LARGE_ROW_COUNT)]
    target_ids = [*ids[::4], -1, 63, 64, 64, 2**63 - 1, -(2**63)]
    colliding_id = 63 + joins.BITMAP_FILTER_BITS
    keys_df, input_df = (
        spark.createDataFrame([(id_,) for id_ in (*values, None)], "id long")
        for values in (target_ids, {*ids, *target_ids, colliding_id})
    )
    filtered_df = joins.build_bitmap_filter(keys_df)(input_df)
    assert sorted(id_ for (id_,) in filtered_df.collect()) == sorted(
        {*target_ids, colliding_id}
    )
    assert sorted(
        id_ for (id_,) in joins.semi_join(filtered_df, keys_df).collect()
    ) == sorted(set(target_ids))


def test_existing_patient_names_are_not_shuffled(
    spark, warehouse, shuffled_bytes, tmp_path
):
    # Names (random hex strings) and medical record numbers are synthetic.
    patients = [
        row("patients", id_, uuid4().hex, uuid4().hex, on("01-01"), "F", str(id_))
        for id_ in range(LARGE_ROW_COUNT)
    ]
    initial_source, updated_source = (
        open_source(spark, write_source(tmp_path / name, {"patients": rows}))
        for name, rows in (("first", patients[2:]), ("later", patients))
    )
    draft = warehouse.draft()
    dimension = dimensions.patient_dimension()
    dimensions.insert_members(draft, initial_source, dimension)
    assert (
        shuffled_bytes(
            lambda: dimensions.insert_members(draft, updated_source, dimension)
        )
        < 32 * LARGE_ROW_COUNT
    )
    assert sorted(
        r["patient_id"] for r in read_stored_rows(draft, "dim_patient")
    ) == list(range(LARGE_ROW_COUNT))


def test_pair_counts_shuffles_few_bytes_per_bridge_row(
    spark, warehouse, shuffled_bytes
):
    rng, draft = Random(1), warehouse.draft()
    codes = [
        [rng.sample(range(20), size) for size in (2, 1)]
        for _ in range(5 * LARGE_ROW_COUNT)
    ]
    for table_index, table in enumerate((BRIDGE_DIAGNOSES, BRIDGE_PROCEDURES)):
        rows = [
            (None, fact_key, code, 1, on("01-01"))
            for fact_key, encounter_codes in enumerate(codes)
            for code in encounter_codes[table_index]
        ]
        draft.append(table, spark.createDataFrame(rows, table.schema))
    counts = pair_counts(draft)
    assert 0 < shuffled_bytes(counts.collect) < 6 * 3 * len(codes)
    expected = Counter(
        pair for encounter_codes in codes for pair in product(*encounter_codes)
    )
    assert {(a, b): n for a, b, n in counts.collect()} == expected
