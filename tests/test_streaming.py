"""Test that streams match batch results for any arrival order, batch boundaries or restarts."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, in_order, query, collect_sorted_rows
from tests.hospitals import at, make_dirty_hospital, row, write_rows
from tests.stored import read_column_by_key, read_stored_rows
from wardhouse import open_source
from wardhouse.definitions import load_job_sql
from wardhouse.model.source import BILLING
from wardhouse.sources.warehouse import Draft
from wardhouse.streaming import alerts, billing, census, loads, monthly, pairs


@pytest.fixture
def replay(spark, warehouse, tmp_path, monkeypatch):
    """Replay tables in three out-of-order batches. The second publishes, crashes and is retried."""
    landing_dir = tmp_path / "landing"
    original_publish = Draft.publish

    def publish_then_crash(draft):
        original_publish(draft)
        raise ConnectionError

    def run_stream(job, *tables, redeliver=0, **options):
        job = partial(job, spark, str(landing_dir), warehouse.root, **options)
        hospital = make_dirty_hospital()
        for table in tables:
            random.Random(table).shuffle(hospital[table])
        for batch_id in range(3):
            for table in tables:
                rows = hospital[table][batch_id::3] + hospital[table][:redeliver]
                write_rows(landing_dir / table / f"{batch_id}.parquet", table, rows)
            if batch_id != 1:
                result = job()
                continue
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Draft, "publish", publish_then_crash)
                job()
        return result

    return run_stream


def test_patient_upsert_keeps_latest_change(replay, warehouse, awkward_source):
    patients_df = replay(
        loads.stream_upsert_patients, "patient_changes", source=awkward_source
    )
    assert_matches_sql(patients_df, awkward_source, load_job_sql("current_patients"))
    initial_keys, final_keys = (
        read_column_by_key(snapshot, "dim_patient", "patient_id", "patient_key")
        for snapshot in (warehouse.at(1), warehouse.current())
    )
    assert initial_keys.items() < final_keys.items()


def test_claims_are_counted_exactly_once(
    replay, warehouse, awkward_source, monkeypatch
):
    monkeypatch.setattr(
        billing, "crowded_folders", partial(billing.crowded_folders, max_folders=2)
    )
    totals_df = replay(billing.stream_late_billing_totals, "billing", redeliver=30)
    (_, null_key_count, *_), *expected = in_order(
        query(
            awkward_source,
            "SELECT encounter_id, count(*), ifnull(sum(claim_amount), 0), "
            "ifnull(sum(allowed_amount), 0), max(claim_date) FROM billing GROUP BY encounter_id",
        )
    )
    assert collect_sorted_rows(totals_df) == expected
    assert (
        len(read_stored_rows(warehouse.current(), "rejected_billing")) == null_key_count
    )
    assert len(warehouse.current().folders(billing.BILLING_TOTALS.name)) <= 2
    assert not list(Path(warehouse.root).glob("_streams/*/state"))


def test_open_stays_reflect_latest_change(replay, warehouse, awkward_source):
    counts_df = replay(
        census.stream_open_inpatient_stays, "encounter_changes", source=awkward_source
    )
    sql = f"""
        SELECT department_id, count(*) AS open_stays, min(encounter_date) AS oldest_start
        FROM ({load_job_sql("corrected_encounters")})
        WHERE encounter_type = 'Inpatient' AND encounter_date IS NOT NULL AND discharge_date IS NULL
        GROUP BY department_id
    """
    assert_matches_sql(counts_df, awkward_source, sql)
    assert read_column_by_key(
        warehouse.current(), "rejected_encounter_changes", "change_id", "reasons"
    )


def test_monthly_report_counts_patients_across_batches(replay, awkward_source):
    job = partial(monthly.stream_monthly_encounters, source=awkward_source)
    report_df = replay(job, "encounters", redeliver=30)
    assert_matches_sql(
        report_df, awkward_source, load_job_sql("source_monthly_encounters")
    )


def test_diagnoses_and_procedures_are_paired_across_batches(replay, awkward_source):
    tables = ("encounter_diagnoses", "encounter_procedures")
    counts_df = replay(pairs.stream_pair_counts, *tables, redeliver=30)
    assert_matches_sql(counts_df, awkward_source, load_job_sql("linked_pair_counts"))


def test_every_readmitted_stay_gets_one_alert(replay, awkward_source):
    alert_rows = replay(
        alerts.stream_readmission_alerts, "encounters", redeliver=30
    ).collect()
    sql = f"SELECT encounter_id FROM ({load_job_sql('discharged_stays')}) WHERE readmitted"
    assert in_order(alert[:1] for alert in alert_rows) == in_order(
        query(awkward_source, sql)
    )
    encounters_by_id = {
        e["encounter_id"]: e for e in make_dirty_hospital()["encounters"]
    }
    for alert in alert_rows:
        readmission = encounters_by_id[alert.return_encounter_id]
        assert (readmission["patient_id"], readmission["encounter_date"]) == (
            alert.patient_id,
            alert.return_date,
        )
        assert (
            0 < (alert.return_date - alert.discharge_date).total_seconds() <= 720 * 3600
        )


def test_alert_state_remains_small_for_patient_with_many_stays(
    spark, warehouse, tmp_path
):
    times = [at("01-01") + timedelta(minutes=offset) for offset in range(500)]
    stays = [
        row("encounters", i, 1, 1, "Inpatient", time, time)
        for i, time in enumerate(times)
    ]
    write_rows(tmp_path / "encounters" / "all.parquet", "encounters", stays)
    assert (
        alerts.stream_readmission_alerts(spark, str(tmp_path), warehouse.root).count()
        == 499
    )
    assert (
        len(read_stored_rows(warehouse.current(), alerts.SEEN_PATIENT_EVENTS.name)) == 3
    )


@pytest.mark.parametrize("step", [1, -1])
def test_alert_is_emitted_once_both_encounters_arrive(spark, warehouse, tmp_path, step):
    stay = row("encounters", 1, 1, 1, "Inpatient", at("01-01"), at("03-03"))
    readmission = row("encounters", 2, 1, 1, "ER", at("04-02"))
    alerts_by_batch = []
    for batch_id, encounter in enumerate([stay, readmission][::step]):
        write_rows(
            tmp_path / "encounters" / f"{batch_id}.parquet", "encounters", [encounter]
        )
        alerts_by_batch.append(
            collect_sorted_rows(
                alerts.stream_readmission_alerts(spark, str(tmp_path), warehouse.root)
            )
        )
    assert alerts_by_batch == [[], [(1, 1, at("03-03"), 2, at("04-02"))]]


def test_stream_fails_if_any_file_is_missing_a_column(
    spark, warehouse, small_source, tmp_path
):
    claims_df = open_source(spark, small_source)["billing"]
    landing_dir = tmp_path / "with space"
    for df in (claims_df, claims_df.drop("allowed_amount")):
        df.write.mode("append").parquet(str(landing_dir / "billing"))
    with pytest.raises(
        StreamingQueryException, match="billing has no column allowed_amount"
    ):
        billing.stream_late_billing_totals(spark, str(landing_dir), warehouse.root)
    assert not warehouse.current()


@pytest.mark.parametrize(
    ("apply", "history"),
    [
        (billing.total_claims, billing.SEEN_CLAIMS),
        (pairs.count_links, pairs.SEEN_LINKS),
    ],
)
def test_small_batch_reads_only_matching_history_partitions(
    spark, warehouse, apply, history
):
    def make_batch(id_range, id_offset):
        ids_df = spark.range(*id_range).selectExpr("id * 1000000 AS encounter_id")
        df = ids_df.selectExpr(
            "*", f"encounter_id + {id_offset} AS billing_id", "1L AS code_id"
        )
        schema = BILLING.schema if apply is billing.total_claims else history.schema
        return df.selectExpr("*", f"{id_offset} = 0 AS is_diagnosis").to(schema)

    draft = warehouse.draft()
    apply(draft, make_batch((0, 20), id_offset=0))
    initial_folders = draft.folders(history.name)
    late_df = make_batch((19, 20), id_offset=1)
    assert len(initial_folders) == 20
    assert (
        len(draft.matching(history, late_df.select("encounter_id")).inputFiles()) == 1
    )
    apply(draft, late_df)
    assert len(set(draft.folders(history.name)) ^ set(initial_folders)) == 1
