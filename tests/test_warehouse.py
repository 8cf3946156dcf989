"""Tests for publishing, merging and the storage layout of warehouse tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wardhouse.model.table import BIGINT, INT, SMALLINT, Field, Layout, Table
from wardhouse.operators.keys import shard_id
from wardhouse.session import run_concurrently
from wardhouse.sources import scratch
from wardhouse.sources.catalog import register_tables
from wardhouse.sources.scratch import iterate, materialize, scratch_scope, shared_folder
from wardhouse.sources.warehouse import ConcurrentLoadError

BEDS = Table(
    "beds",
    "A ward's beds.",
    (
        Field("bed_key", BIGINT, "Surrogate key."),
        Field("bed_id", BIGINT, "Id of the bed."),
        Field("width", SMALLINT, "In centimetres.", default=90),
        Field("ward", INT, "Where it stands."),
    ),
    natural_key=("bed_id",),
    surrogate_key="bed_key",
    layout=Layout(partition_by="ward", sort_by=("bed_id",)),
)


@pytest.fixture
def beds(spark):
    def make_beds(first_id: int, last_id: int):
        ids_df = spark.range(first_id, last_id + 1).withColumnRenamed("id", "bed_id")
        return ids_df.withColumn("ward", F.expr("int(bed_id div 10)"))

    return make_beds


def test_draft_changes_are_invisible_until_published(warehouse, beds):
    warehouse.publish_table(BEDS, beds(0, 4))
    snapshot = warehouse.current()
    draft = warehouse.draft()
    draft.replace(BEDS, beds(0, 29))
    assert (draft["beds"].count(), warehouse.current()["beds"].count()) == (30, 5)
    draft.publish()
    assert (warehouse.current()["beds"].count(), snapshot["beds"].count()) == (30, 5)


def test_publishing_stale_draft_raises_concurrent_load_error(warehouse):
    stale_draft = warehouse.draft()
    warehouse.draft().publish()
    with pytest.raises(ConcurrentLoadError):
        stale_draft.publish()


@pytest.mark.usefixtures("many_partitions")
def test_surrogate_keys_are_unique_stable_and_never_reused(warehouse, beds):
    draft = warehouse.draft()
    initial_keys = dict(
        collect_sorted_rows(draft.append(BEDS, beds(0, 59)), "bed_id", "bed_key")
    )
    assert len(set(initial_keys.values())) == 60 and min(initial_keys.values()) > 0
    max_key_bed_id = max(initial_keys, key=initial_keys.get)
    draft.delete(BEDS, beds(max_key_bed_id, max_key_bed_id).select("bed_id"))
    inserted_keys = dict(
        collect_sorted_rows(draft.insert_absent(BEDS, beds(0, 69)), "bed_id", "bed_key")
    )
    assert set(inserted_keys) == {max_key_bed_id, *range(60, 70)}
    assert min(inserted_keys.values()) > initial_keys[max_key_bed_id]
    assert (
        dict(collect_sorted_rows(draft["beds"], "bed_id", "bed_key"))
        == initial_keys | inserted_keys
    )


def test_surrogate_keys_are_read_back_from_storage(warehouse, beds):
    written_df = warehouse.draft().append(BEDS, beds(0, 59))
    assert "monotonically" not in written_df._jdf.queryExecution().analyzed().toString()
    assert all(warehouse.root in file for file in written_df.inputFiles())


def test_merge_rewrites_only_affected_partitions(warehouse, beds):
    draft = warehouse.draft()
    draft.append(BEDS, beds(9, 29))
    _, *unaffected_folders = draft.folders("beds")
    draft.merge(
        BEDS, beds(9, 9).withColumn("ward", F.lit(7)), beds(9, 9).select("bed_id")
    )
    assert set(unaffected_folders) < set(draft.folders("beds"))
    assert collect_sorted_rows(draft["beds"].groupBy("ward", "width").count()) == [
        (1, 90, 10),
        (2, 90, 10),
        (7, 90, 1),
    ]


def test_matching_prunes_partitions_when_keys_include_partition_column(warehouse, beds):
    warehouse.publish_table(BEDS, beds(0, 29))
    matched_df = warehouse.current().matching(BEDS, beds(12, 13))
    assert collect_sorted_rows(matched_df, "bed_id") == [(12,), (13,)]
    assert all("ward=1" in file for file in matched_df.inputFiles())


def test_default_applies_to_missing_column_but_not_explicit_null(warehouse, beds):
    draft = warehouse.draft()
    draft.append(BEDS, beds(1, 1))
    draft.append(BEDS, beds(2, 2).withColumn("width", F.lit(None)))
    assert collect_sorted_rows(draft["beds"], "bed_id", "width") == [(1, 90), (2, None)]


def test_overflow_fails_even_with_ansi_mode_disabled(warehouse, beds, configure):
    configure("spark.sql.ansi.enabled", "false")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        warehouse.publish_table(
            BEDS, beds(1, 1).withColumn("width", F.col("bed_id") + 40_000)
        )


def test_files_are_sorted_and_include_column_comments(spark, warehouse, beds):
    stored_df = warehouse.publish_table(BEDS, beds(0, 29).orderBy(F.hash("bed_id")))
    for file in Path(warehouse.root).rglob("*.parquet"):
        ids = pq.ParquetFile(file).read()["bed_id"].to_pylist()
        assert ids == sorted(ids)
    schema = spark.read.parquet(stored_df.inputFiles()[0]).schema
    assert [field.metadata["comment"] for field in schema] == [
        f.comment for f in BEDS.fields[:3]
    ]


def test_catalog_exposes_only_registered_version(spark, warehouse, beds):
    for last_id in (29, 14):
        warehouse.publish_table(BEDS, beds(0, last_id))
        register_tables(warehouse.current(), "wards")
        assert spark.table("wards.beds").count() == last_id + 1
    assert spark.catalog.getTable("wards.beds").description == BEDS.comment
    assert spark.catalog.listColumns("wards.beds")[1].description == "Id of the bed."
    assert warehouse.at(1)["beds"].count() == 30


def test_sparse_updates_are_merged_on_read_until_compaction(spark, warehouse, beds):
    def update_widths(last_id: int) -> None:
        df = draft["beds"].filter(F.col("bed_id") <= last_id)
        draft.supersede(BEDS, df.withColumn("width", F.lit(100 + last_id)))

    def count_by_width(df):
        return collect_sorted_rows(df.groupBy("width").count())

    draft = warehouse.draft()
    keys = collect_sorted_rows(draft.append(BEDS, beds(0, 99)), "bed_id", "bed_key")
    folders = draft.folders("beds")
    update_widths(0)
    update_widths(1)
    register_tables(draft.publish(), "patched")
    assert draft.folders("beds") == folders
    assert (
        count_by_width(draft["beds"])
        == count_by_width(spark.table("patched.beds"))
        == [(90, 98), (101, 2)]
    )
    assert count_by_width(draft.matching(BEDS, beds(1, 2))) == [(90, 1), (101, 1)]
    update_widths(9)
    assert list(draft) == ["beds"] and count_by_width(draft["beds"]) == [
        (90, 90),
        (109, 10),
    ]
    assert collect_sorted_rows(draft["beds"], "bed_id", "bed_key") == keys


def test_shard_ids_are_bounded_and_preserve_id_order(spark):
    ids_df = spark.range(5_000).select(
        F.expr("shiftright(xxhash64(id), int(id % 50)) AS id")
    )
    shards = [
        shard for _, shard in collect_sorted_rows(ids_df.select("id", shard_id("id")))
    ]
    assert shards == sorted(shards) and shards[-1] - shards[0] < 10_500


def test_iterate_keeps_only_last_iteration_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    doubled_df = iterate(
        spark.range(1, 2), lambda df: df.union(df), until=lambda df: df.count() == 8
    )
    assert doubled_df.count() == 8 and len(list(tmp_path.glob("*/*"))) == 1


def test_scratch_scope_removes_only_its_own_intermediate_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    file = inner_df.inputFiles()[0].removeprefix("file://")
    assert shared_folder(spark).removeprefix("file:") in file
    assert not Path(file).exists()
    assert outer_df.count() == 3
