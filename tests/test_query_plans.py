"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse import open_source
from wardhouse.operators.joins import lookup
from wardhouse.operators.ordered import sum_before, with_running
from wardhouse.plans.facts import validate_encounters
from wardhouse.reports import source
from wardhouse.reports.codes import top_pairs_per_specialty


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture
def nothing_is_small(configure, many_partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def hot_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 90_000, numPartitions=16).withColumn("key", key)


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_applies_between_aggregations_on_join_key(hot_rows, configure):
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    min_ids_df = hot_rows.groupBy("key").agg(F.min("id").alias("lowest"))
    joined_df = lookup(hot_rows, min_ids_df, "key", "left")
    spans_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("lowest")))
    assert "skew=true" in get_final_plan(spans_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_group_is_split_across_partitions(spark, hot_rows):
    running_df = with_running(hot_rows, ["key"], ["id"], earlier=sum_before("id"))
    rows_per_file_df = (
        spark.read.parquet(*running_df.inputFiles())
        .groupBy(F.input_file_name())
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 90_000 / 5


@pytest.mark.usefixtures("nothing_is_small")
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = get_final_plan(source.source_readmission_rate(spark, small_source))
    assert "EqualTo(encounter_type,Inpatient)" in plan
    assert "ReadSchema: struct<patient_id:bigint,encounter_date:timestamp_ntz>" in plan


def test_return_encounters_are_never_broadcast(spark, small_source):
    plan = get_final_plan(source.source_readmission_rate(spark, small_source))
    assert re.findall(r"(\w+Join) .*_period", plan) == ["SortMergeJoin"]


@pytest.mark.usefixtures("nothing_is_small")
def test_null_join_keys_are_filtered_at_scan(spark, small_source):
    plan = get_final_plan(source.source_monthly_revenue(spark, small_source))
    assert plan.count("PushedFilters: [IsNotNull") == plan.count("PushedFilters") == 4


@pytest.mark.usefixtures("nothing_is_small")
def test_baskets_are_shuffled_only_to_group_by_encounter(spark, small_source):
    plan = get_final_plan(source.source_top_pairs(spark, small_source))
    assert len(re.findall(r"hashpartitioning\(encounter_id", plan)) == 1
    assert not re.search(r"hashpartitioning\((icd10|cpt)_code", plan)


def test_validation_scans_encounters_once(spark, small_source):
    plan = get_final_plan(validate_encounters(open_source(spark, small_source)))
    assert len(re.findall(r"FileScan parquet \[[^\]]*encounter_type", plan)) == 1


def test_rank_limit_is_applied_before_shuffle(spark, small_source):
    plan = get_final_plan(top_pairs_per_specialty(spark, small_source))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
